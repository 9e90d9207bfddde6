"""Streaming deduplication of the viewing log and per-user activity.

Neither uses a watermark: a record that arrives days late still replaces
the session's earlier record, so state is kept for every session.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlapse.operators.cleaning import LOG_KEYS, latest_per_key
from viewlapse.sources.tables import WATCH_HISTORY_SCHEMA
from viewlapse.streaming.changelog import read_current, read_epochs, write_epoch
from viewlapse.streaming.merges import arrivals, latest_session

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_COLUMNS = ["session_id", "user_id", "movie_id", "watch_date", "watch_duration_minutes",
                   "progress_percentage", "action", "ingest_seq"]


def _clean(stream: DataFrame) -> DataFrame:
    cond = None
    for c in LOG_KEYS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return stream.where(cond).select(*SESSION_COLUMNS)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, on the executors' disks instead of in their memory."""
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_dedup_stream(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Deduplicate the log as a stream: a streaming aggregation keeps the
    last received record of every session in the state store and emits, per
    micro-batch, the sessions it changed; those are upserted into
    ``table_path`` (read it with ``read_current(spark, table_path,
    latest_session)``)."""
    stream = _clean(arrivals(spark, source_path, WATCH_HISTORY_SCHEMA, files_per_batch)).repartition("session_id")
    record = F.struct(*[c for c in SESSION_COLUMNS if c != "session_id"])
    latest = (stream.groupBy("session_id").agg(F.max_by(record, "ingest_seq").alias("r"))
              .select("session_id", "r.*"))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, table_path, epoch_id)  # the aggregation leaves one row per session

    writer = (latest.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_path))
    with _state_on_disk(spark):
        return _trigger(writer, available_now).start()


def latest_user_row(df: DataFrame) -> DataFrame:
    """The most recent activity row per user."""
    return latest_per_key(df, "user_id", order="_epoch")


def read_user_activity(spark: SparkSession, table_path: str) -> DataFrame | None:
    """``user_id, last_watch, sessions`` for users that still own a session."""
    cur = read_current(spark, os.path.join(table_path, "users"), latest_user_row)
    if cur is None:
        return None
    return cur.where(F.col("sessions") > 0).select("user_id", "last_watch", "sessions")


def user_activity_stream(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep each user's last session time and distinct session count current.

    Each micro-batch upserts its sessions into a session table and notes in ``moves``
    which user gains or loses a session, and of what time; a record sent again with the same user and time
    moves nothing. Only records of the batch's own sessions are looked up; counts and times are carried
    forward per user. Earlier moves are read only when a user loses a session later than any gained in the
    batch, to find the latest remaining one. A user left without sessions gets a zero row that hides it on read.
    Replaying a batch rewrites the same rows, so restarts do not double count.
    """
    sessions_path, moves_path, users_path = (os.path.join(table_path, name) for name in ("sessions", "moves", "users"))
    stream = _clean(arrivals(spark, source_path, WATCH_HISTORY_SCHEMA, files_per_batch))
    version = ["session_id", "user_id", "watch_date", "ingest_seq"]

    def update(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        earlier = read_epochs(session, sessions_path, 0, epoch_id - 1)
        write_epoch(batch, sessions_path, epoch_id, latest_session, "session_id")
        new = read_epochs(session, sessions_path, epoch_id, epoch_id).select(*version)
        earlier = new.limit(0) if earlier is None else earlier
        old = earlier.select("session_id", F.struct("user_id", "watch_date", F.lit(-1).alias("n")).alias("_old"), F.col("ingest_seq").alias("_seq"))
        known = latest_per_key(new.hint("shuffle_hash").join(old, on="session_id", how="left"), "session_id", order="_seq")
        gained = F.struct("user_id", "watch_date", F.lit(1).alias("n"))
        stays = (F.col("user_id") == F.col("_old.user_id")) & (F.col("watch_date") == F.col("_old.watch_date"))
        moves = (known.where("_seq is null or ingest_seq > _seq").where(~F.coalesce(stays, F.lit(False)))
                 .select(F.explode(F.array(gained, "_old")).alias("m")).where("m is not null").select("m.*"))
        write_epoch(moves, moves_path, epoch_id)

        moved = read_epochs(session, moves_path, epoch_id, epoch_id)
        change = moved.groupBy("user_id").agg(
            F.sum("n").alias("_change"), F.max(F.when(F.col("n") > 0, F.col("watch_date"))).alias("_gained"),
            F.max(F.when(F.col("n") < 0, F.col("watch_date"))).alias("_lost")).persist()
        before = read_current(session, users_path, latest_user_row, upto_epoch=epoch_id - 1)
        if before is None:
            before = session.createDataFrame([], "user_id string, last_watch timestamp_ntz, sessions bigint, _epoch bigint")
        unsure = F.coalesce(F.col("_lost") > F.col("_gained"), F.col("_lost").isNotNull())
        losers = change.where(unsure).select("user_id")
        past = read_epochs(session, moves_path, 0, epoch_id) if losers.count() else moved.limit(0)
        remaining = (past.join(losers, on="user_id", how="left_semi")
                     .groupBy("user_id", "watch_date").agg(F.sum("n").alias("_n")).where("_n > 0")
                     .groupBy("user_id").agg(F.max("watch_date").alias("_remaining")))
        rows = change.join(before.drop("_epoch"), on="user_id", how="left").join(remaining, on="user_id", how="left").select(
            "user_id", F.when(unsure, F.col("_remaining")).otherwise(F.greatest("last_watch", "_gained")).alias("last_watch"),
            (F.coalesce("sessions", F.lit(0)) + F.col("_change")).cast("bigint").alias("sessions"),
            F.lit(int(epoch_id)).cast("bigint").alias("_epoch"))
        try:
            write_epoch(rows, users_path, epoch_id)
        finally:
            change.unpersist()

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now).start()
