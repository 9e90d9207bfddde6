"""Session-level jobs: cleaning, catalog versions, joins and key coverage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.functions import nan_to_null
from viewlapse.jobs import common
from viewlapse.operators import keys as key_ops
from viewlapse.operators.cleaning import current_catalog, rejected_rows
from viewlapse.plans.exports import write_current_catalog, write_ingested_log, write_joined_sessions
from viewlapse.plans.sessions import recent_clean_sessions
from viewlapse.session import scratch_path
from viewlapse.sources import read_csv_table, write_csv
from viewlapse.sources.session_store import read_stored_log, store_log
from viewlapse.sources.tables import WATCH_HISTORY_REQUIRED, WATCH_HISTORY_SCHEMA

SESSION_COLUMNS = ("session_id", "user_id", "movie_id", "watch_date", "device_type",
                   "watch_duration_minutes", "progress_percentage", "action", "ingest_seq")
CATALOG_VERSION_COLUMNS = ("movie_id", "title", "genre_primary", "duration_minutes", "is_original",
                           "added_to_platform", "ingest_seq")


def session_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last received record of each session among rows with user, session and time."""
    return common.clean_sessions(spark, data_dir).select(*SESSION_COLUMNS)


def recent_stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sessions of the last 30 days, from a log that is first stored in buckets by session."""
    table = f"viewing_log_{uuid.uuid4().hex}"
    store_log(common.log(spark, data_dir), table, scratch_path(spark, "log"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return recent_clean_sessions(read_stored_log(spark, table), settings.FEATURE_WINDOW_DAYS).select(*SESSION_COLUMNS)


def catalog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog version per title: undated first, else latest date, else last received."""
    return current_catalog(common.movies(spark, data_dir)).select(*CATALOG_VERSION_COLUMNS)


def null_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows rejected for a missing user, session or time, with the reason."""
    return rejected_rows(common.log(spark, data_dir)).select(
        "ingest_seq", "session_id", "missing_user", "missing_session", "missing_time")


def session_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rate and watch ratio per deduplicated session."""
    return common.joined_sessions(spark, data_dir).select("session_id", "completion_rate", "watch_ratio")


def prepare_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every log row joined to the current version of its title, with ratios, and
    the key coverage counts of catalog and log beside it; return the joined table as written."""
    path = scratch_path(spark, "sessions")
    coverage = write_joined_sessions(common.log(spark, data_dir), common.movies(spark, data_dir), path)
    coverage.write.parquet(scratch_path(spark, "coverage"))
    return spark.read.parquet(path)


def session_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log rows that carry every required key, and the others to a quarantine
    table beside them; return the accepted rows as written, NaN measures as NULL."""
    accepted = scratch_path(spark, "accepted")
    write_ingested_log(spark.read.parquet(f"{data_dir}/watch_history.parquet"), accepted, scratch_path(spark, "quarantine"))
    return spark.read.parquet(accepted)


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current catalog with an integer own-production flag and return it."""
    path = scratch_path(spark, "catalog")
    write_current_catalog(common.movies(spark, data_dir), path)
    return spark.read.parquet(path)


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated sessions per player action, largest first."""
    s = common.clean_sessions(spark, data_dir)
    return (s.where(F.col("action").isNotNull()).groupBy("action")
            .agg(F.count(F.lit(1)).alias("sessions")).orderBy(F.col("sessions").desc(), "action"))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct title ids of catalog and log: each side, both, one side only."""
    return key_ops.key_coverage(common.movies(spark, data_dir), common.log(spark, data_dir), "movie_id")


def common_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title ids present in both the catalog and the raw log."""
    return key_ops.key_intersect(common.movies(spark, data_dir), common.log(spark, data_dir), "movie_id")


def never_watched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog title ids that no log row refers to."""
    return key_ops.key_except(common.movies(spark, data_dir), common.log(spark, data_dir), "movie_id")


def orphan_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log title ids unknown to the catalog, with their row counts."""
    return key_ops.orphan_keys(common.log(spark, data_dir), common.movies(spark, data_dir), "movie_id",
                               count_name="log_rows")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by whole days behind the latest session time already received."""
    return key_ops.lateness_profile(common.log(spark, data_dir))


def session_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole viewing log as CSV files with a header, for tools that read nothing else,
    and return it as read back with its declared types."""
    path = scratch_path(spark, "csv")
    write_csv(common.log(spark, data_dir), path)
    return read_csv_table(spark, path, WATCH_HISTORY_SCHEMA, WATCH_HISTORY_REQUIRED, multiline=True)
