"""A log stored by session is deduplicated and joined by session without a shuffle."""

from __future__ import annotations

import uuid

from viewlapse.plans.sessions import clean_log, latest_session_time, recent_clean_sessions
from viewlapse.session import scratch_path
from viewlapse.sources import read_watch_history
from viewlapse.sources.session_store import read_stored_log, store_log


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_exchange_on_a_stored_log(spark, tiny_dir):
    log = read_watch_history(spark, f"{tiny_dir}/watch_history.parquet")
    table = f"log_{uuid.uuid4().hex}"
    store_log(log, table, scratch_path(spark, "log"), buckets=4)
    stored = read_stored_log(spark, table)
    last = latest_session_time(stored)
    assert last == latest_session_time(log)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a log of any real size
    try:
        for plan in (clean_log, lambda rows: recent_clean_sessions(rows, 30, last=last)):
            assert "Exchange" in physical_plan(plan(log)) and "Exchange" not in physical_plan(plan(stored))
            assert sorted(plan(stored).select("session_id", "ingest_seq").collect()) == sorted(plan(log).select("session_id", "ingest_seq").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
