"""Writers: what they write reads back exactly as the jobs return it."""

from __future__ import annotations

import os

import pytest

from tests.oracle import normalise
from viewlapse.jobs import common, sessions
from viewlapse.plans.exports import (
    write_churn_datasets,
    write_current_catalog,
    write_ingested_log,
    write_joined_sessions,
)


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_ingested_log_round_trip(spark, tiny_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(tiny_dir, "watch_history.parquet"))
    counts = write_ingested_log(raw, str(tmp_path / "accepted"), str(tmp_path / "quarantine"))
    assert counts["accepted"] + counts["quarantined"] == raw.count()
    back = spark.read.parquet(str(tmp_path / "accepted"))
    assert _rows(back) == _rows(sessions.session_log_ingest(spark, tiny_dir))
    with pytest.raises(ValueError):
        write_ingested_log(raw.drop("watch_date"), str(tmp_path / "a2"), str(tmp_path / "q2"))


def test_catalog_and_joined_sessions_round_trip(spark, tiny_dir, tmp_path):
    write_current_catalog(common.movies(spark, tiny_dir), str(tmp_path / "catalog"))
    assert _rows(spark.read.parquet(str(tmp_path / "catalog"))) == _rows(sessions.catalog_ingest(spark, tiny_dir))
    cov = write_joined_sessions(common.log(spark, tiny_dir), common.movies(spark, tiny_dir),
                                str(tmp_path / "joined")).collect()[0]
    assert cov.catalog_ids == cov.common_ids + cov.catalog_only
    back = spark.read.parquet(str(tmp_path / "joined"))
    assert _rows(back) == _rows(sessions.prepare_sessions(spark, tiny_dir))


def test_churn_datasets_written_per_horizon(spark, tiny_dir, tmp_path):
    folders = write_churn_datasets(common.joined_sessions(spark, tiny_dir), str(tmp_path / "ds"))
    table = spark.read.parquet(str(tmp_path / "ds"))
    assert sorted(r[0] for r in table.select("horizon_days").distinct().collect()) == [14, 30]
    assert len(folders) == 2
    churn = table.groupBy("horizon_days").agg({"churn": "avg"}).collect()
    assert all(0.0 <= r[1] <= 1.0 for r in churn)
