"""Inputs with one class, no known value or awkward category names, and what the writing jobs leave behind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from viewlapse.jobs import common, features, labels, sessions
from viewlapse.operators.features import share_column_names
from viewlapse.operators.profiling import impute_median
from viewlapse.plans.datasets import churn_dataset, compact_dataset
from viewlapse.plans.sessions import latest_session_time
from viewlapse.session import checkpoint_dir, materialize, release


def test_median_of_nothing_keeps_the_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, None)], "k int, age double")
    assert [tuple(r) for r in impute_median(rows, "age").orderBy("k").collect()] == [(1, None), (2, None)]


def test_share_names_never_collide():
    names = share_column_names("genre_share_", ["Other", "other", "Sci.Fi", "Drama"], ["genre_share_other"])
    assert names == ["genre_share_Other_2", "genre_share_other_3", "genre_share_Sci_Fi", "genre_share_Drama"]


def test_ingest_keeps_every_row_somewhere(spark, tiny_dir):
    folder = checkpoint_dir(spark)
    before = set(os.listdir(folder))
    accepted = sessions.session_log_ingest(spark, tiny_dir).count()
    quarantine = [p for p in set(os.listdir(folder)) - before if "quarantine" in p]
    rejected = spark.read.parquet(os.path.join(folder, quarantine[0])).count()
    assert rejected > 0 and accepted + rejected == spark.read.parquet(f"{tiny_dir}/watch_history.parquet").count()


def test_quality_shares_and_household_sizes(spark, tiny_dir):
    mix = features.session_quality_mix(spark, tiny_dir)
    total = sum(F.col(c) for c in mix.columns[1:])
    assert mix.count() == features.user_recency(spark, tiny_dir).count() and mix.where(total > 1 + 1e-9).count() == 0
    sizes = labels.churn_by_household_size(spark, tiny_dir)
    assert sizes.agg(F.sum("users")).head()[0] == labels.churn_label(spark, tiny_dir).where("horizon_days = 14").count()


def test_release_deletes_what_was_materialised(spark):
    release(spark)
    before = set(os.listdir(checkpoint_dir(spark)))
    assert materialize(spark.range(5)).count() == 5
    assert release(spark) == 1 and set(os.listdir(checkpoint_dir(spark))) == before


def test_latest_session_time_is_that_of_the_last_received_record(spark):
    rows = [(1, "s1", "u1", "2025-03-09"), (2, "s1", "u1", "2025-03-01"), (3, "s2", "u1", "2025-03-04"), (4, "s3", None, "2025-03-20")]
    log = spark.createDataFrame(rows, "ingest_seq long, session_id string, user_id string, watch_date string").withColumn(
        "watch_date", F.col("watch_date").cast("timestamp"))
    assert latest_session_time(log).startswith("2025-03-04")
    assert latest_session_time(log.limit(0)) is None


def test_per_user_tables_need_no_more_than_the_behaviour_columns(spark, sf_dir):
    whole = common.recent_joined_sessions(spark, sf_dir, (14,))
    narrow = common.recent_joined_sessions(spark, sf_dir, (14,), common.BEHAVIOUR_COLUMNS)
    assert narrow.columns == list(common.BEHAVIOUR_COLUMNS)
    for table in (compact_dataset, churn_dataset):
        want, got = ([[round(v, 9) if isinstance(v, float) else v for v in r] for r in table(rows).orderBy("user_id").collect()] for rows in (whole, narrow))
        assert want == got and len(got) > 0
