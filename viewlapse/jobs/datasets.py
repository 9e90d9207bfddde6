"""The per-user tables as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlapse import settings
from viewlapse.jobs import common
from viewlapse.operators.activity import CATEGORIES
from viewlapse.plans.datasets import (
    activity_dataset as full_table,
    compact_dataset as compact_table,
    preference_features as enrich,
)


def churn_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full table for horizons 14 and 30 in one plan; a share column whose
    category is frequent at one horizon only is NULL for the other."""
    activity = common.recent_activity(spark, data_dir, settings.HORIZONS, with_titles=True, by=CATEGORIES)
    return full_table(activity, settings.HORIZONS)


def compact_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact model table at the 14-day horizon."""
    return compact_table(common.recent_joined_sessions(spark, data_dir, (settings.HORIZON_DAYS,)))


def preference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact table enriched with row-weighted genre and device preferences."""
    compact = compact_table(common.recent_joined_sessions(spark, data_dir, (settings.HORIZON_DAYS,)))
    return enrich(compact, common.recent_received_rows(spark, data_dir, (settings.HORIZON_DAYS,)))
