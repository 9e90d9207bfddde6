"""Labelling jobs: observation dates, churn labels, their checks and
churn-rate breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlapse import settings
from viewlapse.jobs import common
from viewlapse.operators.activity import churn_labels, trailing_behaviour
from viewlapse.operators.cleaning import latest_per_key
from viewlapse.operators.cohorts import churn_by_group
from viewlapse.operators.labels import (
    enforce_label_agreement,
    label_checks as checks,
    label_summary as summary,
)
from viewlapse.operators.windows import observation_bounds


def _labels(spark, data_dir, horizons=settings.HORIZONS) -> DataFrame:
    return churn_labels(common.recent_activity(spark, data_dir, horizons), horizons)


def cutoff_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last session, cutoff, feature start and label end per horizon."""
    return observation_bounds(common.clean_sessions(spark, data_dir), settings.HORIZONS)


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon and labelled user: horizon session count and churn label.
    The job fails if a label disagrees with its count."""
    return enforce_label_agreement(_labels(spark, data_dir))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon: labelled users, churners, churn rate and classes present."""
    return summary(_labels(spark, data_dir))


def label_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon: rows, labels disagreeing with the horizon count, classes."""
    return checks(_labels(spark, data_dir))


def churn_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per horizon, each with its own cutoff and population."""
    return churn_by_group(_labels(spark, data_dir), "horizon_days")


def churn_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by whole days since the last session, per horizon."""
    activity = common.recent_activity(spark, data_dir, settings.HORIZONS)
    users = trailing_behaviour(activity, settings.HORIZONS, windows=()).select("horizon_days", "recency_days", "churn")
    return churn_by_group(users, ["horizon_days", "recency_days"])


def churn_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate at the 14-day horizon by the plan of each user's latest profile."""
    labels = _labels(spark, data_dir, (settings.HORIZON_DAYS,))
    plans = latest_per_key(common.subscribers(spark, data_dir).select(
        "user_id", "subscription_plan", "ingest_seq"), "user_id").drop("ingest_seq")
    return churn_by_group(labels.join(plans, on="user_id", how="left"), "subscription_plan")


def churn_by_household_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate at the 14-day horizon by the household size in each user's latest profile;
    users without a profile or a size share the NULL row."""
    labels = _labels(spark, data_dir, (settings.HORIZON_DAYS,))
    sizes = latest_per_key(common.subscribers(spark, data_dir).select(
        "user_id", "household_size", "ingest_seq"), "user_id").drop("ingest_seq")
    return churn_by_group(labels.join(sizes, on="user_id", how="left"), "household_size")
