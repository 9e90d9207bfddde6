"""Subscriber and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlapse.jobs import common
from viewlapse.operators import profiling
from viewlapse.operators.cleaning import first_per_key
from viewlapse.plans.subscribers import write_clean_subscribers
from viewlapse.session import scratch_path


def subscriber_age_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile record with missing age filled by the exact median age."""
    return profiling.impute_median(common.subscribers(spark, data_dir), "age").select(
        "ingest_seq", "user_id", "age")


def subscriber_gender_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile record with missing gender set to Unknown."""
    return profiling.impute_constant(common.subscribers(spark, data_dir), "gender").select(
        "ingest_seq", "user_id", "gender")


def spend_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile records with monthly spend within 1.5 IQR of the quartiles."""
    return profiling.iqr_filter(common.subscribers(spark, data_dir), "monthly_spend").select(
        "ingest_seq", "user_id", "monthly_spend")


def subscriber_first_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first received profile record per e-mail address as stored."""
    return first_per_key(common.subscribers(spark, data_dir), "email").select("ingest_seq", "user_id", "email")


def subscriber_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write imputed profiles deduplicated by e-mail, and a spend-filtered copy of all
    imputed records; return the profiles as written."""
    profiles = scratch_path(spark, "profiles")
    write_clean_subscribers(common.subscribers(spark, data_dir), profiles, scratch_path(spark, "spend"))
    return spark.read.parquet(profiles).select("ingest_seq", "user_id", "email", "age", "gender", "monthly_spend")


def plan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile records per subscription plan, largest first."""
    return profiling.value_counts(common.subscribers(spark, data_dir), "subscription_plan", "records")


def spend_summary_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan: records, missing spend and exact median monthly spend."""
    subs = common.subscribers(spark, data_dir).where(F.col("subscription_plan").isNotNull())
    return profiling.median_by_group(subs, "monthly_spend", ["subscription_plan"]).select(
        "subscription_plan", "records", F.col("missing").alias("missing_spend"),
        F.col("median").alias("median_spend"))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of subscriber age with counts."""
    return profiling.histogram(common.subscribers(spark, data_dir), "age", 30)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing cells and repeated rows of each input table."""
    parts = [
        profiling.table_profile(common.log(spark, data_dir), "watch_history"),
        profiling.table_profile(common.movies(spark, data_dir), "movies"),
        profiling.table_profile(common.subscribers(spark, data_dir), "subscribers"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
