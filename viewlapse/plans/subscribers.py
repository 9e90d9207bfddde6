"""Subscriber profile cleaning: median age, Unknown gender, first record
per e-mail address, and a spend-filtered copy for spend analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewlapse.operators.cleaning import first_per_key
from viewlapse.operators.profiling import impute_constant, impute_median, iqr_filter
from viewlapse.sources import write_table


def impute_profiles(subscribers: DataFrame) -> DataFrame:
    """Every profile record with missing age set to the exact median age of
    all records and missing gender set to ``Unknown``."""
    return impute_constant(impute_median(subscribers, "age"), "gender", "Unknown")


def clean_subscribers(subscribers: DataFrame, spend_k: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """Returns ``(profiles, spend_filtered)``: imputed records deduplicated to
    the first received per e-mail address (NULL addresses form one group),
    and the imputed records, before deduplication, whose monthly spend lies
    within ``spend_k`` interquartile ranges of the quartiles."""
    imputed = impute_profiles(subscribers)
    return first_per_key(imputed, "email"), iqr_filter(imputed, "monthly_spend", spend_k)


def write_clean_subscribers(subscribers: DataFrame, profiles_path: str, spend_path: str) -> None:
    """Write both cleaned subscriber tables as Parquet."""
    profiles, spend = clean_subscribers(subscribers)
    write_table(profiles, profiles_path)
    write_table(spend, spend_path)
