"""Key coverage between the catalog and the log, and arrival lateness.

Set operations tag each side and aggregate once by key: map-side partial
aggregation reduces the log to its distinct ids before the shuffle, and
NULL forms one group, so a NULL id counts as one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlapse.functions import whole_days_between
from viewlapse.operators.ranking import running_max_before


def _sides(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    tagged = (a.select(F.col(key).alias("key"), F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(F.col(key).alias("key"), F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    return tagged.groupBy("key").agg(F.sum("_a").alias("a_rows"), F.sum("_b").alias("b_rows"))


def key_coverage(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """One row: distinct keys of ``a`` and ``b``, keys on both sides, keys
    only in ``a`` and only in ``b`` (named for catalog ``a`` and log ``b``)."""
    s = _sides(a, b, key)
    in_a, in_b = F.col("a_rows") > 0, F.col("b_rows") > 0
    return s.agg(
        F.count_if(in_a).alias("catalog_ids"),
        F.count_if(in_b).alias("log_ids"),
        F.count_if(in_a & in_b).alias("common_ids"),
        F.count_if(in_a & ~in_b).alias("catalog_only"),
        F.count_if(~in_a & in_b).alias("log_only"),
    )


def key_intersect(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys present in both frames (NULL included when on both)."""
    s = _sides(a, b, key)
    return s.where((F.col("a_rows") > 0) & (F.col("b_rows") > 0)).select(F.col("key").alias(key))


def key_except(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``a`` that ``b`` does not have."""
    s = _sides(a, b, key)
    return s.where((F.col("a_rows") > 0) & (F.col("b_rows") == 0)).select(F.col("key").alias(key))


def orphan_keys(a: DataFrame, b: DataFrame, key: str, count_name: str = "rows") -> DataFrame:
    """Distinct keys of ``a`` absent from ``b``, with how many rows of ``a`` carry each."""
    s = _sides(a, b, key)
    return (s.where((F.col("a_rows") > 0) & (F.col("b_rows") == 0))
            .select(F.col("key").alias(key), F.col("a_rows").cast("bigint").alias(count_name)))


def lateness_profile(log: DataFrame, time_col: str = "watch_date", order: str = "ingest_seq") -> DataFrame:
    """Rows by whole days behind the latest time received before them.

    For each row with a time, ``M`` is the latest time among rows with a
    smaller ``order``; ``days_late`` is whole days of ``M - time``, 0 when
    negative. The very first timed row has no ``M`` and is skipped.
    """
    timed = log.where(F.col(time_col).isNotNull()).select(order, time_col)
    with_max = running_max_before(timed, order, time_col, "_m")
    late = F.greatest(whole_days_between(time_col, "_m"), F.lit(0))
    return (with_max.where(F.col("_m").isNotNull())
            .groupBy(late.alias("days_late")).agg(F.count(F.lit(1)).alias("rows")))
