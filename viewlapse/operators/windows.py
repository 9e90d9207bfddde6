"""Observation dates: the cutoff that splits the log into a feature window
before it and a label window after it.

For horizon ``H``: ``T`` is the latest session time, the cutoff ``C = T - H
days``, the feature window ``(C - W days, C]`` and the label window
``(C, T]``. Bounds are a small DataFrame with one row per horizon that is
cross-joined (broadcast) onto the sessions, so the whole computation stays a
single lazy plan and no date goes through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.functions import days, in_window


def observation_bounds(sessions: DataFrame, horizons: Sequence[int] = (settings.HORIZON_DAYS,),
                       window_days: int = settings.FEATURE_WINDOW_DAYS,
                       time_col: str = "watch_date") -> DataFrame:
    """One row per horizon: ``horizon_days, first_date, last_date, cutoff,
    feature_start, label_end``. Times keep their time of day."""
    spark = sessions.sparkSession
    hz = spark.createDataFrame([(int(h),) for h in horizons], "horizon_days int")
    span = sessions.agg(F.min(time_col).alias("first_date"), F.max(time_col).alias("last_date"))
    return (F.broadcast(hz).crossJoin(span)
            .withColumn("cutoff", F.col("last_date") - days(F.col("horizon_days")))
            .withColumn("feature_start", F.col("cutoff") - days(window_days))
            .withColumn("label_end", F.col("last_date"))
            .select("horizon_days", "first_date", "last_date", "cutoff", "feature_start", "label_end"))


def attach_bounds(sessions: DataFrame, bounds: DataFrame, time_col: str = "watch_date",
                  include_label: bool = True) -> DataFrame:
    """Pair each session with every horizon whose feature (and, if asked,
    label) window contains it. Adds ``horizon_days, cutoff, feature_start,
    label_end`` and the flags ``in_feature`` and ``in_label``.

    The bounds side holds one row per horizon, so the broadcast is bounded
    by the number of horizons asked for.
    """
    b = bounds.select("horizon_days", "cutoff", "feature_start", "label_end")
    t = F.col(time_col)
    hi = F.col("label_end") if include_label else F.col("cutoff")
    out = sessions.join(F.broadcast(b), on=in_window(t, F.col("feature_start"), hi), how="inner")
    return out.withColumns({
        "in_feature": in_window(t, F.col("feature_start"), F.col("cutoff")),
        "in_label": in_window(t, F.col("cutoff"), F.col("label_end")),
    })


def observation_span(sessions: DataFrame, horizons: Sequence[int] = (settings.HORIZON_DAYS,),
                     window_days: int = settings.FEATURE_WINDOW_DAYS,
                     time_col: str = "watch_date") -> DataFrame:
    """The sessions that can fall in a feature or label window of any of
    ``horizons``: those later than ``T - (max H + W) days``.

    ``T`` stays the latest session time, so bounds computed on the result
    equal those of the whole log (except ``first_date``). ``T`` is computed
    first and reaches the Spark driver as one value, so the filter is a
    literal that Parquet scans push down and use to skip row groups; on a
    two-year log with the default windows it keeps about a twelfth of the
    rows. An empty input gives no rows.
    """
    last = sessions.agg(F.max(time_col).cast("string").alias("t")).first()["t"]
    if last is None:
        return sessions.where(F.lit(False))
    span = max(int(h) for h in horizons) + int(window_days)
    since = F.lit(last).cast(sessions.schema[time_col].dataType) - days(span)
    return sessions.where(F.col(time_col) > since)


def feature_window(sessions: DataFrame, bounds: DataFrame, time_col: str = "watch_date") -> DataFrame:
    """Sessions inside the feature window of each horizon."""
    return attach_bounds(sessions, bounds, time_col, include_label=False)
