"""Data-quality and profile cleaning operators: imputation, outlier
filtering, frequency tables, histograms and table profiles.

Global statistics (median, quartiles, min and max) are one-row aggregates
broadcast back onto the rows; percentiles are exact and computed by running
counts, so no task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlapse.functions import nan_to_null
from viewlapse.operators.ranking import exact_median, exact_percentiles


def impute_median(df: DataFrame, col: str) -> DataFrame:
    """Fill NULL and NaN in ``col`` with the exact median of its other values; without any they stay NULL."""
    m = exact_median(df, col).agg(F.max("value").alias("_median"))
    return (df.crossJoin(F.broadcast(m))
            .withColumn(col, F.coalesce(nan_to_null(col), F.col("_median"))).drop("_median"))


def impute_constant(df: DataFrame, col: str, value: str = "Unknown") -> DataFrame:
    """Fill NULL in a text column with ``value``; other text is kept as stored."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def iqr_filter(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``col`` lies within ``k`` interquartile ranges of the
    quartiles, bounds included; NULL and NaN rows are dropped."""
    q = (exact_percentiles(df, col, [0.25, 0.75])
         .agg(F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("_q1"),
              F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("_q3")))
    iqr = F.col("_q3") - F.col("_q1")
    x = nan_to_null(col)
    return (df.crossJoin(F.broadcast(q))
            .where((x >= F.col("_q1") - k * iqr) & (x <= F.col("_q3") + k * iqr))
            .drop("_q1", "_q3"))


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each non-null value, largest first (ties by value)."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(col)))


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from the smallest to the largest value:
    ``bin, lower, upper, records``, empty bins included. Bin ``b`` covers
    ``[lower, upper)``; the last bin also holds the maximum. NULL and NaN
    are skipped; a constant column gives a single bin 0."""
    x = nan_to_null(col)
    vals = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    rng = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    spark = df.sparkSession
    grid = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .crossJoin(F.broadcast(rng))
            .where((F.col("_hi") > F.col("_lo")) | (F.col("bin") == 0))
            .select("bin",
                    (F.col("_lo") + F.col("bin") * width).alias("lower"),
                    F.when(F.col("_hi") > F.col("_lo"), F.col("_lo") + (F.col("bin") + 1) * width)
                    .otherwise(F.col("_hi")).alias("upper")))
    raw = F.when(F.col("_hi") > F.col("_lo"), F.floor((F.col("_x") - F.col("_lo")) / width)).otherwise(F.lit(0))
    guess = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    lower_of = F.col("_lo") + guess * width
    upper_of = F.col("_lo") + (guess + 1) * width
    fixed = (F.when((F.col("_x") < lower_of) & (guess > 0), guess - 1)
             .when((F.col("_x") >= upper_of) & (guess < bins - 1), guess + 1)
             .otherwise(guess)).cast("int")
    counts = (vals.crossJoin(F.broadcast(rng)).withColumn("bin", fixed)
              .groupBy("bin").agg(F.count(F.lit(1)).alias("records")))
    return (grid.join(counts, on="bin", how="left")
            .select("bin", "lower", "upper", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def count_repeats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with ``repeated_rows``: rows minus distinct rows over ``cols``, NULL equal to NULL and NaN equal to NaN.

    Only two hashes of each row are shuffled. Rows are compared in full where the first hash is shared and the second isn't.
    """
    nulls = [F.col(c).isNull() for c in cols]  # hashing skips NULLs, so where they are counts too
    plain = [F.to_json(F.struct(c), {"ignoreNullFields": "false"}) if isinstance(df.schema[c].dataType, (T.ArrayType, T.StructType, T.MapType))
             else F.col(c) for c in cols]
    prints = df.select(F.xxhash64(*nulls, *plain).alias("_print"), F.xxhash64(F.lit(1), *nulls, *plain).alias("_second"))
    groups = prints.groupBy("_print").agg(F.count(F.lit(1)).alias("n"), (F.min("_second") < F.max("_second")).alias("_mixed"))
    same = groups.where(~F.col("_mixed")).agg(F.sum(F.col("n") - 1).alias("same"))
    mixed = df.withColumn("_print", F.xxhash64(*nulls, *plain)).join(groups.where("_mixed").select("_print"), "_print", "left_semi")
    rest = mixed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") - 1).alias("rest"))
    return same.crossJoin(rest).select((F.coalesce("same", F.lit(0)) + F.coalesce("rest", F.lit(0))).cast("bigint").alias("repeated_rows"))


def table_profile(df: DataFrame, name: str, ignore: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """One row: ``table_name, rows, columns, missing_cells, repeated_rows``.

    ``ignore`` columns are left out of every count. Missing cells are NULL,
    or NaN in a floating column. Repeated rows are rows minus distinct rows
    over the other columns, NULL equal to NULL and NaN equal to NaN."""
    cols = [c for c in df.columns if c not in set(ignore)]
    missing = []
    for c in cols:
        dt = df.schema[c].dataType
        cond = F.col(c).isNull()
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(F.col(c))
        missing.append(F.count_if(cond))
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   sum(missing, F.lit(0)).cast("bigint").alias("missing_cells"))
    return stats.crossJoin(count_repeats(df, cols)).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(cols)).alias("columns"),
        "missing_cells", "repeated_rows")


def median_by_group(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Per group: ``records``, ``missing`` (NULL or NaN ``col``) and the exact
    median of the other values (NULL when none)."""
    by = list(by)
    x = nan_to_null(col)
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("records"), F.count_if(x.isNull()).alias("missing"))
    med = exact_median(df, col, by)
    return counts.join(med, on=by, how="left").withColumnRenamed("value", "median")
