"""Running totals, ranks and exact quantiles without a single-partition window.

A window ordered over a whole table runs in one task. These helpers split the
ordered domain into ranges (buckets that rise with the order key), sum each
range, turn the range sums into offsets on a table of at most
``partitions x buckets`` rows, and finish with a window per (partition,
range). Every task then sees about ``1 / buckets`` of its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlapse.session import materialize


def range_count(df: DataFrame) -> int:
    """How many ranges an ordered domain is split into: one for each shuffle partition."""
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_value_buckets(df: DataFrame, col: str, buckets: int | None = None,
                       name: str = "_bucket", accuracy: int = 10000) -> DataFrame:
    """Add ``name``: a bucket number that never decreases as ``col`` grows.

    Boundaries are approximate quantiles of ``col``, computed by one small
    aggregate and broadcast as a single row, so buckets hold similar
    numbers of rows. A row finds its bucket in two steps, among every k-th
    boundary and then among the k behind it, with k the root of their number.
    """
    buckets = buckets or range_count(df)
    stride = max(1, round(buckets ** 0.5))
    probs = [i / buckets for i in range(1, buckets)] or [0.5]
    v = F.col(col).cast("double")
    bounds = df.select(F.coalesce(F.percentile_approx(v, probs, max(accuracy, 10 * buckets)),
                                  F.array().cast("array<double>")).alias("_bounds"))
    bounds = bounds.withColumn("_coarse", F.filter("_bounds", lambda x, i: i % stride == stride - 1))
    joined = df.crossJoin(F.broadcast(bounds)).withColumn(
        "_skip", F.coalesce(F.size(F.filter("_coarse", lambda x: x <= v)), F.lit(0)) * stride)
    rest = F.size(F.filter(F.slice("_bounds", F.col("_skip") + 1, F.lit(stride)), lambda x: x <= v))
    return joined.withColumn(name, F.col("_skip") + F.coalesce(rest, F.lit(0))).drop("_bounds", "_coarse", "_skip")


def hash_buckets(col: str, buckets: int) -> Column:
    """A bucket from the top bits of a 64-bit hash column: rises with it, near uniform;
    the number of buckets is ``buckets`` rounded up to a power of two."""
    bits = max(1, (buckets - 1).bit_length())
    return F.shiftright(F.col(col), 64 - bits) + F.lit(1 << (bits - 1))


def running_totals(df: DataFrame, order: Sequence[str], values: Sequence[str],
                   partition: Sequence[str] = (), bucket: Column | None = None,
                   buckets: int | None = None, suffix: str = "_cum",
                   few_partitions: bool | None = None) -> DataFrame:
    """Add ``<value><suffix>``: inclusive running sums of ``values`` in ascending
    ``order`` within each ``partition``.

    ``order`` must be unique within a partition. ``bucket`` must not decrease
    along ``order``; by default it comes from :func:`with_value_buckets` on
    the first order column. The offsets table has one row per (partition,
    bucket); it is broadcast when there is no partition or when
    ``few_partitions`` says the partitions are few (such as two classes).
    """
    order, values, partition = list(order), list(values), list(partition)
    if bucket is None:
        b = with_value_buckets(df, order[0], buckets)
    else:
        b = df.withColumn("_bucket", bucket)
    sums = b.groupBy(*partition, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    before = (Window.partitionBy(*partition).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select(*partition, "_bucket", *[
        F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values
    ])
    if few_partitions if few_partitions is not None else not partition:
        offsets = F.broadcast(offsets)
    joined = b.join(offsets, on=[*partition, "_bucket"], how="inner")
    upto = (Window.partitionBy(*partition, "_bucket").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(
        *[c for c in b.columns if c != "_bucket"],
        *[(F.sum(v).over(upto) + F.col(f"_off_{v}")).alias(f"{v}{suffix}") for v in values],
    )


def exact_percentiles(df: DataFrame, col: str, probs: Sequence[float],
                      partition: Sequence[str] = (), buckets: int | None = None,
                      few_partitions: bool = False) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``col`` per ``partition``.

    The value at probability ``p`` sits at position ``p (n - 1)`` of the
    sorted non-null, non-NaN values, interpolated between the neighbouring
    order statistics (the rule of Spark's ``percentile`` and NumPy's
    default). Returns ``partition..., prob, value``; a partition without
    values gets no rows, and NULL is a partition key like any other.

    Values are counted per distinct value, once, and located by running
    counts, so no task holds a whole group, however large it is.
    ``few_partitions`` says that parameters bound the partitions (such as
    horizons times a top-k vocabulary): their offsets and targets are then
    broadcast instead of shuffled.
    """
    keys = list(partition)
    x = F.col(col).cast("double")
    # A struct of keys equals itself even where a key is NULL, so joins keep such groups.
    group = [F.struct(*keys).alias("_g")] if keys else []
    valid = df.where(x.isNotNull() & ~F.isnan(x)).select(*group, x.alias("_v"))
    partition = ["_g"] if keys else []
    counts = materialize(valid.groupBy(*partition, "_v").agg(F.count(F.lit(1)).alias("_n")))
    found = _running_percentiles(counts, probs, partition, buckets, few_partitions or not partition)
    return found.select(*[F.col("_g")[k].alias(k) for k in keys], "prob", "value")


def _running_percentiles(counts: DataFrame, probs: Sequence[float], partition: list[str],
                         buckets: int | None, broadcast_small: bool) -> DataFrame:
    """Percentiles per ``partition`` from the numbers ``_n`` of its distinct values ``_v``."""
    cum = running_totals(counts, ["_v"], ["_n"], partition, buckets=buckets, few_partitions=broadcast_small)
    totals = counts.groupBy(*partition).agg(F.sum("_n").alias("_total"))
    spark = counts.sparkSession
    prob_df = spark.createDataFrame([(float(p),) for p in probs], "prob double")
    targets = (totals.crossJoin(F.broadcast(prob_df))
               .withColumn("_pos", F.col("prob") * (F.col("_total") - 1))
               .withColumn("_lo", F.floor("_pos").cast("bigint"))
               .withColumn("_hi", F.ceil("_pos").cast("bigint")))
    if broadcast_small:
        targets = F.broadcast(targets)
    cond = (F.col("_lo") < F.col("_n_cum")) & (F.col("_hi") >= F.col("_n_cum") - F.col("_n"))
    if partition:
        joined = cum.join(targets, on=partition, how="inner").where(cond)
    else:
        joined = cum.join(targets, on=cond, how="inner")
    picked = joined.groupBy(*partition, "prob", "_pos", "_lo").agg(
        F.min("_v").alias("_v_lo"), F.max("_v").alias("_v_hi"))
    frac = F.col("_pos") - F.col("_lo")
    return picked.select(
        *partition, "prob",
        (F.col("_v_lo") + frac * (F.col("_v_hi") - F.col("_v_lo"))).alias("value"),
    )


def exact_median(df: DataFrame, col: str, partition: Sequence[str] = (),
                 buckets: int | None = None, few_partitions: bool = False) -> DataFrame:
    """Exact median of ``col`` per ``partition``: ``partition..., value``."""
    return exact_percentiles(df, col, [0.5], partition, buckets, few_partitions).drop("prob")


def running_max_before(df: DataFrame, order: str, value: str, name: str = "max_before",
                       buckets: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows with a strictly smaller
    ``order`` (a number), NULL for the first rows. Rows are split into
    ranges of ``order``; each range's maximum is carried forward over a
    small table, so no task sees the whole log."""
    b = with_value_buckets(df, order, buckets)
    tops = b.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(tops.select("_bucket", F.max("_bmax").over(before).alias("_prev")))
    local = (Window.partitionBy("_bucket").orderBy(F.col(order))
             .rangeBetween(Window.unboundedPreceding, -1))
    joined = b.join(offsets, on="_bucket", how="inner")
    here = F.max(value).over(local)
    merged = F.when(here.isNull(), F.col("_prev")).when(F.col("_prev").isNull(), here).otherwise(
        F.greatest(here, F.col("_prev")))
    return joined.select(*[c for c in b.columns if c != "_bucket"], merged.alias(name))
