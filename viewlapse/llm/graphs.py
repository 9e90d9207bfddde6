"""Connected components of an edge table, and joins with tables of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlapse.session import materialize

BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of narrow rows for broadcast when a count shows that it is small.

    A larger one is returned as it is, for Spark to join by a shuffle. Pass a
    table that is cheap to count, such as a materialised one.
    """
    return F.broadcast(table) if table.count() <= most_rows else table


def components(edges: DataFrame) -> DataFrame:
    """The connected component of every node of ``edges`` (columns ``u`` and ``v``, bigint).

    Returns ``node`` and ``root``, the smallest node of its component. Each
    round hangs every node's neighbours on the smallest of them, first those
    above the node and then those below it, until nothing changes; the rounds grow with
    the logarithm of the component size. A node with very many neighbours is
    aggregated before the shuffle and joined with skew handling.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        return pairs.join(least, "u")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).head())

    pairs = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        upper = (smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
                 .distinct())
        lower = smallest(upper)
        pairs = materialize(lower.select("u", F.col("m").alias("v"))
                            .unionByName(lower.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct())
        after = state(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("v").alias("node")).distinct().withColumn("root", F.col("node"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
