"""The viewing log as a table stored by session, so that work on whole sessions needs no shuffle.

A log that many jobs read is shuffled once, when it is stored. Rows of one session
share a bucket, and Spark plans deduplication and joins by ``session_id``
straight on the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlapse.operators.cleaning import drop_null_keys

BUCKETS = 200


def store_log(log: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> None:
    """Write the rows that carry user, session and time as ``table`` below ``path``; fails when the table exists.

    Choose ``buckets`` so that one holds a few hundred megabytes: each is read by one task.
    """
    (drop_null_keys(log).repartition(buckets, "session_id").write.format("parquet").mode("error")
     .bucketBy(buckets, "session_id").sortBy("session_id").option("path", path).saveAsTable(table))


def read_stored_log(spark: SparkSession, table: str) -> DataFrame:
    """The stored log; its plans know the buckets, which a plain read of the files would not."""
    return spark.table(table)
