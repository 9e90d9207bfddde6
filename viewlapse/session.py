"""Spark session helpers."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "viewlapse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library relies on.

    On a cluster leave ``master`` unset and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    return path or None


_written: dict[str, list[str]] = {}
_persisted: dict[str, list[DataFrame]] = {}


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """A new path in storage that all executors share, deleted again by :func:`release`.

    It lies in the folder of ``spark.checkpoint.dir``, or in the warehouse when that is unset.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{base.rstrip('/')}/viewlapse-{label}-{uuid.uuid4().hex}"
    _written.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute a table that several jobs reuse once, and cut its lineage.

    With a shared checkpoint folder configured the table is written there
    as Parquet (a fresh folder per call) and read back, so later plans
    start from files: a lost executor costs a re-read, not a re-run of the
    upstream shuffles, and the optimizer sees the real size of the table
    when it chooses join strategies. Without one it is persisted to memory
    and disk, which keeps the lineage for recovery. :func:`release` frees both.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        path = scratch_path(spark)
        df.write.mode("error").option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    _persisted.setdefault(spark.sparkContext.applicationId, []).append(kept)
    return kept


def number_rows(df: DataFrame) -> DataFrame:
    """Every row as ``document``, with a number of its own as ``row``.

    The table is materialised, so that a row has the same number in every later use.
    """
    return materialize(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))


def release(spark: SparkSession) -> int:
    """Free what :func:`materialize` and :func:`scratch_path` made for this application.

    Call it once the results that read those tables are written. Returns how
    many tables were freed.
    """
    app = spark.sparkContext.applicationId
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths, frames = _written.pop(app, []), _persisted.pop(app, [])
    for path in paths:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)
    for frame in frames:
        frame.unpersist()
    return len(paths) + len(frames)
