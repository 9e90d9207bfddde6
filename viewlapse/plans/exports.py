"""Batch steps that write their tables: the accepted and quarantined log,
the current catalog, the joined session table and the per-user datasets.

Each writer takes the input DataFrames and output folders, writes Parquet
with overwrite semantics, and returns what it reports (key coverage, row
counts) as a small DataFrame or dict, so a scheduler can rerun a step after a
failure without leaving partial or doubled output.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame

from viewlapse import settings
from viewlapse.operators.keys import key_coverage
from viewlapse.plans.datasets import churn_dataset
from viewlapse.plans.sessions import catalog_table, ingest_log, prepare_sessions
from viewlapse.sources import write_table


def write_ingested_log(raw_log: DataFrame, accepted_path: str, quarantine_path: str) -> dict[str, int]:
    """Validate the raw log (failing on a missing required column), write
    the rows carrying every required key to ``accepted_path`` and the rest,
    with the reason, to ``quarantine_path``. Returns both row counts, read
    back from the written files."""
    accepted, rejected = ingest_log(raw_log)
    write_table(accepted, accepted_path)
    write_table(rejected, quarantine_path)
    spark = raw_log.sparkSession
    return {"accepted": spark.read.parquet(accepted_path).count(),
            "quarantined": spark.read.parquet(quarantine_path).count()}


def write_current_catalog(movies: DataFrame, path: str) -> None:
    """Write one current version per title with the integer own-production flag."""
    write_table(catalog_table(movies), path)


def write_joined_sessions(log: DataFrame, movies: DataFrame, path: str) -> DataFrame:
    """Write every log row joined to its title's current version, with
    ratios, and return the catalog and log key coverage counts (one row)."""
    write_table(prepare_sessions(log, movies).drop("original_flag"), path)
    return key_coverage(movies, log, "movie_id")


def write_churn_datasets(sessions: DataFrame, path: str,
                         horizons: Sequence[int] = settings.HORIZONS) -> list[str]:
    """Write the full per-user table of each horizon to
    ``path/horizon_days=<H>``; each horizon keeps its own share columns.
    ``sessions`` are clean, catalog-joined sessions. Returns the folders."""
    out = []
    for h in horizons:
        folder = os.path.join(path, f"horizon_days={int(h)}")
        write_table(churn_dataset(sessions, h).drop("horizon_days"), folder)
        out.append(folder)
    return out
