"""From the raw log and catalog to session tables.

- :func:`clean_log`: required keys present, one row per session (last received).
- :func:`current_titles`: one catalog version per title, runtime and flag cleaned.
- :func:`enrich_sessions`: sessions joined to their title, with ratios.
- :func:`prepare_sessions`: every log row joined to its title, with ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlapse.functions import days, nan_to_null
from viewlapse.operators.cleaning import (
    LOG_KEYS,
    LOG_MEASURES,
    clean_measures,
    current_catalog,
    drop_null_keys,
    latest_per_key,
    normalize_catalog,
    rejected_rows,
    session_measures,
)
from viewlapse.sources.tables import WATCH_HISTORY_REQUIRED, WATCH_HISTORY_SCHEMA, conform_schema

# Catalog columns carried onto each session, in output order.
CATALOG_COLUMNS = (
    "title", "content_type", "genre_primary", "genre_secondary", "release_year",
    "duration_minutes", "rating", "language", "country_of_origin", "imdb_rating", "is_original",
)


def clean_log(log: DataFrame, keys: Sequence[str] = LOG_KEYS) -> DataFrame:
    """Log rows with user, session and time present, one per ``session_id``:
    the last received. NaN minutes become NULL; other values are unchanged.

    Deduplication runs before any time filter: which record survives
    decides the session's time, so filtering first would change it.
    """
    kept = drop_null_keys(log, keys)
    return latest_per_key(kept, "session_id").withColumn(
        "watch_duration_minutes", nan_to_null("watch_duration_minutes"))


def latest_session_time(log: DataFrame, keys: Sequence[str] = LOG_KEYS, time_col: str = "watch_date") -> str | None:
    """The latest time of a clean session, as text; None for an empty log. Reads three narrow columns and sorts none."""
    final = drop_null_keys(log, keys).groupBy("session_id").agg(F.max_by(time_col, "ingest_seq").alias(time_col))
    return final.agg(F.max(time_col).cast("string").alias("t")).first()["t"]


def recent_clean_sessions(log: DataFrame, span_days: int, keys: Sequence[str] = LOG_KEYS,
                          time_col: str = "watch_date", last: str | None = None) -> DataFrame:
    """The rows of :func:`clean_log` whose time is later than ``T - span_days``,
    where ``T`` is the latest clean session time (``last``, when known already); exactly
    ``clean_log(log).where(time > T - span_days)``.

    Only the recent rows are shuffled whole. Each session's final arrival number comes
    from a hash aggregate combined in every map task; a recent row is kept when
    it is its session's final arrival, so an older-dated resend received
    later still replaces it. ``T`` reaches the Spark driver as one value
    and the time filter becomes a literal that the Parquet scan can use to
    skip row groups. An empty log gives no rows.
    """
    last = last or latest_session_time(log, keys, time_col)
    if last is None:
        return clean_log(log, keys).where(F.lit(False))
    kept = drop_null_keys(log, keys)
    since = F.lit(last).cast(log.schema[time_col].dataType) - days(int(span_days))
    final = kept.groupBy(F.col("session_id").alias("_session")).agg(F.max("ingest_seq").alias("_last"))
    # no arrival is later than the last, so >= finds it and leaves session_id as the only join key, by which both sides already lie
    is_final = (F.col("session_id") == F.col("_session")) & (F.col("ingest_seq") >= F.col("_last"))
    recent = kept.where(F.col(time_col) > since).join(final, is_final, "left_semi")
    return latest_per_key(recent, "session_id").select(*log.columns).withColumn(
        "watch_duration_minutes", nan_to_null("watch_duration_minutes"))


def current_titles(movies: DataFrame, undated_first: bool = True) -> DataFrame:
    """One version per title, runtime NULL unless positive, flag as integer."""
    return normalize_catalog(current_catalog(movies, undated_first=undated_first))


def enrich_sessions(sessions: DataFrame, titles: DataFrame,
                    columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """Left-join each session to its title's current version and add
    ``completion_rate`` and ``watch_ratio``. Sessions whose title is
    missing or unknown keep their values and get NULL catalog columns.

    The catalog is one row per title. Spark broadcasts it when its measured
    size is under the broadcast threshold (adaptive execution re-checks the
    real size at run time) and otherwise sort-merges, splitting hot titles.
    """
    extra = [c for c in ("original_flag",) if c in titles.columns and c not in columns]
    cat = titles.select("movie_id", *columns, *extra)
    joined = sessions.join(cat, on="movie_id", how="left")
    ordered = joined.select(*sessions.columns, *columns, *extra)
    return session_measures(ordered)


def sessions_with_titles(log: DataFrame, movies: DataFrame) -> DataFrame:
    """Clean sessions joined to the current catalog: the input of most features."""
    return enrich_sessions(clean_log(log), current_titles(movies))


def prepare_sessions(log: DataFrame, movies: DataFrame) -> DataFrame:
    """Every log row, repeated sessions and NULL keys included, joined to its
    title with ratios added. NaN in the measures becomes NULL."""
    return enrich_sessions(clean_measures(log, LOG_MEASURES), current_titles(movies))


def ingest_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate a raw log against the declared schema.

    Returns ``(accepted, rejected)``: rows carrying every required key with
    NaN measures turned into NULL, and the rows set aside for lacking one.
    Fails when a required column is missing; a missing optional column is
    added as NULL.
    """
    conformed = clean_measures(conform_schema(log, WATCH_HISTORY_SCHEMA, WATCH_HISTORY_REQUIRED))
    return drop_null_keys(conformed, LOG_KEYS), rejected_rows(conformed, LOG_KEYS)


def catalog_table(movies: DataFrame) -> DataFrame:
    """The current catalog with an integer own-production flag."""
    return current_titles(movies).select(
        "movie_id", "title", "genre_primary", "duration_minutes", "added_to_platform",
        F.col("original_flag"))
