"""Cleaning operators: required keys, deduplication by arrival order, catalog
versions, measure coercion and ratio derivation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.functions import flag_to_int, nan_to_null

LOG_KEYS = ("user_id", "session_id", "watch_date")
LOG_MEASURES = ("watch_duration_minutes", "progress_percentage", "user_rating")


def drop_null_keys(df: DataFrame, cols: Sequence[str] = LOG_KEYS) -> DataFrame:
    """Rows carrying every column of ``cols``. Empty text is not NULL."""
    return df.dropna(how="any", subset=list(cols))


def rejected_rows(df: DataFrame, cols: Sequence[str] = LOG_KEYS) -> DataFrame:
    """The complement of :func:`drop_null_keys`, with one ``missing_<col>``
    flag per key telling which ones are NULL."""
    names = {"user_id": "missing_user", "session_id": "missing_session", "watch_date": "missing_time"}
    flags = [F.col(c).isNull().alias(names.get(c, f"missing_{c}")) for c in cols]
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return df.where(cond).select("*", *flags)


def clean_measures(df: DataFrame, cols: Sequence[str] = LOG_MEASURES) -> DataFrame:
    """Turn NaN into NULL in the listed double columns that are present."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present}) if present else df


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """Keep the row with the largest ``order`` for each key: the last received.

    Arrival order, not event time, decides, so a resend replaces the
    original even when its timestamp is older. Rows tied on ``order`` must
    be full copies (either one may survive). NULL keys form one group.
    """
    return _first_in_order(df, key, order, last=True)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """Keep the row with the smallest ``order`` for each key (NULL keys form one group)."""
    return _first_in_order(df, key, order, last=False)


def _first_in_order(df: DataFrame, key, order: str, last: bool) -> DataFrame:
    """One row per key, chosen by ``order``, in a single shuffle.

    ``row_number() = 1`` over (key ordered by ``order``) is planned with a
    partial group limit before the exchange: every map task keeps only its
    own best row per key, so a hot key (or a pile of copies) sends at most
    one row per map task across the network and the final window sees a
    handful of rows per key, never the whole group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.col(order).desc() if last else F.col(order).asc()
    w = Window.partitionBy(*keys).orderBy(rank)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def current_catalog(movies: DataFrame, key: str = "movie_id", version: str = "added_to_platform",
                    order: str = "ingest_seq", undated_first: bool = True) -> DataFrame:
    """One catalog version per title.

    A version without a date wins (it is taken as the current, not yet
    dated record); otherwise the latest date; remaining ties go to the last
    received. ``undated_first=False`` ranks undated versions last instead.
    """
    undated = F.col(version).isNull()
    first = undated.desc() if undated_first else undated.asc()
    w = Window.partitionBy(key).orderBy(first, F.col(version).desc(), F.col(order).desc())
    return movies.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def normalize_catalog(catalog: DataFrame, flag: str = "is_original",
                      flag_out: str = "original_flag") -> DataFrame:
    """Runtime that is not positive becomes NULL and the own-production flag an integer."""
    runtime = nan_to_null("duration_minutes")
    out = catalog.withColumn("duration_minutes", F.when(runtime > 0, runtime))
    if flag in catalog.columns:
        out = out.withColumn(flag_out, flag_to_int(flag))
    return out


def session_rates(df: DataFrame) -> DataFrame:
    """Add ``completion_rate = progress_percentage / 100``, NULL unless in [0, 1]."""
    progress = nan_to_null("progress_percentage") / 100.0
    return df.withColumn("completion_rate", F.when((progress >= 0) & (progress <= 1), progress))


def session_measures(df: DataFrame, runtime: str = "duration_minutes",
                     max_ratio: float = settings.MAX_WATCH_RATIO) -> DataFrame:
    """Add ``completion_rate`` and ``watch_ratio`` with implausible values removed.

    ``completion_rate = progress_percentage / 100``, NULL unless in [0, 1].
    ``watch_ratio = watch_duration_minutes / runtime``, NULL unless the
    runtime is positive and the ratio lies in [0, max_ratio]. NaN is NULL.
    """
    minutes = nan_to_null("watch_duration_minutes")
    dur = nan_to_null(runtime)
    ratio = F.when(dur > 0, minutes / dur)
    return session_rates(df).withColumn("watch_ratio", F.when((ratio >= 0) & (ratio <= max_ratio), ratio))
