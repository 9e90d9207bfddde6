"""Inputs shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewlapse import settings
from viewlapse.operators.activity import daily_activity, with_age
from viewlapse.operators.windows import attach_bounds, observation_bounds, observation_span
from viewlapse.plans.sessions import clean_log, current_titles, enrich_sessions, latest_session_time, recent_clean_sessions
from viewlapse.session import materialize
from viewlapse.sources import read_movies, read_subscribers, read_watch_history

# What the per-user tables are computed from.
BEHAVIOUR_COLUMNS = ("user_id", "session_id", "watch_date", "watch_duration_minutes", "device_type", "title",
                     "genre_primary", "completion_rate", "watch_ratio")


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_watch_history(spark, data_dir)


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_movies(spark, data_dir)


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_subscribers(spark, data_dir)


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated sessions with required keys."""
    return clean_log(log(spark, data_dir))


def joined_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated sessions joined to the current catalog, with ratios."""
    return enrich_sessions(clean_sessions(spark, data_dir), current_titles(movies(spark, data_dir)))


def windowed_sessions(spark: SparkSession, data_dir: str, horizons=(settings.HORIZON_DAYS,),
                      with_titles: bool = True, include_label: bool = True) -> DataFrame:
    """Sessions paired with each horizon whose feature or label window holds
    them, from the recent span materialised once, so the many branches of a
    report read a small table instead of re-deduplicating the log."""
    if with_titles:
        sessions = recent_joined_sessions(spark, data_dir, horizons)
    else:
        sessions = recent_sessions(spark, data_dir, horizons)
    bounds = observation_bounds(sessions, horizons)
    return attach_bounds(sessions, bounds, include_label=include_label)


def _span_days(horizons) -> int:
    return max(int(h) for h in horizons) + settings.FEATURE_WINDOW_DAYS


def recent_sessions(spark: SparkSession, data_dir: str, horizons=settings.HORIZONS) -> DataFrame:
    """Clean sessions that can fall in a feature or label window of
    ``horizons``, materialised once."""
    return recent_span(spark, data_dir, _span_days(horizons))


def recent_span(spark: SparkSession, data_dir: str, span_days: int) -> DataFrame:
    """Clean sessions of the last ``span_days`` days of the log, materialised once."""
    return materialize(recent_clean_sessions(log(spark, data_dir), span_days))


def recent_activity(spark: SparkSession, data_dir: str, horizons=(settings.HORIZON_DAYS,),
                    with_titles: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily partial sums per user over the recent span, materialised once: the input of all
    trailing features and labels. Rates and genres need ``with_titles``."""
    rows = log(spark, data_dir)
    last = latest_session_time(rows)
    sessions = recent_clean_sessions(rows, _span_days(horizons), last=last)
    if with_titles:
        sessions = enrich_sessions(sessions, current_titles(movies(spark, data_dir)))
    return materialize(daily_activity(with_age(sessions, last_date=last), by))


def received_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog-joined log rows with user and time present, repeated sessions kept."""
    raw = log(spark, data_dir).dropna(subset=["user_id", "watch_date"])
    return enrich_sessions(raw, current_titles(movies(spark, data_dir)))


def recent_joined_sessions(spark: SparkSession, data_dir: str,
                           horizons=settings.HORIZONS, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Joined sessions that can fall in a feature or label window of
    ``horizons``, materialised once for jobs that aggregate them many
    times (vocabularies, features, labels, thresholds). Only the recent
    span of the log is deduplicated whole and joined to the catalog, and only
    ``columns`` are read, shuffled and kept."""
    recent = recent_clean_sessions(log(spark, data_dir), _span_days(horizons))
    return materialize(enrich_sessions(recent, current_titles(movies(spark, data_dir))).select(*columns))


def recent_received_rows(spark: SparkSession, data_dir: str,
                         horizons=(settings.HORIZON_DAYS,)) -> DataFrame:
    """Catalog-joined received rows of the recent span, materialised once."""
    return materialize(observation_span(received_rows(spark, data_dir), horizons))
