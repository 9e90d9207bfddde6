"""The per-user tables: full features, compact features, preference enrichment.

All three start from the clean, catalog-joined sessions and the observation
bounds of one horizon; each is one lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlapse import settings
from viewlapse.operators.activity import CATEGORIES, at_horizons, daily_activity, trailing_behaviour, with_age
from viewlapse.operators.features import (
    category_counts,
    category_entropy,
    share_column_names,
    top_categories,
    user_behaviour,
)
from viewlapse.operators.labels import enforce_label_agreement
from viewlapse.operators.ranking import exact_median
from viewlapse.operators.vocabulary import ShareVocabulary, fit_vocabulary
from viewlapse.operators.windows import attach_bounds, observation_bounds, observation_span
from viewlapse.session import materialize

KEYS = ["horizon_days", "user_id"]

COMPACT_FEATURES = (
    "sessions_30d", "watch_minutes_30d", "avg_watch_ratio_30d", "median_watch_ratio_30d",
    "avg_completion_rate_30d", "unique_title_30d", "unique_genre_30d", "recency_days",
    "genre_entropy_30d",
)


def fill_missing_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL, NaN and infinite values of numeric ``cols`` become 0; counts stay integers."""
    out = {}
    for c in cols:
        dt = df.schema[c].dataType
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            x = F.col(c)
            out[c] = F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0)).otherwise(x)
        elif isinstance(dt, T.NumericType):
            out[c] = F.coalesce(F.col(c), F.lit(0).cast(dt))
    return df.withColumns(out) if out else df


def vocabulary(counts: DataFrame, k: int) -> list[str]:
    """The top-``k`` categories of one horizon as a Python list.

    Share columns are named after these values, so they must be known when
    the plan is built; at most ``k`` rows reach the Spark driver.
    """
    return [r["category"] for r in top_categories(counts, k).orderBy("category_rank").collect()]


def activity_vocabulary(activity: DataFrame, horizons: Sequence[int], window_days: int = settings.FEATURE_WINDOW_DAYS,
                        top_genres: int = settings.TOP_GENRES, top_devices: int = settings.TOP_DEVICES) -> ShareVocabulary:
    """The share columns for the feature windows of ``horizons``; ``activity`` is split by genre and device."""
    feature = at_horizons(activity, horizons, window_days).where("before_cutoff >= 0")
    return fit_vocabulary(feature, {"genre_primary": top_genres, "device_type": top_devices})


def user_features(activity: DataFrame, horizons: Sequence[int] = (settings.HORIZON_DAYS,), vocabulary: ShareVocabulary | None = None,
                  windows: Sequence[int] = settings.TRAILING_WINDOWS, window_days: int = settings.FEATURE_WINDOW_DAYS) -> DataFrame:
    """Up to 34 behaviour features per (horizon, user) with a session in the
    feature window, plus ``cutoff``, ``sessions_in_horizon`` and ``churn``.

    ``activity`` are the daily sums of clean, catalog-joined sessions by genre and device, best materialised.
    Share columns come from ``vocabulary``; without one it is fitted on the activity itself. Pass the one a
    model was trained with to score later users.
    """
    vocabulary = vocabulary or activity_vocabulary(activity, horizons, window_days)
    return trailing_behaviour(activity, horizons, windows, vocabulary, window_days).drop("last_watch")


def churn_dataset(sessions: DataFrame, horizon_days: int | Sequence[int] = settings.HORIZON_DAYS,
                  window_days: int = settings.FEATURE_WINDOW_DAYS,
                  windows: Sequence[int] = settings.TRAILING_WINDOWS, vocabulary: ShareVocabulary | None = None) -> DataFrame:
    """:func:`activity_dataset` from clean, catalog-joined sessions."""
    horizons = [horizon_days] if isinstance(horizon_days, int) else list(horizon_days)
    activity = materialize(daily_activity(with_age(observation_span(sessions, horizons, window_days)), CATEGORIES))
    return activity_dataset(activity, horizons, window_days, windows, vocabulary)


def activity_dataset(activity: DataFrame, horizons: Sequence[int], window_days: int = settings.FEATURE_WINDOW_DAYS,
                     windows: Sequence[int] = settings.TRAILING_WINDOWS, vocabulary: ShareVocabulary | None = None) -> DataFrame:
    """The full per-user table for all ``horizons``: features filled with 0, the
    label, and the constants ``horizon_days``, ``cutoff_date`` and
    ``feature_window_days``. The job fails if a label disagrees with its
    horizon count. A share column means the same category at every horizon, and is NULL where
    that isn't among the most frequent."""
    features = user_features(activity, horizons, vocabulary, windows, window_days)
    shares = [c for c in features.columns if c.startswith(("genre_share_", "device_share_"))]
    fixed = ("horizon_days", "user_id", "cutoff", "churn", *shares)
    filled = enforce_label_agreement(fill_missing_numbers(features, [c for c in features.columns if c not in fixed]))
    columns = [c for c in features.columns if c not in ("horizon_days", "cutoff")]
    return filled.select(*columns, "horizon_days", F.to_date("cutoff").alias("cutoff_date"), F.lit(window_days).alias("feature_window_days"))


def compact_features(sessions: DataFrame, bounds: DataFrame) -> DataFrame:
    """Nine 30-day features, the last session time and the label per
    (horizon, user); missing values stay NULL."""
    windowed = attach_bounds(sessions, bounds)
    beh = user_behaviour(windowed, windows=(30,))
    feat_rows = windowed.where("in_feature")
    median = exact_median(feat_rows, "watch_ratio", KEYS).withColumnRenamed("value", "median_watch_ratio_30d")
    entropy = category_entropy(category_counts(windowed, "genre_primary"), KEYS, "genre_entropy_30d")
    return (beh.join(median, on=KEYS, how="left").join(entropy, on=KEYS, how="left")
            .select(*KEYS, "sessions_30d", "watch_minutes_30d", "avg_watch_ratio_30d",
                    "median_watch_ratio_30d", "avg_completion_rate_30d",
                    F.col("unique_titles").alias("unique_title_30d"),
                    F.col("unique_genres").alias("unique_genre_30d"),
                    F.col("last_watch").alias("last_watch_in_feat"), "recency_days",
                    F.coalesce("genre_entropy_30d", F.lit(0.0)).alias("genre_entropy_30d"),
                    "sessions_in_horizon", "churn"))


def compact_dataset(sessions: DataFrame, horizon_days: int = settings.HORIZON_DAYS,
                    window_days: int = settings.FEATURE_WINDOW_DAYS) -> DataFrame:
    """The compact model table: nine features filled with 0, last session
    time, horizon session count and churn label."""
    bounds = observation_bounds(sessions, [horizon_days], window_days)
    feats = compact_features(sessions, bounds)
    return fill_missing_numbers(feats, list(COMPACT_FEATURES)).drop("horizon_days")


def preference_features(compact: DataFrame, rows: DataFrame,
                        horizon_days: int = settings.HORIZON_DAYS,
                        window_days: int = settings.FEATURE_WINDOW_DAYS,
                        top_genres: int = settings.TOP_GENRES,
                        top_devices: int = settings.TOP_DEVICES) -> DataFrame:
    """Enrich the compact table with preferences counted by received rows.

    ``rows`` are catalog-joined log rows with user and time present,
    repeated sessions kept; the cutoff is recomputed from them. Adds
    ``top_genre``, ``genre_diversity``, ``genre_entropy``, one
    ``genre_share_<g>`` per top genre by rows, ``top_device``,
    ``device_diversity`` and one ``device_share_<d>`` per top device.
    Numeric additions are filled with 0; favourites stay NULL when unknown.
    """
    from viewlapse.operators.features import favourite_category

    bounds = observation_bounds(rows, [horizon_days], window_days)
    windowed = attach_bounds(rows, bounds, include_label=False)
    g_counts = category_counts(windowed, "genre_primary")
    d_counts = category_counts(windowed, "device_type")
    genres = vocabulary(g_counts, top_genres)
    devices = vocabulary(d_counts, top_devices)
    beh = user_behaviour(windowed, windows=(), genre_vocab=genres, device_vocab=devices)
    gshare = share_column_names("genre_share_", genres, ["genre_share_other"])
    dshare = share_column_names("device_share_", devices, ["device_share_sum_top"])
    fav_g = favourite_category(windowed, "genre_primary", KEYS, "top_genre", "genre_diversity")
    fav_d = favourite_category(windowed, "device_type", KEYS, "top_device", "device_diversity")
    ent = category_entropy(g_counts, KEYS, "genre_entropy")
    prefs = (beh.select(*KEYS, *[F.col(f"`{c}`") for c in gshare + dshare])
             .join(fav_g, on=KEYS, how="left").join(fav_d, on=KEYS, how="left")
             .join(ent, on=KEYS, how="left").drop("horizon_days"))
    enriched = compact.join(prefs, on="user_id", how="left")
    added = ["genre_diversity", "genre_entropy", *gshare, "device_diversity", *dshare]
    ordered = [*compact.columns, "top_genre", "genre_diversity", "genre_entropy", *gshare,
               "top_device", "device_diversity", *dshare]
    return fill_missing_numbers(enriched.select(*[F.col(f"`{c}`") for c in ordered]), added)
