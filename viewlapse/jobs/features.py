"""Per-user feature jobs at the default horizon (14 days) and window (30 days).

Each job returns one family of features for the users with a clean session
in the feature window, straight from the shared conditional aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.jobs import common
from viewlapse.operators.activity import CATEGORIES, trailing_behaviour
from viewlapse.operators.features import (
    category_counts,
    category_entropy,
    category_shares,
    favourite_category,
    top_categories,
    user_behaviour,
)
from viewlapse.operators.ranking import exact_median
from viewlapse.operators.windows import attach_bounds, observation_bounds
from viewlapse.plans.datasets import KEYS, activity_vocabulary, user_features as build_user_features

H = settings.HORIZON_DAYS


def _trailing(spark, data_dir, with_titles=False, **kw) -> DataFrame:
    return trailing_behaviour(common.recent_activity(spark, data_dir, (H,), with_titles), (H,), **kw)


def user_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last session before the cutoff and whole days from it to the cutoff."""
    return _trailing(spark, data_dir).select("user_id", "last_watch", "recency_days")


def trailing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions in the last 7, 14 and 30 days before the cutoff."""
    return _trailing(spark, data_dir).select("user_id", "sessions_7d", "sessions_14d", "sessions_30d")


def trailing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes watched in the last 7, 14 and 30 days; NULL without minutes."""
    return _trailing(spark, data_dir).select(
        "user_id", "watch_minutes_7d", "watch_minutes_14d", "watch_minutes_30d")


def trailing_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean watch ratio and completion rate over the last 7, 14 and 30 days."""
    return _trailing(spark, data_dir, with_titles=True).select(
        "user_id", "avg_watch_ratio_7d", "avg_watch_ratio_14d", "avg_watch_ratio_30d",
        "avg_completion_rate_7d", "avg_completion_rate_14d", "avg_completion_rate_30d")


def weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of feature-window sessions on Saturday or Sunday."""
    return _trailing(spark, data_dir, windows=()).select("user_id", "weekend_share_30d")


def weekday_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy in nats of the weekdays of feature-window sessions."""
    return _trailing(spark, data_dir, windows=()).select("user_id", "dow_entropy_30d")


def activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of day gaps between distinct active dates."""
    return _trailing(spark, data_dir, windows=()).select(
        "user_id", "gap_mean_days_30d", "gap_std_days_30d")


def distinct_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles, genres and devices in the feature window."""
    windowed = common.windowed_sessions(spark, data_dir, (H,))
    return user_behaviour(windowed, windows=()).select(
        "user_id", "unique_titles", "unique_genres", "unique_devices")


def median_watch_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median watch ratio per user over the feature window; NULL without ratios."""
    windowed = common.windowed_sessions(spark, data_dir, (H,))
    users = user_behaviour(windowed, windows=()).select(*KEYS)
    med = exact_median(windowed.where("in_feature"), "watch_ratio", KEYS)
    return (users.join(med, on=KEYS, how="left")
            .select("user_id", F.col("value").alias("median_watch_ratio_30d")))


def median_watch_ratio_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-user median watch ratio (rank error within 1% of n)."""
    windowed = common.windowed_sessions(spark, data_dir, (H,))
    feat = windowed.where("in_feature")
    return (feat.groupBy(*KEYS)
            .agg(F.percentile_approx("watch_ratio", 0.5, 10000).alias("median_watch_ratio_30d"))
            .select("user_id", "median_watch_ratio_30d"))


def genre_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feature-window sessions per (user, genre)."""
    windowed = common.windowed_sessions(spark, data_dir, (H,))
    return category_counts(windowed, "genre_primary", name="sessions").select(
        "user_id", F.col("category").alias("genre"), "sessions")


def genre_entropy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy in nats of genres over distinct feature-window sessions."""
    windowed = common.windowed_sessions(spark, data_dir, (H,))
    users = user_behaviour(windowed, windows=()).select(*KEYS)
    ent = category_entropy(category_counts(windowed, "genre_primary"), KEYS, "genre_entropy_30d")
    return users.join(ent, on=KEYS, how="left").select(
        "user_id", F.coalesce("genre_entropy_30d", F.lit(0.0)).alias("genre_entropy_30d"))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten genres with most distinct feature-window sessions."""
    windowed = common.windowed_sessions(spark, data_dir, (H,))
    top = top_categories(category_counts(windowed, "genre_primary"), settings.TOP_GENRES)
    return top.select(F.col("category_rank").cast("int").alias("genre_rank"),
                      F.col("category").alias("genre"), F.col("total").cast("bigint").alias("sessions"))


def _long_shares(spark, data_dir, col, k, name):
    windowed = common.windowed_sessions(spark, data_dir, (H,), with_titles=(col == "genre_primary"))
    users = user_behaviour(windowed, windows=()).select(*KEYS)
    counts = category_counts(windowed, col)
    shares = category_shares(users, counts, top_categories(counts, k))
    return shares.select("user_id", F.col("category").alias(name), "share")


def genre_share_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and global top-ten genre: the user's share of genred sessions."""
    return _long_shares(spark, data_dir, "genre_primary", settings.TOP_GENRES, "genre")


def device_share_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and global top-five device: the user's share of sessions with a device."""
    return _long_shares(spark, data_dir, "device_type", settings.TOP_DEVICES, "device")


def _top_share_total(spark, data_dir, col, k):
    windowed = common.windowed_sessions(spark, data_dir, (H,), with_titles=(col == "genre_primary"))
    users = user_behaviour(windowed, windows=()).select(*KEYS)
    counts = category_counts(windowed, col)
    top = top_categories(counts, k)
    in_top = counts.join(F.broadcast(top.select("horizon_days", "category")),
                         on=["horizon_days", "category"], how="left_semi")
    top_n = in_top.groupBy(*KEYS).agg(F.sum("n").alias("_top"))
    all_n = counts.groupBy(*KEYS).agg(F.sum("n").alias("_all"))
    return users.join(top_n, on=KEYS, how="left").join(all_n, on=KEYS, how="left")


def genre_share_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of genred sessions outside the global top ten; 1 without genres."""
    t = _top_share_total(spark, data_dir, "genre_primary", settings.TOP_GENRES)
    other = F.when(F.coalesce(F.col("_all"), F.lit(0)) > 0,
                   F.greatest(F.lit(0.0), 1.0 - F.coalesce(F.col("_top"), F.lit(0)) / F.col("_all")))
    return t.select("user_id", other.otherwise(F.lit(1.0)).alias("genre_share_other"))


def device_share_sum_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total share of sessions on the global top-five devices; 0 without devices."""
    t = _top_share_total(spark, data_dir, "device_type", settings.TOP_DEVICES)
    s = F.when(F.coalesce(F.col("_all"), F.lit(0)) > 0, F.coalesce(F.col("_top"), F.lit(0)) / F.col("_all"))
    return t.select("user_id", s.otherwise(F.lit(0.0)).alias("device_share_sum_top"))


def _row_window(spark, data_dir):
    """Received rows in the feature window recomputed from those rows, and
    the users with a clean session in that same window.

    The latest received row is never older than the latest clean session, so
    the recent span of either covers the window and no older row is joined."""
    rows = common.recent_received_rows(spark, data_dir, (H,))
    bounds = observation_bounds(rows, [H])
    windowed = attach_bounds(rows, bounds, include_label=False)
    clean = attach_bounds(common.recent_sessions(spark, data_dir, (H,)).select("user_id", "watch_date"),
                          bounds, include_label=False)
    users = clean.where("in_feature").select(*KEYS).distinct()
    return windowed, users


def top_genre_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite genre by received rows and number of distinct genres."""
    windowed, users = _row_window(spark, data_dir)
    fav = favourite_category(windowed, "genre_primary", KEYS, "top_genre", "genre_diversity")
    return users.join(fav, on=KEYS, how="left").select(
        "user_id", "top_genre", F.coalesce("genre_diversity", F.lit(0)).cast("bigint").alias("genre_diversity"))


def top_device_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite device by received rows and number of distinct devices."""
    windowed, users = _row_window(spark, data_dir)
    fav = favourite_category(windowed, "device_type", KEYS, "top_device", "device_diversity")
    return users.join(fav, on=KEYS, how="left").select(
        "user_id", "top_device", F.coalesce("device_diversity", F.lit(0)).cast("bigint").alias("device_diversity"))


def genre_entropy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy in nats of genres weighted by received rows."""
    windowed, users = _row_window(spark, data_dir)
    ent = category_entropy(category_counts(windowed, "genre_primary"), KEYS, "genre_entropy")
    return users.join(ent, on=KEYS, how="left").select(
        "user_id", F.coalesce("genre_entropy", F.lit(0.0)).alias("genre_entropy"))


def original_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean own-production flag of feature-window sessions, clipped to [0, 1]."""
    from viewlapse.operators.cohorts import flag_share

    windowed = common.windowed_sessions(spark, data_dir, (H,))
    return flag_share(windowed).select("user_id", "original_share")


def genre_share_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 80th percentile of each top-ten genre share over the population."""
    shares = genre_share_top(spark, data_dir)
    return shares.groupBy("genre").agg(
        F.percentile_approx("share", settings.HEAVY_QUANTILE, 10000).alias("threshold"))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34 behaviour features per user at the 14-day horizon, missing values kept."""
    activity = common.recent_activity(spark, data_dir, (H,), with_titles=True, by=CATEGORIES)
    return build_user_features(activity, (H,)).drop("horizon_days", "cutoff", "sessions_in_horizon", "churn")


def share_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which genres and devices get a share column at each horizon, and the column's name."""
    activity = common.recent_activity(spark, data_dir, settings.HORIZONS, with_titles=True, by=CATEGORIES)
    return activity_vocabulary(activity, settings.HORIZONS).table(spark)


def session_quality_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recently active user, the shares of HD, 4K, SD and Ultra HD among the sessions
    of the feature window whose picture quality is known; 0 when none is."""
    sessions = common.windowed_sessions(spark, data_dir, with_titles=False, include_label=False).where("in_feature")
    known = F.count("quality")
    shares = [F.coalesce(F.try_divide(F.count_if(F.col("quality") == quality), known), F.lit(0.0)).alias(f"quality_share_{name}")
              for name, quality in (("hd", "HD"), ("4k", "4K"), ("sd", "SD"), ("ultra_hd", "Ultra HD"))]
    return sessions.groupBy("user_id").agg(*shares)
