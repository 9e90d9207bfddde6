"""Audience jobs: value scores for retention offers, monthly retention, profile features for
churn models, churn by country and by completion trend, survival by plan, drift and tastes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.functions import days, nan_to_null, whole_days_between
from viewlapse.jobs import common
from viewlapse.operators.activity import daily_activity, deal_by_day, period_behaviour, with_age
from viewlapse.operators.audience import (
    country_of_viewing, distribution_shift, main_country, monthly_retention, rank_score, reach_by_group, survival)
from viewlapse.operators.cleaning import latest_per_key, session_rates
from viewlapse.operators.cohorts import churn_by_group
from viewlapse.operators.ranking import exact_median, exact_percentiles
from viewlapse.plans.sessions import current_titles
from viewlapse.session import materialize
from viewlapse.sources import read_country_names

H, WINDOW = settings.HORIZON_DAYS, settings.FEATURE_WINDOW_DAYS


def _profiles(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of each user's last received profile."""
    subscribers = common.subscribers(spark, data_dir).select("user_id", "ingest_seq", *columns)
    return latest_per_key(subscribers, "user_id").drop("ingest_seq")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monthly spend of every viewer, each scored from 1 to 5 (best),
    to aim retention offers; the spend score is NULL where the spend is unknown."""
    sessions = with_age(materialize(common.clean_sessions(spark, data_dir).select("user_id", "watch_date")))
    users = sessions.groupBy("user_id").agg(F.min("age_days").alias("recency_days"), F.count(F.lit(1)).alias("sessions"))
    spend = _profiles(spark, data_dir, "monthly_spend").withColumn("monthly_spend", nan_to_null("monthly_spend"))
    scored = materialize(users.join(spend, on="user_id", how="left"))
    scored = rank_score(scored, "recency_days", "recency_score", descending=True)
    scored = rank_score(scored, "sessions", "frequency_score")
    return rank_score(scored, "monthly_spend", "monetary_score")


def viewer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For viewers grouped by the month they first watched, the share who watch in each later month."""
    return monthly_retention(common.clean_sessions(spark, data_dir).select("user_id", "watch_date"))


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned profile features of every labelled viewer, to use in a churn model beside viewing
    behaviour: missing ages become the median age of all profile records, missing gender Unknown."""
    users = period_behaviour(common.recent_activity(spark, data_dir), 1, 1)
    profiles = _profiles(spark, data_dir, "age", "gender", "subscription_plan", "monthly_spend",
                         "household_size", "subscription_start_date")
    median = exact_median(common.subscribers(spark, data_dir), "age").agg(F.max("value").alias("_median"))
    return users.join(profiles, on="user_id", how="left").crossJoin(F.broadcast(median)).select(
        "user_id", F.coalesce(nan_to_null("age"), "_median").alias("age"),
        F.coalesce("gender", F.lit("Unknown")).alias("gender"), "subscription_plan",
        nan_to_null("monthly_spend").alias("monthly_spend"), "household_size",
        F.datediff("cutoff", "subscription_start_date").alias("tenure_days"), "churn")


def heavy_user_churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of the fifth of viewers with the most minutes, by the country they mostly watch
    from; different spellings of one country count as one."""
    aged = with_age(common.recent_span(spark, data_dir, H + WINDOW))
    users = materialize(period_behaviour(daily_activity(aged), 1, 1).select(
        "user_id", "churn", F.coalesce("watch_minutes_30d", F.lit(0.0)).alias("minutes")))
    bar = exact_percentiles(users, "minutes", [settings.HEAVY_QUANTILE]).select(F.col("value").alias("_bar"))
    heavy = users.crossJoin(F.broadcast(bar)).where(F.round("minutes", 6) >= F.round("_bar", 6))
    window = country_of_viewing(aged.where(F.col("age_days") >= H), read_country_names(spark, data_dir))
    return churn_by_group(heavy.join(main_country(window), on="user_id", how="left"), "country")


def churn_by_completion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of viewers who finish less, as much or more of what they start in the two weeks
    before the cutoff than in the sixteen days before those."""
    aged = session_rates(with_age(common.recent_span(spark, data_dir, H + WINDOW)))
    age, rate = F.col("age_days"), F.col("completion_rate")
    users = aged.groupBy("user_id").agg(
        F.round(F.avg(F.when((age >= H) & (age < 2 * H), rate)), 9).alias("_recent"),
        F.round(F.avg(F.when(age >= 2 * H, rate)), 9).alias("_earlier"),
        F.count_if(age >= H).alias("_active"), (F.count_if(age < H) == 0).cast("int").alias("churn"))
    change = F.col("_recent") - F.col("_earlier")
    trend = F.when(change < 0, "declining").when(change > 0, "rising").when(change == 0, "steady").otherwise("unknown")
    return churn_by_group(users.where("_active > 0").withColumn("trend", trend), "trend")


def churn_survival_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long viewers of each subscription plan keep watching. Whoever watched in the last 30 days
    counts as still active, not as lost."""
    users = materialize(common.clean_sessions(spark, data_dir).groupBy("user_id").agg(
        F.min("watch_date").alias("first"), F.max("watch_date").alias("last")))
    latest = users.agg(F.max("last").alias("latest"))
    lives = users.crossJoin(F.broadcast(latest)).select(
        "user_id", whole_days_between("first", "last").alias("tenure_days"), (F.col("last") <= F.col("latest") - days(WINDOW)).cast("int").alias("ended"))
    return survival(lives.join(_profiles(spark, data_dir, "subscription_plan"), on="user_id", how="left"), "subscription_plan")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far viewing behaviour has moved in each 14-day period from the period before, on which its churn model was
    trained: a large drift says that the model needs training again."""
    sessions = materialize(common.clean_sessions(spark, data_dir).select("user_id", "watch_date", "watch_duration_minutes"))
    span = sessions.agg(F.count(F.lit(1)).alias("rows"), F.max("watch_date").cast("string").alias("last"),
                        F.coalesce(whole_days_between(F.min("watch_date"), F.max("watch_date")), F.lit(0)).alias("days")).first()
    periods = max((span["days"] - WINDOW - H) // H + 1, 0)
    users = period_behaviour(daily_activity(deal_by_day(with_age(sessions, last_date=span["last"]), span["rows"])), 0, periods)
    shift = distribution_shift(users.withColumn("watch_minutes_30d", F.round("watch_minutes_30d", 6)),
                               ["recency_days", "sessions_30d", "watch_minutes_30d"], periods)
    cutoff = F.lit(span["last"]).cast("timestamp_ntz") - days(F.col("period") * H)
    return shift.select(cutoff.alias("cutoff"), "feature", "users", "training_users", "drift")


def genre_taste_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which genres each age group and gender watches more or less than viewers overall. Every viewer counts once."""
    watched = common.clean_sessions(spark, data_dir).select("user_id", "movie_id").distinct()
    genres = current_titles(common.movies(spark, data_dir)).select("movie_id", "genre_primary").where("genre_primary is not null")
    tastes = watched.join(genres, on="movie_id").groupBy("user_id").agg(F.collect_set("genre_primary").alias("genres"))
    age = F.col("age").cast("double")
    decade = F.when(F.abs(age) < float("inf"), F.floor(age / 10) * 10).cast("int")
    profiles = _profiles(spark, data_dir, "age", "gender").select(
        "user_id", decade.alias("age_group"), F.coalesce("gender", F.lit("Unknown")).alias("gender"))
    return reach_by_group(materialize(tastes.join(profiles, on="user_id")), ["age_group", "gender"], "genres", "genre")
