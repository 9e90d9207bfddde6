"""Forecasting jobs: training snapshots over the whole log, the model's record over past periods,
and the users at risk now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.functions import whole_days_between
from viewlapse.jobs import common
from viewlapse.operators.activity import CATEGORIES, daily_activity, deal_by_day, deal_by_user, period_behaviour, with_age
from viewlapse.plans import forecasts as plans
from viewlapse.plans.saved_models import load_model, train_model
from viewlapse.session import materialize, scratch_path

STEP, WINDOW = settings.HORIZON_DAYS, settings.FEATURE_WINDOW_DAYS
BACKTEST_PERIODS = 5


def labelled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour and churn label of every active viewer at each 14-day cutoff whose
    feature window the log covers: training data from the whole log."""
    sessions = materialize(common.clean_sessions(spark, data_dir).select(
        "user_id", "watch_date", "watch_duration_minutes"))
    span = sessions.agg(F.count(F.lit(1)).alias("rows"), F.max("watch_date").cast("string").alias("last"),
                        F.coalesce(whole_days_between(F.min("watch_date"), F.max("watch_date")), F.lit(0)).alias("days")).first()
    activity = daily_activity(deal_by_day(with_age(sessions, last_date=span["last"]), span["rows"]))
    return period_behaviour(deal_by_user(activity, span["rows"]), 1, F.lit((span["days"] - WINDOW) // STEP)).drop("period")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a churn model on the viewers of four weeks ago, save it, load it again and score
    the viewers of two weeks ago and of now."""
    activity = common.recent_activity(spark, data_dir, (2 * STEP,), with_titles=True, by=CATEGORIES)
    path = scratch_path(spark, "model")
    train_model(activity, 2 * STEP, STEP).save(spark, path)
    return load_model(spark, path).score(activity, (STEP, 0))


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model trained on one 14-day period ranks the churners of the next, for
    five periods, beside ranking by recency alone."""
    days_back = STEP * (BACKTEST_PERIODS + 1) + WINDOW
    return plans.churn_backtest(common.recent_span(spark, data_dir, days_back), BACKTEST_PERIODS)


def at_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every currently active viewer with the probability of not watching in the coming 14 days."""
    return plans.at_risk_users(common.recent_span(spark, data_dir, STEP + WINDOW))
