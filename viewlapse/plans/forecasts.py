"""Churn forecasts that respect time: a model learns from one period and scores a later one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.operators import metrics, models
from viewlapse.operators.labels import require_two_classes
from viewlapse.operators.activity import daily_activity, period_behaviour, with_age
from viewlapse.session import materialize

FEATURES = ["recency_days", *[f"log_sessions_{n}d" for n in settings.TRAILING_WINDOWS], "log_minutes"]


def _model_inputs(users: DataFrame) -> DataFrame:
    """Counts and minutes on a log scale, so that one very busy account doesn't set the scale for all."""
    minutes = F.greatest(F.coalesce("watch_minutes_30d", F.lit(0.0)), F.lit(0.0))
    return users.withColumns({
        **{f"log_sessions_{n}d": F.log1p(f"sessions_{n}d") for n in settings.TRAILING_WINDOWS},
        "log_minutes": F.log1p(minutes)})


def _scores(train: DataFrame, users: DataFrame) -> DataFrame:
    """``users`` with ``probability_churn`` from a logistic regression fitted on ``train``."""
    scaled = [f"{c}_scaled" for c in FEATURES]
    model = models.fit_logistic(models.standardize(train, train, FEATURES, "_scaled"), scaled)
    return models.score(model, models.standardize(train, users, FEATURES, "_scaled")).drop(*scaled)


def at_risk_users(sessions: DataFrame) -> DataFrame:
    """Churn probability over the coming 14 days of every user active at the latest session time.

    The model learns from the users active 14 days earlier, whose outcome is
    known; raises when all of them churned or none. ``sessions`` are clean and
    reach back at least 44 days.
    """
    users = materialize(_model_inputs(period_behaviour(daily_activity(with_age(sessions)), 0, 1)))
    train = users.where("period = 1")
    require_two_classes(train.withColumn("horizon_days", F.lit(settings.HORIZON_DAYS)))
    return _scores(train, users.where("period = 0")).select(
        "user_id", "recency_days", "sessions_30d", F.col("probability_churn").alias("churn_probability"))


def churn_backtest(sessions: DataFrame, periods: int = 5) -> DataFrame:
    """Per 14-day period: ROC-AUC of a model trained on the period before it, and of recency alone.

    ``sessions`` are clean and reach back ``14 * (periods + 1) + 30`` days. One row per
    period ``1..periods``, also for one without users; an AUC is NULL when the test users, or for the
    model the training users, lack a class.
    """
    spark = sessions.sparkSession
    activity = daily_activity(with_age(sessions))
    users = materialize(_model_inputs(period_behaviour(activity, 1, periods + 1)))
    sizes = users.groupBy("period").agg(F.count(F.lit(1)).alias("users"), F.sum("churn").alias("churners"))
    found = {r["period"]: (r["users"], r["churners"]) for r in sizes.collect()}

    def two_classes(period: int) -> bool:
        n, churners = found.get(period, (0, 0))
        return 0 < churners < n

    scored = [_scores(users.where(F.col("period") == p + 1), users.where(F.col("period") == p))
              for p in range(1, periods + 1) if two_classes(p) and two_classes(p + 1)]
    empty = users.where(F.lit(False)).withColumn("probability_churn", F.lit(0.0))
    for part in scored:
        empty = empty.unionByName(part.drop("predicted"))
    model_auc = metrics.roc_auc(materialize(empty), "probability_churn", by=["period"])
    recency_auc = metrics.roc_auc(users.where(F.col("period") <= periods), "recency_days", by=["period"])
    grid = spark.createDataFrame(
        [(p, found.get(p + 1, (0, 0))[0], *found.get(p, (0, None))) for p in range(1, periods + 1)],
        "period int, train_users bigint, test_users bigint, churners bigint")
    latest = sessions.agg(F.max("watch_date").alias("last_date"))
    return (grid.crossJoin(latest)
            .join(model_auc.withColumnRenamed("auc", "model_auc"), on="period", how="left")
            .join(recency_auc.withColumnRenamed("auc", "recency_auc"), on="period", how="left")
            .select("period", F.expr(f"last_date - make_dt_interval({settings.HORIZON_DAYS} * period)").alias("test_cutoff"),
                    "train_users", "test_users", F.try_divide("churners", "test_users").alias("churn_rate"),
                    "model_auc", "recency_auc"))
