"""Model evaluation jobs: seeded split and folds, metric checks on a rule
score, and the two churn classifiers.

The metric jobs score users by ``recency_days / 30`` so that every metric
has an exact, model-free expected value; the model jobs train on the
compact table (14-day horizon) or, per horizon, on the full table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.jobs import common
from viewlapse.operators import metrics, models
from viewlapse.operators.features import user_behaviour
from viewlapse.operators.labels import require_two_classes
from viewlapse.operators.sampling import stratified_folds as folds_of, stratified_split as split_of
from viewlapse.plans import evaluation as plans
from viewlapse.plans.datasets import compact_dataset
from viewlapse.session import materialize

H = settings.HORIZON_DAYS


def labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled users at the 14-day horizon with recency and 30-day session
    count, and the rule score ``recency_days / 30``; materialised once,
    since every metric reads it several times (class totals, running
    counts, thresholds)."""
    windowed = common.windowed_sessions(spark, data_dir, (H,), with_titles=False)
    users = user_behaviour(windowed, windows=(settings.FEATURE_WINDOW_DAYS,))
    return materialize(users.select("user_id", "churn", "recency_days", "sessions_30d",
                                    (F.col("recency_days") / 30.0).alias("score"),
                                    ((F.col("recency_days") / 30.0) > 0.5).cast("int").alias("predicted")))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled users keeping class proportions."""
    return split_of(labelled_users(spark, data_dir).select("user_id", "churn")).select(
        "user_id", "churn", "is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded folds of labelled users keeping class proportions."""
    return folds_of(labelled_users(spark, data_dir).select("user_id", "churn")).select(
        "user_id", "churn", "fold")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency and 30-day session count centred and scaled (population deviation)."""
    users = labelled_users(spark, data_dir)
    z = models.standardize(users, users, ["recency_days", "sessions_30d"], "_z")
    return z.select("user_id", F.col("recency_days_z").alias("recency_z"), "sessions_30d_z")


def recency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule baseline: churn predicted when recency exceeds the horizon."""
    users = labelled_users(spark, data_dir)
    return users.select("user_id", "churn", "recency_days",
                        (F.col("recency_days") > H).cast("int").alias("predicted"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the recency score."""
    return metrics.roc_auc(labelled_users(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the recency score for the churn class."""
    return metrics.average_precision(labelled_users(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted churn for recency score above 0.5."""
    return metrics.confusion_matrix(labelled_users(spark, data_dir))


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the churn class for recency score above 0.5."""
    return metrics.f1_score(labelled_users(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages."""
    return metrics.classification_report(labelled_users(spark, data_dir))


def _compact(spark, data_dir) -> DataFrame:
    """The compact training table, materialised once: the class check, the
    split, the folds and every fit read it instead of recomputing the
    per-user features."""
    table = materialize(compact_dataset(common.recent_joined_sessions(spark, data_dir, (H,), common.BEHAVIOUR_COLUMNS)))
    require_two_classes(table.withColumn("horizon_days", F.lit(H)))
    return table


def logistic_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the standardised compact features; test ROC-AUC."""
    return plans.single_model_report(_compact(spark, data_dir), "logistic")


def forest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """400-tree random forest on the compact features; test ROC-AUC."""
    return plans.single_model_report(_compact(spark, data_dir), "forest")


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and class for every labelled user, from logistic
    regression fitted on the training users."""
    return plans.score_all_users(_compact(spark, data_dir))


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold ROC-AUC on the training users for both model types."""
    return plans.cross_validation_report(_compact(spark, data_dir))


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten standardised coefficients of largest magnitude."""
    return plans.predictor_report(_compact(spark, data_dir), "logistic")


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features with highest forest impurity importance."""
    return plans.predictor_report(_compact(spark, data_dir), "forest")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline, cross-validated and test metrics and top predictors of both
    models on the compact table."""
    return plans.evaluate_models(_compact(spark, data_dir))


def compare_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models on the full table at horizons 14 and 30."""
    return plans.compare_horizons(common.recent_joined_sessions(spark, data_dir, settings.HORIZONS, common.BEHAVIOUR_COLUMNS))
