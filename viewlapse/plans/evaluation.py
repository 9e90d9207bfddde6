"""Model evaluation pipelines: split, baseline, cross-validation, test
metrics and top predictors, returned as report DataFrames.

Training tables are materialised once (checkpointed when the cluster names a
shared checkpoint folder, else persisted) because every fit scans them many
times. Only scalar metrics and one value per feature reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.operators import metrics, models
from viewlapse.operators.labels import require_two_classes
from viewlapse.operators.sampling import stratified_folds, stratified_split
from viewlapse.plans.datasets import COMPACT_FEATURES, churn_dataset

REPORT_SCHEMA = "horizon_days int, model string, metric string, item string, value double"
MODEL_NAMES = {"logistic": "logistic_regression", "forest": "random_forest"}


def training_split(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test users; raises when the table has churners only or none."""
    require_two_classes(table if "horizon_days" in table.columns else table.withColumn("horizon_days", F.lit(None).cast("int")))
    split = models.prepare_training(stratified_split(table))
    return split.where(~F.col("is_test")), split.where(F.col("is_test"))


def _fit(kind: str, train: DataFrame, test: DataFrame, features: Sequence[str], **params):
    """Fit one model; logistic regression sees features standardised by the
    training statistics. Returns the model and the scored test rows."""
    if kind == "logistic":
        model = models.fit_logistic(models.standardize(train, train, features), features, **params)
        return model, models.score(model, models.standardize(train, test, features))
    model = models.fit_forest(train, features, **params)
    return model, models.score(model, test)


def _rows(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def single_model_report(table: DataFrame, kind: str, horizon: int = settings.HORIZON_DAYS,
                        features: Sequence[str] = COMPACT_FEATURES) -> DataFrame:
    """Fit one model on the training users; report sizes and test ROC-AUC."""
    train, test = training_split(table)
    _, scored = _fit(kind, train, test, list(features))
    auc = metrics.roc_auc(scored, "probability_churn").first()["auc"]
    name = MODEL_NAMES[kind]
    return _rows(table.sparkSession, [
        (horizon, name, "train_users", None, float(train.count())),
        (horizon, name, "test_users", None, float(test.count())),
        (horizon, name, "test_auc", None, auc),
    ])


def score_all_users(table: DataFrame, features: Sequence[str] = COMPACT_FEATURES) -> DataFrame:
    """Fit logistic regression on the training users and score every
    labelled user: ``user_id, churn, is_test, probability_churn, predicted``."""
    features = list(features)
    split = models.prepare_training(stratified_split(table))
    train = split.where(~F.col("is_test"))
    model = models.fit_logistic(models.standardize(train, train, features), features)
    scored = models.score(model, models.standardize(train, split, features))
    return scored.select("user_id", "churn", "is_test", "probability_churn", "predicted")


def cross_validation_report(table: DataFrame, features: Sequence[str] = COMPACT_FEATURES,
                            horizon: int = settings.HORIZON_DAYS) -> DataFrame:
    """Mean and per-fold ROC-AUC over five stratified folds of the training users."""
    train, _ = training_split(table)
    folded = models.prepare_training(stratified_folds(train.drop("is_test")))
    rows = []
    for kind in ("logistic", "forest"):
        mean, per_fold = models.cross_validated_auc(folded, list(features), kind)
        rows.append((horizon, MODEL_NAMES[kind], "cv_auc_mean", None, mean))
        rows += [(horizon, MODEL_NAMES[kind], "cv_auc_fold", str(i), a) for i, a in enumerate(per_fold)]
    return _rows(table.sparkSession, rows)


def predictor_report(table: DataFrame, kind: str, features: Sequence[str] = COMPACT_FEATURES,
                     k: int = settings.TOP_PREDICTORS) -> DataFrame:
    """``rank, feature, value``: top standardised coefficients (sign kept) or
    forest importances of a model fitted on the training users."""
    train, test = training_split(table)
    model, _ = _fit(kind, train, test, list(features))
    pick = models.coefficient_table if kind == "logistic" else models.importance_table
    ranked = [(i + 1, n, v) for i, (n, v) in enumerate(pick(model, list(features), k))]
    return table.sparkSession.createDataFrame(ranked, "rank int, feature string, value double")


def _classification_rows(scored: DataFrame, horizon: int, name: str, prefix: str = "test"):
    rows = []
    for r in metrics.classification_report(scored).collect():
        for m in ("precision", "recall", "f1", "support"):
            if r[m] is not None:
                rows.append((horizon, name, f"{prefix}_{m}", r["label"], float(r[m])))
    return rows


def evaluate_models(table: DataFrame, features: Sequence[str] = COMPACT_FEATURES,
                    horizon: int = settings.HORIZON_DAYS, k: int = settings.TOP_PREDICTORS) -> DataFrame:
    """The compact-table evaluation: class counts of the split, the recency
    rule baseline on the test users (F1, confusion cells), cross-validated
    and test ROC-AUC, classification reports and top predictors of both
    models. Rows ``horizon_days, model, metric, item, value``."""
    features = list(features)
    train, test = training_split(table)
    rows = []
    for part, df in (("train", train), ("test", test)):
        for r in df.groupBy("churn").count().collect():
            rows.append((horizon, "split", f"{part}_users", str(r["churn"]), float(r["count"])))
    base = test.withColumn("predicted", (F.col("recency_days") > horizon).cast("int"))
    rows.append((horizon, "recency_baseline", "test_f1", None, metrics.f1_score(base).first()["f1"]))
    for r in metrics.confusion_matrix(base).collect():
        rows.append((horizon, "recency_baseline", "confusion", f"{r['actual']}{r['predicted']}", float(r["users"])))
    folded = models.prepare_training(stratified_folds(train.drop("is_test")))
    for kind in ("logistic", "forest"):
        name = MODEL_NAMES[kind]
        mean, _ = models.cross_validated_auc(folded, features, kind)
        rows.append((horizon, name, "cv_auc", None, mean))
        model, scored = _fit(kind, train, test, features)
        scored = models.prepare_training(scored)
        rows.append((horizon, name, "test_auc", None, metrics.roc_auc(scored, "probability_churn").first()["auc"]))
        rows += _classification_rows(scored, horizon, name)
        pick = models.coefficient_table if kind == "logistic" else models.importance_table
        label = "coefficient" if kind == "logistic" else "importance"
        rows += [(horizon, name, f"top_{label}", n, v) for n, v in pick(model, features, k)]
    return _rows(table.sparkSession, rows)


def compare_horizons(sessions: DataFrame, horizons: Sequence[int] = settings.HORIZONS,
                     k: int = settings.TOP_PREDICTORS) -> DataFrame:
    """For each horizon: the full table, both models cross-validated on the
    training users, test ROC-AUC and average precision, the forest's
    classification report and both models' top predictors."""
    rows = []
    for h in horizons:
        table = models.prepare_training(churn_dataset(sessions, h))
        features = models.feature_columns(table)
        train, test = training_split(table)
        folded = models.prepare_training(stratified_folds(train.drop("is_test")))
        for kind in ("logistic", "forest"):
            name = MODEL_NAMES[kind]
            mean, _ = models.cross_validated_auc(folded, features, kind)
            rows.append((h, name, "cv_auc", None, mean))
            model, scored = _fit(kind, train, test, features)
            scored = models.prepare_training(scored)
            rows.append((h, name, "test_auc", None, metrics.roc_auc(scored, "probability_churn").first()["auc"]))
            rows.append((h, name, "test_average_precision", None,
                         metrics.average_precision(scored, "probability_churn").first()["ap"]))
            if kind == "forest":
                rows += _classification_rows(scored, h, name)
            pick = models.coefficient_table if kind == "logistic" else models.importance_table
            label = "coefficient" if kind == "logistic" else "importance"
            rows += [(h, name, f"top_{label}", n, v) for n, v in pick(model, features, k)]
    return _rows(sessions.sparkSession, rows)
