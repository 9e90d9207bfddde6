"""A churn model that is trained once, saved, and scores the viewers of later periods.

What it needs travels with it: the scaling and the log scale of counts are stages of the saved
pipeline, and the genres and devices that its shares refer to lie beside it. So
a loaded model takes the daily activity of any later period as it comes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.operators.activity import trailing_behaviour
from viewlapse.operators.labels import require_two_classes
from viewlapse.operators.vocabulary import ShareVocabulary, load_vocabulary
from viewlapse.plans.datasets import activity_vocabulary
from viewlapse.session import materialize

COUNTS = ("sessions_7d", "sessions_14d", "sessions_30d", "watch_minutes_30d")
OTHERS = ("recency_days", "dow_entropy_30d", "saved_genre_share", "saved_device_share")


def raw_features(activity: DataFrame, cutoffs: Sequence[int], vocabulary: ShareVocabulary) -> DataFrame:
    """Features and label of the viewers at each cutoff, in days before the latest session.

    The shares are those of the vocabulary's genres and devices together; 0 when a viewer has none that is known.
    """
    users = trailing_behaviour(activity, cutoffs, vocabulary=vocabulary)
    return users.select("horizon_days", F.col("cutoff").alias("scored_at"), "user_id", *COUNTS, "recency_days", "dow_entropy_30d",
                        (1 - F.col("genre_share_other")).alias("saved_genre_share"), F.col("device_share_sum_top").alias("saved_device_share"), "churn")


@dataclass(frozen=True)
class ChurnModel:
    """A fitted pipeline and the genres and devices it was trained with."""

    pipeline: PipelineModel
    vocabulary: ShareVocabulary

    def save(self, spark: SparkSession, path: str) -> None:
        """Write both below ``path``; fails when there is a model already."""
        self.pipeline.save(f"{path}/pipeline")
        self.vocabulary.save(spark, f"{path}/vocabulary")

    def score(self, activity: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
        """``scored_at, user_id, saved_genre_share, saved_device_share, churn_probability`` of the viewers at each cutoff."""
        users = raw_features(activity, cutoffs, self.vocabulary.at(cutoffs))
        return self.pipeline.transform(users).select(
            "scored_at", "user_id", "saved_genre_share", "saved_device_share", vector_to_array("probability")[1].alias("churn_probability"))


def load_model(spark: SparkSession, path: str) -> ChurnModel:
    """Read back what :meth:`ChurnModel.save` wrote."""
    return ChurnModel(PipelineModel.load(f"{path}/pipeline"), load_vocabulary(spark, f"{path}/vocabulary"))


def train_model(activity: DataFrame, cutoff: int, horizon: int = settings.HORIZON_DAYS, max_iter: int = 200) -> ChurnModel:
    """Fit on the viewers at ``cutoff`` days before the latest session; they churn when the next ``horizon`` days have no session.

    ``activity`` are daily sums by genre and device. Raises ValueError when the viewers are all of one class.
    """
    vocabulary = activity_vocabulary(activity, (cutoff,))
    known = activity.where(F.col("age_days") >= cutoff - horizon)  # what follows the label's days isn't known yet
    users = materialize(raw_features(known, (cutoff,), vocabulary).withColumn("churn", F.col("churn").cast("double")))
    require_two_classes(users)
    logs = ", ".join(f"log1p(greatest(coalesce({c}, 0), 0)) AS log_{c}" for c in COUNTS)  # one busy account doesn't set the scale
    stages = [SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
              VectorAssembler(inputCols=[f"log_{c}" for c in COUNTS] + list(OTHERS), outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              LogisticRegression(featuresCol="features", labelCol="churn", maxIter=max_iter, regParam=1.0 / users.count(), standardization=False)]
    return ChurnModel(Pipeline(stages=stages).fit(users), vocabulary)
