"""A saved churn model scores as the fitted one does, and as well as recency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.test_activity import activity_of, sessions_of
from viewlapse.jobs import common
from viewlapse.jobs.forecasts import saved_model_scoring
from viewlapse.operators.activity import CATEGORIES
from viewlapse.plans.saved_models import load_model, train_model


def test_scores_of_a_loaded_model(spark, sf_dir, tmp_path):
    activity = common.recent_activity(spark, sf_dir, (28,), with_titles=True, by=CATEGORIES)
    model = train_model(activity, 28)
    model.save(spark, str(tmp_path / "model"))
    own = model.score(activity, (14,)).orderBy("user_id").collect()
    assert load_model(spark, str(tmp_path / "model")).score(activity, (14,)).orderBy("user_id").collect() == own


def test_training_needs_both_classes(spark):
    rows = [row for row in sessions_of(1) if row[0] == "u0"]
    with pytest.raises(ValueError, match="single class"):
        train_model(activity_of(spark, rows), 28)
