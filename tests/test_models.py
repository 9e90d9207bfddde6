"""Cross-validation and repeated rows against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlapse.operators import profiling


@pytest.fixture(scope="module")
def viewers(spark):
    draw = random.Random(7)
    rows = []
    for i in range(400):
        quiet = draw.random()
        rows.append((f"u{i}", int(draw.random() < quiet), 1e6 + 30 * quiet, draw.gauss(0, 1), 5.0, i % 5))
    return spark.createDataFrame(rows, "user_id string, churn int, recency double, noise double, constant double, fold int").persist()


FEATURES = ["recency", "noise", "constant"]


@pytest.mark.parametrize("hashes", ["as they are", "first collides"])
def test_repeated_rows(spark, monkeypatch, hashes):
    rows = [("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), ("a", "b", float("nan")), ("a", "b", float("nan")), ("b", "a", None), (None, None, None)]
    if hashes == "first collides":
        plain = F.xxhash64
        monkeypatch.setattr(profiling.F, "xxhash64", lambda *cols: plain(*cols) % 2)
    df = spark.createDataFrame(rows, "x string, y string, z double")
    want = sum(n - 1 for n in Counter(map(repr, rows)).values())
    assert profiling.count_repeats(df, df.columns).head()[0] == want == 2
    assert profiling.count_repeats(df.limit(0), df.columns).head()[0] == 0
