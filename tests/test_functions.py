"""Column functions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from viewlapse.functions import clip, entropy_from_counts, flag_to_int, nan_to_null, safe_share, whole_days_between


def test_flag_to_int_spellings(spark):
    values = ["True", "false", "1", "0.0", " yes ", "n", "2", "-1", "unknown", None, "TRUE", "0.7",
              "inf", "NaN", "Y", "t", "", " yes ", "1e1", "-0.9"]
    want = [1, 0, 1, 0, 1, 0, 2, -1, 0, 0, 1, 0, 0, 0, 1, 1, 0, 1, 10, 0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(flag_to_int("v")).collect()]
    assert got == want


def test_whole_days_rounds_down_by_24_hours(spark):
    rows = [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1), 0),
            (dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 3, 0), 2),
            (dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 3, 11, 59), 1)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want int")
    for r in df.select(whole_days_between("a", "b").alias("got"), "want").collect():
        assert r.got == r.want


def test_entropy_from_counts(spark):
    df = spark.createDataFrame([([1, 1],), ([5],), ([],), ([0, 0],), ([1, 2, 3, 0],)], "c array<int>")
    got = [r[0] for r in df.select(entropy_from_counts(F.col("c"))).collect()]
    p = [1 / 6, 2 / 6, 3 / 6]
    want = [math.log(2), 0.0, 0.0, 0.0, -sum(x * math.log(x) for x in p)]
    assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got, want))


def test_nan_clip_and_share(spark):
    df = spark.createDataFrame([(float("nan"), 4.0, 0), (2.0, -1.0, 4), (None, 9.0, None)],
                               "x double, y double, n int")
    rows = df.select(nan_to_null("x").alias("x"), clip("y", 0.0, 3.0).alias("y"),
                     safe_share(F.lit(1), "n").alias("s")).collect()
    assert [r.x for r in rows] == [None, 2.0, None]
    assert [r.y for r in rows] == [3.0, 0.0, 3.0]
    assert [r.s for r in rows] == [0.0, 0.25, 0.0]
