"""Operators checked against brute-force Python on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlapse.operators.cleaning import current_catalog, latest_per_key
from viewlapse.operators.ranking import exact_percentiles, running_max_before, running_totals
from viewlapse.plans.sessions import clean_log, recent_clean_sessions
from viewlapse.sources.tables import MOVIES_SCHEMA, conform_schema


def test_latest_per_key_uses_arrival_order(spark):
    rows = [("s1", dt.datetime(2024, 5, 1), 1), ("s1", dt.datetime(2024, 4, 1), 7),
            ("s2", dt.datetime(2024, 5, 2), 3), ("s2", dt.datetime(2024, 5, 2), 3),
            ("s3", None, 9)]
    df = spark.createDataFrame(rows, "session_id string, watch_date timestamp_ntz, ingest_seq long")
    got = {r.session_id: (r.watch_date, r.ingest_seq) for r in latest_per_key(df, "session_id").collect()}
    assert got == {"s1": (dt.datetime(2024, 4, 1), 7), "s2": (dt.datetime(2024, 5, 2), 3), "s3": (None, 9)}


def test_recent_clean_sessions_match_dedup_then_filter(spark):
    """Brute force: deduplicate every session by arrival, then keep the
    recent span. Odd rows: a recent record replaced by an older-dated
    resend, exact copies, a session whose last record lacks its user, and
    a row without a session."""
    t = dt.datetime
    rows = [
        ("s1", "u1", t(2024, 6, 30), 1), ("s1", "u1", t(2024, 1, 1), 2),
        ("s2", "u1", t(2024, 6, 29), 3), ("s2", "u1", t(2024, 6, 29), 3),
        ("s3", "u2", t(2024, 5, 1), 4), ("s3", "u2", t(2024, 6, 28), 5),
        ("s4", "u2", t(2024, 6, 27), 6), ("s4", None, t(2024, 6, 27), 9),
        ("s5", "u3", t(2024, 7, 1, 12), 7), ("s6", "u3", t(2024, 6, 1, 12), 8),
        (None, "u3", t(2024, 7, 2), 10),
    ]
    df = spark.createDataFrame(rows, "session_id string, user_id string, watch_date timestamp_ntz, "
                                     "ingest_seq long").withColumn("watch_duration_minutes", F.lit(1.0))
    for span in (1, 3, 30, 400):
        got = sorted(r.ingest_seq for r in recent_clean_sessions(df, span).collect())
        clean = clean_log(df).collect()
        last = max(r.watch_date for r in clean)
        want = sorted(r.ingest_seq for r in clean if r.watch_date > last - dt.timedelta(days=span))
        assert got == want, span
    empty = df.where(F.lit(False))
    assert recent_clean_sessions(empty, 30).count() == 0


def test_dedup_with_one_hot_session(spark):
    """One session holds a third of the rows, spread over many input
    partitions and including copies of its last record."""
    t = dt.datetime
    hot = [("hot", "u0", t(2024, 6, 1) + dt.timedelta(minutes=i % 97), i) for i in range(1, 601)]
    hot += [hot[-1]] * 3
    rest = [(f"s{i}", f"u{i % 7}", t(2024, 6, 1 + i % 20), 1000 + i) for i in range(1200)]
    df = (spark.createDataFrame(hot + rest, "session_id string, user_id string, watch_date timestamp_ntz, "
                                           "ingest_seq long")
          .repartition(16).withColumn("watch_duration_minutes", F.lit(1.0)))
    out = latest_per_key(df, "session_id").collect()
    assert len(out) == 1201
    hot_rows = [r for r in out if r.session_id == "hot"]
    assert [(r.ingest_seq, r.watch_date) for r in hot_rows] == [(600, t(2024, 6, 1) + dt.timedelta(minutes=600 % 97))]
    recent = recent_clean_sessions(df, 5).collect()
    clean = clean_log(df).collect()
    last = max(r.watch_date for r in clean)
    assert sorted(r.ingest_seq for r in recent) == sorted(
        r.ingest_seq for r in clean if r.watch_date > last - dt.timedelta(days=5))


def test_current_catalog_prefers_undated_then_latest_then_last(spark):
    d = dt.date
    rows = [("m1", d(2024, 1, 1), 1), ("m1", None, 2), ("m1", d(2025, 1, 1), 3),
            ("m2", d(2024, 1, 1), 4), ("m2", d(2025, 1, 1), 5), ("m2", d(2025, 1, 1), 6),
            ("m3", None, 7), ("m3", None, 8)]
    df = spark.createDataFrame(rows, "movie_id string, added_to_platform date, ingest_seq long")
    got = {r.movie_id: r.ingest_seq for r in current_catalog(df).collect()}
    assert got == {"m1": 2, "m2": 6, "m3": 8}


def test_conform_schema_requires_keys_and_adds_optional(spark):
    df = spark.createDataFrame([("m1", "12.5")], "movie_id string, duration_minutes string")
    out = conform_schema(df, MOVIES_SCHEMA, ("movie_id",))
    row = out.collect()[0]
    assert row.duration_minutes == 12.5 and row.title is None
    with pytest.raises(ValueError):
        conform_schema(df.drop("movie_id"), MOVIES_SCHEMA, ("movie_id",))


def test_running_totals_match_cumsum(spark):
    rnd = random.Random(3)
    rows = [(g, i, rnd.randint(-5, 20)) for g in ("a", "b") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    out = running_totals(df, ["k"], ["v"], partition=["g"], buckets=7).collect()
    want = {}
    for g in ("a", "b"):
        acc = 0
        for (gg, k, v) in rows:
            if gg == g:
                acc += v
                want[(g, k)] = acc
    assert {(r.g, r.k): r.v_cum for r in out} == want


@pytest.mark.parametrize("buckets", [2, 5, None])
@pytest.mark.parametrize("probs", [[0.25, 0.5, 0.75], [0.0, 0.1, 1.0]])
def test_exact_percentiles_match_numpy(spark, probs, buckets):
    """Groups of 301, 301 and 2 values and a group with a NULL key, for any number of ranges."""
    rnd = random.Random(5)
    rows = [(g, float(rnd.choice([1, 2, 2, 3, 10, 11.5, rnd.random()]))) for g in ("x", "y") for _ in range(301)]
    rows += [("x", None), ("y", float("nan")), ("z", 4.0), ("z", 6.0), ("w", None), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = exact_percentiles(df, "v", probs, partition=["g"], buckets=buckets).collect()
    got = {(r.g, r.prob): r.value for r in out}
    assert len(out) == 4 * len(probs)
    for g in ("x", "y", "z", None):
        vals = np.array([v for gg, v in rows if gg == g and v is not None and not math.isnan(v)])
        for p in probs:
            assert math.isclose(got[(g, p)], float(np.percentile(vals, p * 100)), rel_tol=1e-12)


def test_running_max_before(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice([None, rnd.randint(0, 1000)])) for i in range(1, 800)]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = {r.seq: r.max_before for r in running_max_before(df, "seq", "t", buckets=9).collect()}
    best = None
    for seq, t in rows:
        assert got[seq] == best, seq
        if t is not None:
            best = t if best is None else max(best, t)


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _brute_ap(pairs):
    total_pos = sum(y for _, y in pairs)
    ap = 0.0
    for t in sorted({s for s, _ in pairs}, reverse=True):
        at = [y for s, y in pairs if s == t]
        ge = [y for s, y in pairs if s >= t]
        ap += sum(at) / total_pos * (sum(ge) / len(ge))
    return ap
