"""Daily sums, share vocabularies and the tables made of them, against values worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from viewlapse.operators.activity import CATEGORIES, churn_labels, daily_activity, deal_by_day, trailing_behaviour, with_age
from viewlapse.operators.vocabulary import fit_vocabulary, load_vocabulary
from viewlapse.plans.datasets import activity_dataset, activity_vocabulary, churn_dataset, user_features

SCHEMA = ("user_id string, session_id string, watch_date timestamp_ntz, watch_duration_minutes double, "
          "watch_ratio double, completion_rate double, genre_primary string, device_type string")
END = dt.datetime(2024, 6, 30, 18, 30)


def sessions_of(seed, count=400):
    """Made-up sessions of eight users in the 70 days up to END, many of them on the edge of a day."""
    rng = random.Random(seed)
    rows = [("u0", "last", END, 5.0, 0.5, 0.5, "Drama", "TV")]
    for i in range(count):
        ago = dt.timedelta(days=rng.randrange(70), seconds=rng.choice([0, 0, 1, 66_600, rng.randrange(86_400)]))
        rows.append((f"u{min(rng.randrange(12), 7)}", f"s{i}", END - ago, rng.choice([None, -3.0, rng.uniform(1, 90)]), rng.choice([None, rng.random()]),
                     rng.choice([None, rng.random()]), rng.choice([None, "Drama", "drama", "Sci.Fi", "News"]), rng.choice([None, "TV", "tv", "Phone"])))
    return rows


def mean(values):
    return sum(values) / len(values) if values else None


def entropy(counts):
    total = sum(counts)
    return -sum(n / total * math.log(n / total) for n in counts if n)


def behaviour_by_hand(rows, horizon):
    cutoff = END - dt.timedelta(days=horizon)
    users = defaultdict(list)
    for row in rows:
        users[row[0]].append(row)
    for user, own in users.items():
        inside = [r for r in own if cutoff - dt.timedelta(days=30) < r[2] <= cutoff]
        if not inside:
            continue
        out = {"recency_days": (cutoff - max(r[2] for r in inside)).days, "last_watch": max(r[2] for r in inside), "cutoff": cutoff}
        for d in (7, 14, 30):
            recent = [r for r in inside if r[2] > cutoff - dt.timedelta(days=d)]
            minutes = [r[3] for r in recent if r[3] is not None]
            out |= {f"sessions_{d}d": len(recent), f"watch_minutes_{d}d": sum(minutes) if minutes else None,
                    f"avg_watch_ratio_{d}d": mean([r[4] for r in recent if r[4] is not None]),
                    f"avg_completion_rate_{d}d": mean([r[5] for r in recent if r[5] is not None])}
        dates = sorted({r[2].date() for r in inside})
        gaps = [(b - a).days for a, b in zip(dates, dates[1:])] or [0]
        out |= {"dow_entropy_30d": entropy(Counter(r[2].weekday() for r in inside).values()),
                "weekend_share_30d": mean([float(r[2].weekday() >= 5) for r in inside]), "gap_mean_days_30d": mean(gaps),
                "gap_std_days_30d": math.sqrt(mean([(g - mean(gaps)) ** 2 for g in gaps]))}
        after = sum(r[2] > cutoff for r in own)
        yield user, out | {"sessions_in_horizon": after, "churn": int(after == 0)}


def activity_of(spark, rows):
    return daily_activity(with_age(spark.createDataFrame(rows, SCHEMA)), CATEGORIES)


def test_trailing_behaviour_and_labels(spark):
    rows = sessions_of(1)
    activity = activity_of(spark, rows)
    found = {(r["horizon_days"], r["user_id"]): r.asDict() for r in trailing_behaviour(activity, (14, 30)).collect()}
    wanted = {(h, user): values for h in (14, 30) for user, values in behaviour_by_hand(rows, h)}
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        for name, value in values.items():
            assert found[key][name] == (pytest.approx(value) if isinstance(value, float) else value), (key, name)
    labels = {(r["horizon_days"], r["user_id"]): (r["sessions_in_horizon"], r["churn"]) for r in churn_labels(activity, (14, 30)).collect()}
    assert labels == {key: (values["sessions_in_horizon"], values["churn"]) for key, values in wanted.items()}


def shares_by_hand(rows, horizon, column, value):
    cutoff = END - dt.timedelta(days=horizon)
    known = defaultdict(list)
    for row in rows:
        if cutoff - dt.timedelta(days=30) < row[2] <= cutoff:
            known[row[0]].append(row[column])
    return {user: mean([float(v == value) for v in own if v is not None]) or 0.0 for user, own in known.items()}


def test_share_columns_mean_the_same_at_every_horizon(spark):
    # At 14 days "TV" leads, at 30 days "tv"; Spark takes both for one column name.
    day = dt.timedelta(days=1)
    rows = [("a", "x", END, 1.0, None, None, None, "Phone")]
    rows += [("a", f"n{i}", END - 15 * day, 1.0, None, None, "Drama", "TV") for i in range(9)]
    rows += [("a", f"o{i}", END - 50 * day, 1.0, None, None, "Drama", "tv") for i in range(5)]
    rows += [("a", f"p{i}", END - 31 * day, 1.0, None, None, "Drama", "TV" if i else "tv") for i in range(3)]
    table = activity_dataset(activity_of(spark, rows), (14, 30)).toPandas().set_index("horizon_days")
    columns = activity_vocabulary(activity_of(spark, rows), (14, 30)).columns("device_type")
    assert columns == {"TV": "device_share_TV", "tv": "device_share_tv_2"}
    for horizon in (14, 30):
        for value, name in columns.items():
            assert table.loc[horizon, name] == pytest.approx(shares_by_hand(rows, horizon, 7, value)["a"])


def test_dataset_by_hand(spark):
    rows = sessions_of(2)
    table = churn_dataset(spark.createDataFrame(rows, SCHEMA), (14, 30)).toPandas().set_index(["horizon_days", "user_id"])
    for horizon in (14, 30):
        for user, values in behaviour_by_hand(rows, horizon):
            for name, value in values.items():
                if name not in ("cutoff", "last_watch"):
                    assert table.loc[(horizon, user), name] == pytest.approx(value or 0), (user, name)
            assert table.loc[(horizon, user), "cutoff_date"] == (END - dt.timedelta(days=horizon)).date()
        for column, value, name in ((6, "Sci.Fi", "genre_share_Sci_Fi"), (6, "drama", "genre_share_drama_2"), (7, "Phone", "device_share_Phone")):
            for user, share in shares_by_hand(rows, horizon, column, value).items():
                assert table.loc[(horizon, user), name] == pytest.approx(share)
    assert (table["genre_share_other"].abs() < 1e-9).all()


def test_a_saved_vocabulary_serves_later_users(spark, tmp_path):
    first, later = activity_of(spark, sessions_of(3)), activity_of(spark, [(*row[:6], "Western", "Watch") for row in sessions_of(4)])
    vocabulary = activity_vocabulary(first, (14,))
    vocabulary.save(spark, str(tmp_path / "vocabulary"))
    loaded = load_vocabulary(spark, str(tmp_path / "vocabulary"))
    assert loaded == vocabulary
    trained, scored = user_features(first, (14,), loaded), user_features(later, (14,), loaded)
    assert scored.columns == trained.columns
    assert {(r["genre_share_other"], r["device_share_sum_top"], r["genre_share_News"]) for r in scored.collect()} == {(1.0, 0.0, 0.0)}


def test_vocabulary_takes_the_most_frequent(spark):
    rows = spark.createDataFrame([(14, "b", None, 2), (14, "a", "x", 2), (14, "c", "y", 1), (30, "c", "y", 9), (14, None, "y", 3)],
                                 "horizon_days int, genre_primary string, device_type string, sessions long")
    found = fit_vocabulary(rows, {"genre_primary": 2, "device_type": 1})
    assert found.top == {"genre_primary": {14: ("a", "b"), 30: ("c",)}, "device_type": {14: ("y",), 30: ("y",)}}
    assert fit_vocabulary(rows.limit(0)).columns("genre_primary") == {}


def test_nothing_gives_nothing(spark):
    assert activity_dataset(activity_of(spark, []), (14, 30)).count() == 0


def test_a_longer_log_is_dealt_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr("viewlapse.operators.activity.ROWS_PER_TASK", 20)
    aged = with_age(spark.createDataFrame(sessions_of(4), SCHEMA))
    dealt = daily_activity(deal_by_day(aged, 401))
    assert dealt.rdd.getNumPartitions() == 21
    key = ["user_id", "age_days", "active_date", "sessions", "last_watch"]
    assert sorted(dealt.select(*key).collect()) == sorted(daily_activity(aged).select(*key).collect())
