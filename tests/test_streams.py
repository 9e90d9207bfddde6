"""Streams over arriving files of the viewing log, against the same tables worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from viewlapse.sources import WATCH_HISTORY_SCHEMA
from viewlapse.streaming import user_activity_stream
from viewlapse.streaming.streams import read_user_activity

START = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def log():
    """Made-up records of 40 sessions, most of them sent again later, for another user or with an earlier time."""
    draw = random.Random(5)
    return [(f"s{draw.randrange(40)}", f"u{draw.randrange(6)}", START + dt.timedelta(hours=draw.randrange(90)), i) for i in range(120)]


def arrive(spark, folder, log, files):
    """Writes the named sixths of the log as one more file each."""
    rows = [(s, u, None, t, None, 1.0, 50.0, None, None, None, None, None, i) for s, u, t, i in log]
    for k in files:
        spark.createDataFrame(rows[20 * k:20 * k + 20], WATCH_HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def latest(log):
    return {s: (u, t) for s, u, t, _ in sorted(log, key=lambda r: r[3])}


def activity(log):
    times = {}
    for user, time in latest(log).values():
        times.setdefault(user, []).append(time)
    return {u: (max(t), len(t)) for u, t in times.items()}


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5], [3, 0, 5, 1, 4, 2]])
def test_user_activity_follows_sessions_that_move(spark, tmp_path, log, order):
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))
    for k, file in enumerate(order):
        arrive(spark, source, log, [file])
        user_activity_stream(spark, source, table, checkpoint, files_per_batch=1).awaitTermination()
        arrived = [r for f in order[:k + 1] for r in log[20 * f:20 * f + 20]]
        assert {r.user_id: (r.last_watch, r.sessions) for r in read_user_activity(spark, table).collect()} == activity(arrived)
