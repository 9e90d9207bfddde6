"""The enriched model table agrees with the per-user preference jobs it is
built from, on the odd-row tables and on the small scale folder."""

from __future__ import annotations

import math
import os

import pytest

from viewlapse.jobs import datasets, features


def _by_user(df, cols):
    return {r["user_id"]: tuple(r[c] for c in cols) for r in df.select("user_id", *cols).collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_preferences_match_their_parts(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    enriched = datasets.preference_features(spark, path)
    compact = datasets.compact_dataset(spark, path)
    assert enriched.count() == compact.count()
    assert enriched.columns[:len(compact.columns)] == compact.columns

    got = _by_user(enriched, ["top_genre", "genre_diversity", "genre_entropy", "top_device", "device_diversity"])
    genre = _by_user(features.top_genre_per_user(spark, path), ["top_genre", "genre_diversity"])
    device = _by_user(features.top_device_per_user(spark, path), ["top_device", "device_diversity"])
    entropy = _by_user(features.genre_entropy_rows(spark, path), ["genre_entropy"])
    for user, (tg, gd, ge, td, dd) in got.items():
        assert (tg, gd) == genre.get(user, (None, 0)), user
        assert (td, dd) == device.get(user, (None, 0)), user
        assert math.isclose(ge, entropy.get(user, (0.0,))[0], abs_tol=1e-9), user

    shares = [c for c in enriched.columns if c.startswith(("genre_share_", "device_share_"))]
    for r in enriched.select(*shares).collect():
        assert all(0.0 <= v <= 1.0 + 1e-9 for v in r), r
    gsum = [sum(r) for r in enriched.select(*[c for c in shares if c.startswith("genre_")]).collect()]
    assert all(s <= 1.0 + 1e-9 for s in gsum)
