"""Tensored near duplicates, whitening and hard negatives against plain Python."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_corpus import ODD, altered, prose, table
from viewlapse.llm import tensored
from viewlapse.llm.hard_negatives import Searches, Tree, hard_negatives, tile_order
from viewlapse.llm.queries import duplicate_documents
from viewlapse.llm.vectors import quantised
from viewlapse.llm.whitening import fit_whitening, whiten

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components_by_hand(rows):
    """(key, set size, component, kept) of every row, comparing all pairs."""
    sets = []
    for _, text in rows:
        words = [w.translate(LOWER) for w in WORD.findall(text or "")]
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    root = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
            root = [root[i] if r == root[j] else r for r in root]
    keys = {r: min((key for (key, _), other in zip(rows, root) if other == r and key is not None), default=None) for r in root}
    return [(key, len(own), keys[r], key == keys[r]) for (key, _), own, r in zip(rows, sets, root)]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("block_rows,family_rows", [(tensored.BLOCK_ROWS, tensored.FAMILY_ROWS), (4, 6)])
def test_components_match_all_pairs(spark, monkeypatch, block_rows, family_rows):
    monkeypatch.setattr(tensored, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(tensored, "FAMILY_ROWS", family_rows)
    texts = ODD + ["One", "É é", "é é", " ".join(prose(1)).upper()] + [" ".join(prose(1))] * 6
    texts += [altered(prose(1), s, s % 7) for s in range(40)] + [altered(prose(s % 4, 25), s, s % 3) for s in range(40)]
    found = tensored.duplicate_components(table(spark, texts))
    assert in_order(found.collect()) == in_order(components_by_hand(list(enumerate(texts))))


def test_components_of_rows_that_share_a_key_or_have_none(spark):
    words = " ".join(prose(2))
    rows = [(7, words), (7, words), (7, "other words"), (None, words), (None, "alone here"), (None, "alone here"), (3, None), (None, None)]
    frame = spark.createDataFrame(rows, "key long, text string").withColumns({"node": F.lit("x"), "size": F.lit(1), "text_hash": F.lit(0)})
    found = tensored.duplicate_components(frame, key="key")
    by_hand = [(key, size, component, kept) for key, size, component, kept in components_by_hand(rows)]
    assert in_order(found.collect()) == in_order(by_hand)
    assert tensored.duplicate_components(frame.limit(0), key="key").count() == 0


def test_a_chain_of_texts_is_one_component(spark):
    words = prose(5, 80)
    texts = [" ".join(words[3 * i:3 * i + 50]) for i in range(8)]  # only neighbours are alike
    assert {row["component_id"] for row in tensored.duplicate_components(table(spark, texts)).collect()} == {0}


def test_parts_reach_the_recall():
    parts = tensored.choose_parts(80, 0.999, 4)
    assert (1 - (1 - 0.8 ** 4) ** parts) ** 2 >= 0.999 > (1 - (1 - 0.8 ** 4) ** (parts - 1)) ** 2


def test_all_documents_keep_their_links(spark, tiny_dir):
    documents = [(row["doc_id"], row["text"]) for row in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()]
    assert in_order(duplicate_documents(spark, tiny_dir).collect()) == in_order(components_by_hand(documents))


def vectors_with_gaps(seed, count, size):
    random = np.random.default_rng(seed)
    rows = [[float(x) for x in random.normal(0, 3, size)] for _ in range(count)]
    return rows + rows[:5] + [None, [1.0] * (size - 1) + [None], [float("nan")] * size, [float("inf")] + [0.0] * (size - 1)]


def test_quantised_vectors(spark):
    frame = spark.createDataFrame([([0.5, -0.26],), ([1.0, None],), ([float("nan"), 1.0],), (None,), ([],)], "v array<float>")
    assert [row[0] for row in frame.select(quantised("v", 4)).collect()] == [[2, -2], None, None, None, []]


@pytest.mark.parametrize("shift", [0, 10 ** 6, 10 ** 12])
def test_whitening_matches_numpy(spark, shift):
    vectors = vectors_with_gaps(1, 60, 7)
    frame = spark.createDataFrame(list(enumerate(vectors)), "whitened int, v array<double>")  # the name clashes with a result
    frame = frame.select("whitened", F.col("whitened").alias("id"), F.transform(quantised("v", 64), lambda x: x + shift).alias("vector"))
    fitted, error = fit_whitening(frame, most_components=5)
    whole = np.floor(64 * np.array(vectors[:60])).astype(np.int64) + shift
    centred = (whole - shift) - (whole - shift).mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / 60)[::-1]
    assert fitted.count == 60 and error < 1e-9
    assert np.allclose(fitted.variances, values[:5]) and np.allclose(fitted.explained, values[:5] / values.sum())
    found = whiten(frame, fitted).orderBy("id").collect()
    made = np.array([row["whitened"] for row in found[:60]])
    assert np.allclose(made.T @ made / 60, np.eye(5)) and found[60]["whitened"] == found[0]["whitened"]
    sums = whole.astype(object).sum(axis=0)
    assert [int(row["deviation"]) for row in found[:60]] == [int(((60 * row - sums) ** 2).sum()) for row in whole.astype(object)]
    assert all(row["whitened"] is None and row["deviation"] is None for row in found[65:])


def test_whitening_without_spread(spark):
    frame = spark.createDataFrame([([1, 2],), ([1, 2],), (None,)], "vector array<bigint>")
    assert fit_whitening(frame) == (None, None) == fit_whitening(frame.limit(0))
    flat = spark.createDataFrame([([1, 2],), ([4, 2],)], "vector array<bigint>")
    assert len(fit_whitening(flat)[0].variances) == 1


def test_packed_boxes_bound_all_scores():
    random = np.random.default_rng(3)
    rows, anchors = random.integers(-50, 50, (1000, 6)), random.integers(-50, 50, (9, 6))
    order = tile_order(rows, 16)
    assert sorted(order.tolist()) == list(range(1000))
    tree = Tree(rows[order], 16, 4)
    scores = anchors @ rows[order].T
    for level, (low, _) in enumerate(tree.levels):
        lower, upper = tree.bounds(anchors, level, slice(0, len(low)))
        for node in range(len(low)):
            inside = scores[:, node * 16 * 4 ** level:(node + 1) * 16 * 4 ** level]
            assert (lower[:, node] <= inside.min(axis=1)).all() and (upper[:, node] >= inside.max(axis=1)).all()
    assert np.ptp(tree.levels[0][1] - tree.levels[0][0]) < np.ptp(rows)


def test_search_skips_boxes_but_no_result(monkeypatch):
    random = np.random.default_rng(4)
    rows = random.integers(-9, 9, (4000, 2))
    rows = rows[tile_order(rows, 16)]
    searches = Searches(rows[:1], np.array([0]), np.array([1]), np.array([0]), np.array([-np.inf]), np.array([np.inf]), True, 5)
    opened, take = [], searches._take
    monkeypatch.setattr(searches, "_take", lambda *given: (opened.append(1), take(*given)))
    searches.read(rows, np.arange(4000), np.ones(4000, np.int64), leaf_rows=16)
    scores = rows @ rows[0]
    best = [i for i in np.lexsort((np.arange(4000), -scores)) if i][:5]
    assert searches.found[0].tolist() == best and len(opened) < 125


def negatives_by_hand(rows, picked):
    """``rows``: distinct usable (key, label, vector)."""
    out = []
    for key, label, vector in rows:
        if picked(key):
            scored = sorted((-sum(a * b for a, b in zip(vector, other)), k, own) for k, own, other in rows if k != key)
            for score, positive, _ in [s for s in scored if s[2] == label][:5]:
                fitting = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:10]
                out += [(key, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(fitting, 1)]
    return out


@pytest.mark.parametrize("block_anchors", [4096, 3])
def test_hard_negatives_match_all_pairs(spark, block_anchors):
    random = np.random.default_rng(2)
    rows = [(i, int(random.integers(0, 3)), random.integers(-6, 20, 5).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, rows[0][2]) for i in range(60)]  # copies, so that ties decide
    odd = [(None, 1, [9] * 5), (900, None, [9] * 5), (910, 1, None), (920, 1, [9, 9, 9, 9, None]), rows[10], rows[10]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<bigint>").withColumns({"score": F.lit("x"), "key": F.lit(0)})
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0, block_anchors=block_anchors)
    assert in_order(found.collect()) == in_order(negatives_by_hand(rows, lambda key: key % 10 == 0))
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
