"""Hard negatives for contrastive training, found with an STR-packed R-tree.

Vectors are packed by sort-tile-recursion: sorted and cut into slabs along one
coordinate after the other, so that neighbours in the table are neighbours in
space. Runs of packed rows get their smallest bounding box, runs of boxes a
larger one. A box bounds the inner product of an anchor with everything inside it, coordinate
by coordinate. The search opens boxes best first and skips those that no anchor can use: outside its score window, or
strictly below the last place of its list.

Anchors are the query set. They are taken in blocks of bounded size, each against the whole table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlapse.llm.vectors import matrix
from viewlapse.session import materialize

LEAF_ROWS = 128
FAN_OUT = 8
BLOCK_ANCHORS = 4096
_NONE = np.iinfo(np.int64).max


def tile_order(rows: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """The order that packs rows by sort-tile-recursion, along the coordinates with the widest spread first."""
    leaves = -(-len(rows) // leaf_rows)
    axes = np.argsort(-rows.var(axis=0), kind="stable")[:max(1, leaves.bit_length() - 1)] if leaves > 1 else []

    def tile(own: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        leaves = -(-len(own) // leaf_rows)
        if leaves <= 1 or not len(axes):
            return [own]
        own = own[np.argsort(rows[own, axes[0]], kind="stable")]
        slabs = max(2, round(leaves ** (1 / len(axes))))
        size = -(-leaves // slabs) * leaf_rows
        return [part for start in range(0, len(own), size) for part in tile(own[start:start + size], axes[1:])]

    return np.concatenate(tile(np.arange(len(rows)), axes))


class Tree:
    """Bounding boxes over packed rows: ``levels[0]`` covers runs of rows, each further level runs of the one below."""

    def __init__(self, rows: np.ndarray, leaf_rows: int = LEAF_ROWS, fan_out: int = FAN_OUT):
        self.rows, self.leaf_rows, self.fan_out = rows, leaf_rows, fan_out
        starts = np.arange(0, len(rows), leaf_rows)
        self.levels = [(np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), fan_out)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def bounds(self, anchors: np.ndarray, level: int, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of every anchor with anything inside each box."""
        low, high = (side[nodes].T for side in self.levels[level])
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ low + down @ high, up @ high + down @ low


class Searches:
    """Top lists of many searches, kept while tree after tree is read.

    Search ``i`` looks for the best ``size`` rows for anchor ``anchor[i]`` with a score from ``least[i]`` to ``most[i]``, of
    the anchor's label (``same``) or of any other; higher scores come first, then smaller keys.
    """

    def __init__(self, anchors: np.ndarray, keys: np.ndarray, labels: np.ndarray, anchor: np.ndarray,
                 least: np.ndarray, most: np.ndarray, same: bool, size: int):
        self.anchors, self.keys, self.labels = anchors, keys, labels
        self.anchor, self.least, self.most, self.same, self.size = anchor, least, most, same, size
        self.top = np.full((len(anchor), size), -np.inf)
        self.found = np.full((len(anchor), size), _NONE)

    def read(self, rows: np.ndarray, keys: np.ndarray, labels: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        """Search a tree over some packed rows with their keys and labels."""
        reach = float((np.abs(self.anchors).max(axis=0, initial=0).astype(float) * np.abs(rows).max(axis=0).astype(float)).sum())
        if reach >= 1 << 53:
            raise ValueError("vectors are too long for exact scores")
        kind = np.float32 if reach < 1 << 24 else np.float64  # whole numbers up to here are exact
        anchors = self.anchors.astype(kind)
        tree = Tree(rows.astype(kind), leaf_rows)
        ticket = count()
        top = len(tree.levels) - 1
        lower, upper = tree.bounds(anchors, top, slice(0, 1))
        waiting = [(0.0, next(ticket), top, 0, lower[:, 0], upper[:, 0])]
        while waiting:
            _, _, level, node, lower, upper = heapq.heappop(waiting)
            best, worst = upper[self.anchor], lower[self.anchor]
            active = np.flatnonzero((best >= self.top[:, -1]) & (best >= self.least) & (worst <= self.most))
            if not len(active):
                continue
            if level == 0:
                own = slice(node * leaf_rows, (node + 1) * leaf_rows)
                self._take(active, anchors, tree.rows[own], keys[own], labels[own])
                continue
            inside = slice(node * tree.fan_out, min((node + 1) * tree.fan_out, len(tree.levels[level - 1][0])))
            lowers, uppers = tree.bounds(anchors, level - 1, inside)
            for i, promise in enumerate(uppers[self.anchor[active]].max(axis=0).tolist()):
                heapq.heappush(waiting, (-promise, next(ticket), level - 1, inside.start + i, lowers[:, i], uppers[:, i]))

    def _take(self, active: np.ndarray, anchors: np.ndarray, rows: np.ndarray, keys: np.ndarray, labels: np.ndarray) -> None:
        used, own = np.unique(self.anchor[active], return_inverse=True)
        allowed = ((self.labels[used, None] == labels) == self.same) & (self.keys[used, None] != keys)
        scores = np.where(allowed, anchors[used] @ rows.T, -np.inf)[own]
        last, last_key = self.top[active, -1:], self.found[active, -1:]
        better = (scores > last) | ((scores == last) & (keys < last_key))
        better &= (scores >= self.least[active, None]) & (scores <= self.most[active, None]) & (scores > -np.inf)
        search, row = np.nonzero(better)
        if not len(search):
            return
        changed = np.unique(search)
        old = active[changed]
        number = np.concatenate((np.repeat(np.arange(len(changed)), self.size), np.searchsorted(changed, search)))
        score = np.concatenate((self.top[old].ravel(), scores[search, row]))
        key = np.concatenate((self.found[old].ravel(), keys[row]))
        order = np.lexsort((key, -score, number))
        starts = np.searchsorted(number[order], np.arange(len(changed)))
        first = order[starts[:, None] + np.arange(self.size)]
        self.top[old], self.found[old] = score[first], key[first]


def pack_vectors(vectors: DataFrame, key: str, label: str, vector: str, anchor: Column) -> DataFrame:
    """The usable rows in packed order: ``key``, ``label`` (a hash), ``vector`` and whether it is an ``anchor``."""
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.when(F.col(label).isNotNull(), F.xxhash64(label)).alias("label"),
                          F.col(vector).cast("array<bigint>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = rows.where("key is not null and label is not null and size(vector) > 0 and not exists(vector, c -> c is null)").distinct()
    first = F.col("vector")[0]

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.take(pa.array(tile_order(matrix(batch.column(2)))))

    # The key spreads a value that very many vectors share over several slabs.
    return rows.repartitionByRange(first, "key").sortWithinPartitions(first, "key").mapInArrow(tile, rows.schema)


def _search(packed: DataFrame, block: dict[str, np.ndarray], anchor: np.ndarray, least: np.ndarray, most: np.ndarray,
            same: bool, size: int) -> DataFrame:
    """The best rows of every search over the whole table: ``search``, ``place`` from 1, ``key`` and ``score``."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = Searches(block["vector"], block["key"], block["label"], anchor, least, most, same, size)
        for batch in batches:
            if batch.num_rows:
                searches.read(matrix(batch.column(2)), batch.column(0).to_numpy(), batch.column(1).to_numpy())
        search, place = np.nonzero(searches.top > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(search, pa.int64()), pa.array(searches.found[search, place], pa.int64()),
                                          pa.array(searches.top[search, place].astype(np.int64))], names=["search", "key", "score"])

    best = Window.partitionBy("search").orderBy(F.desc("score"), "key")
    return (packed.select("key", "label", "vector").mapInArrow(look, "search long, key long, score long")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= size))


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "vector",
                   positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
                   block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """For every anchor and each of its best positives the hardest negatives.

    ``vector`` holds whole numbers (see :func:`viewlapse.llm.vectors.quantised`); a score is the inner product with the anchor. The
    condition ``anchor`` picks the anchors among all rows. Its ``positives`` best rows of
    the same label are its positives; the ``negatives`` best rows of other labels whose score lies from
    ``least_percent`` to ``most_percent`` % of the positive's are returned, with their ``rank`` from 1. Equal scores go by smaller key.

    Rows without a key, label or vector, or with a null entry, take no part. Repeated rows count
    once. Rows that share a key are never each other's positive or negative. Columns: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    packed = materialize(pack_vectors(vectors, key, label, vector, anchor))
    anchors = packed.where("anchor")
    blocks = max(1, -(-anchors.count() // block_anchors))
    number = F.pmod(F.xxhash64("key", "vector"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [
        _mine(packed, anchors.where(number == b).orderBy("key", "vector").toArrow(), positives, negatives, least_percent, most_percent) for b in range(blocks)])


def _mine(packed: DataFrame, block: pa.Table, positives: int, negatives: int, least_percent: int, most_percent: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not block.num_rows:
        return packed.sparkSession.createDataFrame([], columns)
    own = {"key": block["key"].to_numpy(), "label": block["label"].to_numpy(), "vector": matrix(block["vector"].combine_chunks())}
    every, far = np.arange(block.num_rows), np.full(block.num_rows, np.inf)
    near = _search(packed, own, every, -far, far, True, positives).toArrow()  # at most so many for each anchor of the block
    anchor, positive, score = (near[name].to_numpy() for name in ("search", "key", "score"))
    # Rounded inwards, so that whole scores inside the window are exactly those that fulfil it.
    least, most = -(-least_percent * score // 100), most_percent * score // 100
    found = materialize(_search(packed, own, anchor, least.astype(float), most.astype(float), False, negatives))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            search = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(own["key"][anchor[search]]), pa.array(positive[search]), batch.column(3), batch.column(1), pa.array(score[search]), batch.column(2)],
                names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return found.select("search", "key", "score", "place").mapInArrow(describe, columns)
