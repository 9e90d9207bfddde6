"""Similarity join of texts by the Jaccard index of their word n-grams.

Every text becomes the set of its runs of five words (a shorter text is one
run). Texts with equal sets are one node from the start. MinHash signatures,
cut into bands, bring similar nodes into a common bucket with a chosen recall;
buckets are chained to families by their smallest member, never expanded into
pairs. Inside a family every pair is compared on the full sets: large families
are dealt out in blocks, and a block reports only how many links each node
has and which of its nodes hang together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlapse.llm.graphs import broadcast_if_small, components
from viewlapse.llm.words import mix, row_slices, split_words, text_buffers, window_hashes
from viewlapse.session import materialize

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MOST_HASHES = 512
BLOCK_ROWS = 1024
BLOCK_GRAMS = 1 << 20


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows a band so that a pair at ``threshold`` shares a bucket with probability ``recall``.

    Of all such pairs with at most ``most_hashes`` hashes, the one with most
    rows is taken: it lets the fewest dissimilar pairs through.
    """
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1) if threshold < 1 else (1, 1)
    for rows in range(2, most_hashes + 1):
        share = threshold ** rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - share)) if share < 1 else 1
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def _gram_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of every text in ascending order, and where each text's begin and end."""
    rows, hashes, _, _ = split_words(*text_buffers(column))
    rows, grams = window_hashes(rows, hashes, words)
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])))[:len(rows)]
    rows, grams = rows[new], grams[new]
    return grams, np.searchsorted(rows, np.arange(len(column) + 1))


def _nodes(grams: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One 64-bit number for each set, equal for equal sets; 0 for an empty one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    sizes = np.diff(cuts).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[cuts[1:]] - sums[cuts[:-1]] + sizes), 0).astype(np.int64)


def _bands(grams: np.ndarray, cuts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes of every set that isn't empty, one line each."""
    full = np.flatnonzero(np.diff(cuts))
    starts = cuts[full]
    short = (grams >> np.uint64(32)).astype(np.uint32)
    seeds = np.random.default_rng(bands * 1000 + rows)
    factors = seeds.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = seeds.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    out = np.zeros((bands, len(full)), np.uint64)
    edge = 0
    while edge < len(full):  # so many sets at a time that their n-grams stay in the processor's cache
        stop = max(edge + 1, int(np.searchsorted(starts, starts[edge] + (1 << 15))))
        part = short[starts[edge]:cuts[full[min(stop, len(full)) - 1] + 1]]
        own = starts[edge:stop] - starts[edge]
        for band in range(bands):
            value = np.full(len(own), band + 1, np.uint64)
            for i in range(band * rows, (band + 1) * rows):
                value = mix(value + np.minimum.reduceat(part * factors[i] + shifts[i], own))
            out[band, edge:stop] = value
        edge = stop
    return out.T


def sketches(texts: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Key, text hash, node, set size and band hashes (packed) of every row of ``k``, ``t`` and ``text_hash``."""
    kind = texts.schema["k"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "t"):
                grams, cuts = _gram_sets(part.column("t"), words)
                sizes = np.diff(cuts)
                packed = np.full(part.num_rows, b"", object)
                packed[sizes > 0] = [line.tobytes() for line in _bands(grams, cuts, bands, rows)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("k"), part.column("text_hash"), pa.array(_nodes(grams, cuts)), pa.array(sizes.astype(np.int64)),
                     pa.array(packed.tolist(), pa.binary())], names=["key", "text_hash", "node", "size", "bands"])

    return texts.mapInArrow(sketch, f"key {kind}, text_hash long, node long, size long, bands binary")


def _bucket_edges(nodes: DataFrame) -> DataFrame:
    """Edges from every member of a bucket to the bucket's smallest node, which is found before the shuffle where it can be."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
                own = np.repeat(batch.column(0).to_numpy(), len(packed) // batch.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(packed), pa.array(own)], names=["bucket", "u"])

    members = nodes.select("node", "bands").mapInArrow(unpack, "bucket long, u long")
    shared = members.groupBy("bucket").agg(F.min("u").alias("v"), F.max("u").alias("last")).where("v < last")
    return members.join(shared, "bucket").where("u <> v").select("u", "v").distinct()


def _compare(sets: list[np.ndarray], side: np.ndarray | None, weights: np.ndarray, threshold: float,
             ) -> tuple[np.ndarray, np.ndarray]:
    """Links of every set (other sets count by weight) and the first set each hangs together with.

    ``side`` restricts the comparison to sets of different sides.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(count), sizes)
    shared = often > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((count, count), np.float32)
    width = 4096
    total = int(shared.sum())
    for start in range(0, total, width):
        a, b = np.searchsorted(column, (start, start + width))
        table = np.zeros((count, min(width, total - start)), np.float32)
        table[row[a:b], column[a:b] - start] = 1
        common += table @ table.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    if side is not None:
        linked &= side[:, None] != side[None, :]
    first = np.arange(count)
    while True:
        new = np.minimum(first, np.where(linked, first[None, :], count).min(axis=1))
        if (new == first).all():
            return linked @ weights, first
        first = new


def _verified(blocks: DataFrame, threshold: float) -> DataFrame:
    """Compare all sets of each block; rows of one block lie together in ascending order of node."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def done():
            distinct = {row[3]: row for row in held}
            nodes = list(distinct)
            if len(nodes) < 2:
                return
            rows = list(distinct.values())
            side = np.array([row[4] for row in rows]) if rows[0][1] != rows[0][2] else None
            links, first = _compare([np.frombuffer(row[6], np.uint64) for row in rows], side,
                                    np.array([row[5] for row in rows], np.int64), threshold)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array([nodes[i] for i in first], pa.int64()), pa.array(links, pa.int64())],
                names=["u", "v", "links"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and row[:3] != held[0][:3]:
                    yield from done()
                    held = []
                held.append(row)
        yield from done()

    return blocks.mapInArrow(compare, "u long, v long, links long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                    threshold: float = THRESHOLD, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> DataFrame:
    """One row per input row: ``key``, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest key of the rows that links connect;
    ``n_links`` counts the other rows whose n-gram sets have a Jaccard index of at
    least ``threshold``. Null texts and texts without words link to nothing
    and stay in a class of their own. Rows that repeat, also with equal keys,
    count as copies of each other. Rows without a key link as all others do; a
    class that has no key at all has a null ``class_id``.
    """
    bands, rows = choose_bands(threshold, recall, most_hashes)
    texts = documents.select(F.col(key).alias("k"), F.col(text).alias("t"), F.xxhash64(text).alias("text_hash"))
    found = materialize(sketches(texts, words, bands, rows))
    full = found.where("size > 0")
    nodes = full.groupBy("node").agg(F.count("*").alias("copies"), F.min("key").alias("first_key"), F.first("size").alias("size"),
                                     F.min(F.struct("text_hash", "key")).alias("sample"))
    families = components(_bucket_edges(full.groupBy("node").agg(F.first("bands").alias("bands"))))
    members = materialize(nodes.join(families, "node"))
    blocks = members.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_GRAMS)).alias("blocks"))
    members = members.join(blocks, "root").select(
        "sample", "node", "root", "copies", F.pmod(F.xxhash64("node"), "blocks").alias("own"), "blocks")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "t"):
                grams, cuts = _gram_sets(part.column("t"), words)
                right = pa.array(_nodes(grams, cuts) == part.column("node").to_numpy())
                packed = pa.array([grams[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                out = pa.RecordBatch.from_arrays([*part.columns[1:], packed], names=[*part.schema.names[1:], "grams"])
                yield out.filter(right)  # another text may have the same hash

    is_sample = (F.col("text_hash") == F.col("sample.text_hash")) & F.col("k").eqNullSafe(F.col("sample.key"))
    samples = texts.join(broadcast_if_small(materialize(members)), is_sample).dropDuplicates(["node"])  # whole rows may repeat
    grams = (samples.select("t", "node", "root", "copies", "own", "blocks")
             .mapInArrow(sets, "node long, root long, copies long, own long, blocks long, grams binary"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("own", other).alias("a"), F.greatest("own", other).alias("b")))
    dealt = (grams.withColumn("pair", F.explode(pairs)).select("root", "pair.a", "pair.b", "node", "own", "copies", "grams")
             .repartition("root", "a", "b").sortWithinPartitions("root", "a", "b", "node"))
    checked = materialize(_verified(dealt, threshold))
    classes = components(checked.select("u", "v"))
    links = checked.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    joined = nodes.join(links, "node", "left").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    class_keys = joined.groupBy("root").agg(F.min("first_key").alias("class_id"))
    known = joined.join(class_keys, "root").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = full.select("key", "node").join(known, "node").select(F.col("key").alias(key), "class_id", "n_links")
    alone = found.where("size = 0").select(F.col("key").alias(key), F.col("key").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return linked.unionByName(alone)
