"""Near-duplicate documents by tensored MinHash banding.

Every text becomes the set of its runs of two words. Two small collections of
MinHash keys are computed for each set; a table key joins one key of the first
collection with one of the second, so ``parts`` keys on either side give
``parts**2`` tables for the hashing work of ``2 * parts`` of them. Sets that
share a table key are candidates. Full sets decide: first every candidate
is held against the smallest member of its bucket, which settles groups of alike
texts at once; then whatever still lies apart is compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlapse.llm.graphs import broadcast_if_small, components
from viewlapse.llm.words import mix, row_slices, split_words, text_buffers, window_hashes
from viewlapse.session import materialize

WORDS = 2
PERCENT = 80
RECALL = 0.999
ROWS = 4  # MinHash values in a key
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 19
FAMILY_ROWS = 1 << 16
_SPAN = 4096


def choose_parts(percent: int = PERCENT, recall: float = RECALL, rows: int = ROWS) -> int:
    """Keys a side, so that two sets at the threshold share a table key with probability ``recall``.

    They do when they share a key on both sides, and the sides are independent.
    """
    same = (percent / 100) ** rows
    return 1 if same >= 1 else math.ceil(math.log(1 - math.sqrt(recall)) / math.log(1 - same))


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending, and where each text's begin and end; A-Z count as a-z."""
    rows, hashes, _, _ = split_words(*text_buffers(column), lower=True)
    rows, grams = window_hashes(rows, hashes, words)
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(rows[new], np.arange(len(column) + 1))


def set_numbers(grams: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit number for each set, equal for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)))
    return mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.diff(cuts).astype(np.uint64)).view(np.int64)


def minhash_keys(grams: np.ndarray, cuts: np.ndarray, keys: int, rows: int) -> np.ndarray:
    """``keys`` hashes of ``rows`` MinHash values each, for every set; no set may be empty."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    random = np.random.default_rng(keys * 100 + rows)
    factors = random.integers(0, 1 << 31, (keys, rows), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, (keys, rows), dtype=np.uint32)
    out = np.zeros((len(cuts) - 1, keys), np.uint64)
    low = 0
    while low < len(out):  # so many sets at a time that their shingles stay in the processor's cache
        high = max(low + 1, int(np.searchsorted(cuts, cuts[low] + (1 << 15))) - 1)
        part, starts = short[cuts[low]:cuts[high]], cuts[low:high] - cuts[low]
        for key in range(keys):
            value = np.full(high - low, key, np.uint64)
            for factor, shift in zip(factors[key], shifts[key]):
                value = mix(value + np.minimum.reduceat(part * factor + shift, starts))
            out[low:high, key] = value
        low = high
    return out


def _sketches(texts: DataFrame, words: int, parts: int, rows: int) -> DataFrame:
    """Set number, set size and MinHash keys (packed) of every text, beside its key and text hash."""
    kind = texts.schema["key"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                grams, cuts = shingle_sets(part.column("text"), words)
                sizes = np.diff(cuts)
                full = sizes > 0
                packed = np.full(len(sizes), None, object)
                packed[full] = [line.tobytes() for line in minhash_keys(grams, np.append(cuts[:-1][full], cuts[-1]), 2 * parts, rows)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("text_hash"), pa.array(set_numbers(grams, cuts)),
                     pa.array(sizes.astype(np.int64)), pa.array(packed.tolist(), pa.binary())],
                    names=["key", "text_hash", "node", "size", "keys"])

    return texts.select("key", "text_hash", "text").mapInArrow(sketch, f"key {kind}, text_hash long, node long, size long, keys binary")


def _tables(nodes: DataFrame, parts: int) -> DataFrame:
    """Which node lies in which bucket of which table: ``bucket`` and ``node``.

    A table key can only be shared when both of its parts are, so parts
    that a single node holds are dropped before any are combined.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(batch.column(0).to_numpy(), 2 * parts)),
                     pa.array(np.tile(np.arange(2 * parts) >= parts, batch.num_rows)), pa.array(keys)], names=["node", "second", "part"])

    held = nodes.select("node", "keys").mapInArrow(unpack, "node long, second boolean, part long")
    shared = held.groupBy("part").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("part")
    kept = held.join(broadcast_if_small(materialize(shared)), "part")

    def side(second: bool) -> Column:
        return F.collect_set(F.when(F.col("second") == second, F.col("part")))

    sides = kept.groupBy("node").agg(side(False).alias("first"), side(True).alias("second"))
    pairs = F.flatten(F.transform("first", lambda a: F.transform("second", lambda b: F.xxhash64(a, b))))
    return sides.select("node", F.explode(pairs).alias("bucket"))


def _linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set on the left and each on the right, whether they share enough."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    joined = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(np.unique(joined[0]), np.unique(joined[1]), assume_unique=True)
    places = []
    for grams, own in zip(joined, sizes):
        at = np.minimum(np.searchsorted(common, grams), max(len(common) - 1, 0))
        hit = common[at] == grams if len(common) else np.zeros(len(grams), bool)
        row, column = np.repeat(np.arange(len(own)), own)[hit], at[hit]
        order = np.argsort(column, kind="stable")
        places.append((row[order], column[order]))
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), _SPAN):
        tables = []
        for (row, column), count in zip(places, shared.shape):
            a, b = np.searchsorted(column, (start, start + _SPAN))
            tables.append(np.zeros((count, min(_SPAN, len(common) - start)), np.float32))
            tables[-1][row[a:b], column[a:b] - start] = 1
        shared += tables[0] @ tables[1].T
    shared = shared.astype(np.int64)
    return 100 * shared >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared)


def _spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (left, right) that connect whatever ``linked`` connects: at most one for each set that is reached."""
    open_left, open_right = linked.any(axis=1), linked.any(axis=0)
    while open_left.any():
        first = int(np.argmax(open_left))
        open_left[first] = False
        reached = [first]
        while reached:
            row = reached.pop()
            for column in np.flatnonzero(linked[row] & open_right).tolist():
                open_right[column] = False
                yield row, column
                for other in np.flatnonzero(linked[:, column] & open_left).tolist():
                    open_left[other] = False
                    yield other, column
                    reached.append(other)


def _compare(units: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``u``, ``v`` inside every unit of work.

    ``units`` has ``unit``, ``node``, ``group`` and the flags ``left`` and ``right``; members of one group are
    connected already and aren't compared. A unit's sets lie together, so a task holds one unit at a time.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def done() -> Iterator[pa.RecordBatch]:
            sides = [[row for row in held if row[flag]] for flag in (2, 3)]
            if not all(sides):
                return
            linked = _linked(*[[np.frombuffer(row[5], np.uint64) for row in side] for side in sides], percent)
            groups = [np.array([row[4] for row in side]) for side in sides]
            found = list(_spanning_links(linked & (groups[0][:, None] != groups[1][None, :])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([sides[0][a][1] for a, _ in found], pa.int64()),
                                                  pa.array([sides[1][b][1] for _, b in found], pa.int64())], names=["u", "v"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and row[0] != held[0][0]:
                    yield from done()
                    held = []
                held.append(row)
        yield from done()

    dealt = units.join(sets, "node").select("unit", "node", "left", "right", "group", "grams")
    return dealt.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "u long, v long")


def _against_smallest(tables: DataFrame) -> DataFrame:
    """Units that hold every bucket's members against its smallest one; large groups are dealt over many units."""
    least = tables.groupBy("bucket").agg(F.min("node").alias("least"))
    pairs = tables.join(least, "bucket").where("node <> least").select("least", "node").distinct()
    counted = pairs.groupBy("least").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = pairs.join(counted, "least").select("least", "node", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    unit = F.struct("least", "block").alias("unit")
    leaders = dealt.select(unit, F.col("least").alias("node"), F.lit(True).alias("left"), F.lit(False).alias("right")).distinct()
    members = dealt.select(unit, "node", F.lit(False).alias("left"), F.lit(True).alias("right"))
    return leaders.unionByName(members).withColumn("group", F.col("node"))


def _still_apart(tables: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Units that compare, block by block, what shares a bucket but isn't connected by known links yet.

    Copies of one text with many small changes share bucket after bucket, each with other members. So
    buckets that overlap are joined to a family, and its members meet once. A family of
    more than ``FAMILY_ROWS`` members is compared bucket by bucket instead.
    """
    grouped = tables.join(groups, "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root")
    least = F.min("node").alias("least")
    apart = grouped.groupBy("bucket").agg(F.min("group").alias("a"), F.max("group").alias("b"), least).where("a < b").select("bucket", "least")
    rest = materialize(grouped.join(apart, "bucket"))
    families = components(rest.select(F.col("node").alias("u"), F.col("least").alias("v")).distinct()).withColumnRenamed("root", "family")
    whole = families.groupBy("family").agg(F.count("*").alias("n")).where(F.col("n") <= FAMILY_ROWS).select("family", F.lit(True).alias("whole"))
    place = F.when(F.col("whole"), F.struct(F.lit(True).alias("whole"), F.col("family").alias("id"))).otherwise(
        F.struct(F.lit(False).alias("whole"), F.col("bucket").alias("id")))
    members = materialize(rest.join(families.join(whole, "family", "left"), "node").select(place.alias("place"), "node", "group").distinct()
                          .join(sets.select("node", "size"), "node"))
    blocks = members.groupBy("place").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = members.join(blocks, "place").select("place", "node", "group", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("own"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return dealt.select("*", others).select(F.struct("place", low.alias("a"), high.alias("b")).alias("unit"), "node", "group",
                                            (F.col("own") == low).alias("left"), (F.col("own") == high).alias("right"))


def duplicate_components(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                         percent: int = PERCENT, recall: float = RECALL, rows: int = ROWS) -> DataFrame:
    """One row per input row: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when their shingle sets share at least ``percent`` % of their union.
    ``component_id`` is the smallest key that links reach, the row's own included, and ``kept`` tells that it is the row's own.
    A text of fewer than ``words`` words is one shingle. Null texts and texts without a
    word have no shingle and link to nothing. Repeated rows are copies of each other. Rows without a key link
    as all others do; a component that has no key at all keeps every row.
    """
    parts = choose_parts(percent, recall, rows)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    found = materialize(_sketches(texts, words, parts, rows))
    nodes = found.where("size > 0").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("key").alias("first_key"), F.min(F.struct("text_hash", "key")).alias("sample"), F.first("keys").alias("keys"))
    tables = materialize(_tables(nodes, parts))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                grams, cuts = shingle_sets(part.column("text"), words)
                packed = pa.array([grams[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(set_numbers(grams, cuts)), pa.array(np.diff(cuts), pa.int64()), packed],
                                                 names=["node", "size", "grams"])

    wanted = nodes.join(tables.select("node").distinct(), "node", "left_semi").select("sample.text_hash", F.col("sample.key").alias("k"))
    samples = texts.join(broadcast_if_small(materialize(wanted)).alias("w"), (texts["text_hash"] == F.col("w.text_hash")) & texts["key"].eqNullSafe(F.col("k")))
    grams = materialize(samples.select("text").mapInArrow(sets, "node long, size long, grams binary").dropDuplicates(["node"]))
    links = materialize(_compare(_against_smallest(tables), grams, percent))
    rest = _compare(_still_apart(tables, components(links), grams), grams, percent)
    groups = components(links.unionByName(materialize(rest)))

    placed = nodes.select("node", "copies", "first_key").join(groups, "node", "left")
    named = placed.where("root is not null").groupBy("root").agg(F.min("first_key").alias("least_key"))
    known = placed.where("root is not null or copies > 1").join(named, "root", "left").select(
        "node", F.when(F.col("root").isNull(), F.col("first_key")).otherwise(F.col("least_key")).alias("component_id"), F.lit(True).alias("joined"))
    out = found.select("key", "node", "size").join(broadcast_if_small(materialize(known)), "node", "left")
    component = F.when(F.col("joined") & (F.col("size") > 0), F.col("component_id")).otherwise(F.col("key"))
    return (out.select("key", "size", component.alias("component_id"))
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept")))
