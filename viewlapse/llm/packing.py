"""Best-fit packing of token sequences, in bulk-synchronous rounds.

Texts are tokenised into pieces no longer than the capacity. The order
"longest piece first" and the order "tightest gap first" are both kept as runs:
pieces of one length are interchangeable, and so are sequences with one gap, so
either order has at most ``capacity`` runs however large the corpus is. In each
round the longest pieces still unplaced meet their successor, the smallest gap
that holds them; where pieces compete, their rank decides which sequence
each one gets; the gaps shrink and the next round begins. What a round decides is a range of
ranks, and every piece reads its own sequence and offset from the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlapse.llm.graphs import broadcast_if_small
from viewlapse.llm.tokens import SLICE_BYTES, encoder
from viewlapse.llm.words import row_slices, text_buffers
from viewlapse.session import materialize


def cut_points(count: int, capacity: int) -> list[int]:
    """Where the pieces of ``count`` tokens begin; only the first may be shorter than ``capacity``."""
    first = (count - 1) % capacity + 1
    return [0, *range(first, count, capacity)]


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: key, ``piece``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit), ``part`` and ``rank``.

    ``part`` is the number of the task that made the piece and ``rank`` counts the task's earlier pieces of that length.

    ``tokenizer`` is the JSON text of a ``tokenizers`` definition. A null text
    counts as empty; every document gets ``end_id`` at its end, so each has at
    least one piece. Repeated keys keep their own rows.
    """
    kind = documents.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        task, made = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for part in row_slices(batch, "t", SLICE_BYTES):
                ids, rows = own.encode(*text_buffers(part.column("t")))
                ids = ids.astype("<u4")
                keys, numbers, starts, lengths, blobs, ranks = [], [], [], [], [], []
                for row, (begin, end) in enumerate(zip(rows[:-1], rows[1:])):
                    body = ids[begin:end].tobytes() + end_id.to_bytes(4, "little")
                    count = int(end - begin) + 1
                    cuts = cut_points(count, capacity)
                    for number, (start, stop) in enumerate(zip(cuts, [*cuts[1:], count])):
                        keys.append(row)
                        numbers.append(number)
                        starts.append(start)
                        lengths.append(stop - start)
                        blobs.append(body[4 * start:4 * stop])
                        ranks.append(made[stop - start])
                        made[stop - start] += 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("k").take(pa.array(keys, pa.int64())), pa.array(numbers, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(blobs, pa.binary()),
                     pa.array([task] * len(keys), pa.int32()), pa.array(ranks, pa.int64())],
                    names=[key, "piece", "start", "length", "ids", "part", "rank"])

    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("t"))
    return rows.mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids binary, part int, rank long")


def plan_rounds(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit rounds over runs of equal lengths, longest first.

    ``counts`` gives the number of pieces of each length. Every round is a row
    (length, first rank, end rank, first sequence, offset): the pieces with
    these ranks go, in order, to as many consecutive sequences.
    """
    open_runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by gap: (first sequence, how many)
    free = np.zeros(capacity + 1, np.int64)
    rounds, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            fitting = np.flatnonzero(free[length:])
            if not len(fitting):
                fresh = -(-(total - rank) // (capacity // length))
                open_runs[capacity].append((sequences, fresh))
                free[capacity] += fresh
                sequences += fresh
                continue
            gap = length + int(fitting[0])
            first, count = open_runs[gap].pop()
            used = min(count, total - rank)
            if used < count:
                open_runs[gap].append((first + used, count - used))
            free[gap] -= used
            rounds.append((length, rank, rank + used, first, capacity - gap))
            rank += used
            if gap > length:
                open_runs[gap - length].append((first, used))
                free[gap - length] += used
    return np.array(rounds, np.int64).reshape(-1, 5)


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (from 0, without gaps) to the pieces that :func:`token_pieces` made.

    A piece's rank among all of its length is its rank in its task plus what earlier tasks made,
    so only counts are shuffled, never pieces. Only the number of pieces of each length reaches the driver.
    """
    sizes = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rounds = plan_rounds(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        keys = rounds[:, 0] << 40 | rounds[:, 1]
        by_key = np.argsort(keys)
        wanted = lengths.to_numpy(np.int64) << 40 | ranks.to_numpy(np.int64)
        row = rounds[by_key[np.searchsorted(keys[by_key], wanted, side="right") - 1]]
        return pd.DataFrame({"sequence_id": row[:, 3] + ranks.to_numpy(np.int64) - row[:, 1], "offset": row[:, 4]})

    placed = (pieces.join(broadcast_if_small(before), ["length", "part"])
              .withColumn("place", place("length", F.col("rank") + F.col("before"))))
    made = ("part", "rank")
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns if c not in made], "place.sequence_id", "place.offset")


def pack(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise and pack documents: one row per piece with its ``ids``, ``sequence_id`` and ``offset``.

    Rows that share a key, or have none, are packed apart. An empty table gives an empty result. :func:`sequences` joins the pieces of each sequence.
    """
    pieces = materialize(token_pieces(documents, tokenizer, end_id, capacity, key, text))
    return assign_sequences(pieces, capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, number of tokens and ``ids`` of all its pieces in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda made, part: F.concat(made, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
