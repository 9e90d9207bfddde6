"""Whitening of embeddings from a polarisation covariance.

Vectors hold whole numbers (see :func:`viewlapse.llm.vectors.quantised`), so all sums are exact.
For every dimension and for the sum of every two dimensions the squared centred
values are added up; each sum gives a variance, and a covariance is half of
what the variance of two dimensions' sum exceeds their own variances by. The matrix
is small, so its eigenvectors are found on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlapse.llm.vectors import matrix
from viewlapse.session import materialize

MOST_COMPONENTS = 16
LEAST_SHARE = 1e-11  # of the largest eigenvalue; below it a direction has no spread but rounding
_ROWS = 1 << 12
_SAFE = 1 << 24  # squares of sums of two such values fit 64 bits for all rows of a block


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learned: ``count`` distinct vectors with ``sums`` by dimension, and their leading
    ``components`` (one a row) with ``variances`` and each one's share of the whole variance, ``explained``."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows less the whole number nearest to the mean, that number's excess times ``count``, and the true deviations."""
        nearest, rest = _centre(self.sums, self.count)
        whole = rows - nearest
        return whole, rest, whole - np.array([r / self.count for r in rest.tolist()])

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """The whitened values of every row."""
        return self.centred(rows)[2] @ self.components.T / np.sqrt(self.variances)


def _centre(sums: list[int], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The whole numbers nearest to the means, and what remains of the sums."""
    nearest = [(2 * s + count) // (2 * count) for s in sums]
    return np.array(nearest, np.int64), np.array([s - n * count for s, n in zip(sums, nearest)], np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some thousand rows at a time, with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            yield part, matrix(part.column(column))


def _sums(vectors: DataFrame, one: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all rows of the numbers that ``one`` makes of a block: first in each task, then over tasks."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, rows in _blocks(batches, "vector"):
            own = one(rows).astype(object)
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(map(Decimal, total)), pa.decimal128(38, 0))],
                                             names=["place", "total"])

    summed = vectors.mapInArrow(partial, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total")).collect()
    return [int(row["total"]) for row in sorted(summed, key=lambda row: row["place"])]


def _squares(rows: np.ndarray) -> np.ndarray:
    """Sums and squared sums of every dimension and of every two dimensions' sum, one after another."""
    if np.abs(rows).max(initial=0) >= _SAFE:
        rows = rows.astype(object)
    out = [rows.sum(axis=0), (rows * rows).sum(axis=0)]
    for i in range(rows.shape[1] - 1):
        both = rows[:, i + 1:] + rows[:, i:i + 1]
        out.append((both * both).sum(axis=0))
    return np.concatenate(out)


def fit_whitening(vectors: DataFrame, vector: str = "vector", most_components: int = MOST_COMPONENTS) -> tuple[Whitening | None, float | None]:
    """Learn the whitening of all distinct vectors, each counted once, and measure how far it misses.

    ``vector`` is an array of whole numbers (bigint), of one length in all rows; null vectors are left out.
    Directions without spread give no component. The second value is the
    largest absolute difference between the covariance of the whitened
    vectors and the identity. Without any vector, or without any spread, both are None.
    """
    distinct = materialize(vectors.where(F.size(vector) > 0).select(F.col(vector).alias("vector")).distinct())
    counted = _sums(distinct, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if not counted:
        return None, None
    sums, count = counted[:-1], counted[-1]
    size = len(sums)
    centre, rest = _centre(sums, count)
    found = _sums(distinct, lambda rows: _squares(rows - centre))
    left, own = [int(r) for r in rest], found[size:2 * size]
    spread = [count * own[i] - left[i] ** 2 for i in range(size)]  # count**2 times the variance
    covariance = np.diag([s / count ** 2 for s in spread])
    pairs = iter(found[2 * size:])
    for i in range(size - 1):
        for j in range(i + 1, size):
            together = count * next(pairs) - (left[i] + left[j]) ** 2
            covariance[i, j] = covariance[j, i] = (together - spread[i] - spread[j]) / (2 * count ** 2)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:most_components]
    order = order[variances[order] > LEAST_SHARE * max(variances.max(), 0)]
    if not len(order):
        return None, None
    fitted = Whitening(count, sums, directions[:, order].T, variances[order], variances[order] / (sum(spread) / count ** 2))
    return fitted, _identity_error(distinct, fitted)


def _identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    size = len(fitted.variances)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for _, rows in _blocks(batches, "vector"):
            values = fitted.apply(rows)
            total += np.vstack((values.T @ values, values.sum(axis=0)))
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "total"])

    summed = distinct.mapInArrow(partial, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    total = np.array([row["total"] for row in summed]).reshape(size + 1, size) / fitted.count
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "vector") -> DataFrame:
    """Add ``whitened`` (array of double) and ``deviation`` to every row; columns that have these names are replaced.

    ``deviation`` is the exact squared distance of ``count`` times the vector
    from the sums of all vectors. A null or empty vector gives null for both.
    """
    square = sum(int(r) ** 2 for r in _centre(fitted.sums, fitted.count)[1])

    @F.arrow_udf("struct<whitened array<double>, deviation decimal(38,0)>")
    def made(column: pa.Array) -> pa.Array:
        known = np.flatnonzero(column.value_lengths().fill_null(0).to_numpy() > 0)
        values, deviations = np.full(len(column), None, object), np.full(len(column), None, object)
        own = pa.RecordBatch.from_arrays([column.take(pa.array(known))], names=["vector"])
        at = 0
        for part, rows in _blocks(iter([own]), "vector"):
            whole, rest, _ = fitted.centred(rows)
            whole, rest = (whole, rest) if np.abs(whole).max() * max(np.abs(whole).max(), np.abs(rest).max()) * len(rest) < 1 << 62 else (whole.astype(object), rest.astype(object))
            exact = (fitted.count ** 2 * (whole * whole).sum(axis=1).astype(object) - 2 * fitted.count * (whole @ rest).astype(object) + square)
            places = known[at:at + part.num_rows]
            values[places] = list(fitted.apply(rows))
            deviations[places] = [Decimal(int(d)) for d in exact]
            at += part.num_rows
        return pa.StructArray.from_arrays([pa.array(values.tolist(), pa.list_(pa.float64())), pa.array(deviations.tolist(), pa.decimal128(38, 0))],
                                          names=["whitened", "deviation"])

    others = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c.lower() not in ("whitened", "deviation")]).alias("row")
    return vectors.select(others, made(F.col(vector)).alias("found")).select("row.*", "found.*")
