"""Toxicity scores from logistic regression trained by FTRL-proximal.

Features are hashed word n-grams of a text: single words, neighbouring pairs
and skip-grams (a word and the next but one), present or absent. Every
coordinate has its own learning rate, and the L1 penalty leaves most weights
at exactly zero, so the trained model is a short list that is broadcast to
score any number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlapse.llm.words import mix, row_slices, split_words, text_buffers

HASH_BITS = 22


@dataclass(frozen=True)
class Settings:
    """Training parameters of the FTRL-proximal updates.

    ``balance`` weights the rarer class by the class ratio to this power: 0
    leaves the classes as they are, 1 makes them count the same.
    """

    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 10.0
    l2: float = 0.0
    passes: int = 5
    balance: float = 0.5
    max_rows: int = 30_000


@dataclass(frozen=True)
class Weights:
    """The non-zero weights, by feature in ascending order, and the intercept."""

    features: np.ndarray
    values: np.ndarray
    intercept: float


def text_features(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hashed feature of every n-gram occurrence; letters A-Z count as a-z."""
    rows, words, _, _ = split_words(offsets, data, lower=True)
    out_rows, out = [rows], [words]
    for gap, salt in ((1, 0x51ED270B), (2, 0x2545F491)):
        same = rows[gap:] == rows[:-gap]
        pair = mix(words[:-gap] * np.uint64(3) + words[gap:] * np.uint64(5) + np.uint64(salt))
        out_rows.append(rows[:-gap][same])
        out.append(pair[same])
    return np.concatenate(out_rows), (np.concatenate(out) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(rows << HASH_BITS | features)
    return keys >> HASH_BITS, keys & ((1 << HASH_BITS) - 1)


def _fit(examples: list[tuple[np.ndarray, int]], settings: Settings) -> Weights:
    """FTRL-proximal over examples of (distinct features, label), several passes."""
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    bias_z = bias_n = 0.0
    rate, smoothing, l1, l2 = settings.rate, settings.smoothing, settings.l1, settings.l2

    positive = sum(label for _, label in examples)
    ratio = (len(examples) - positive) / positive if 0 < positive < len(examples) else 1.0
    importance = (max(1.0, 1 / ratio) ** settings.balance, max(1.0, ratio) ** settings.balance)

    def weights(zs, ns):
        return np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((smoothing + np.sqrt(ns)) / rate + l2))

    for turn in range(settings.passes):
        for at in np.random.default_rng(turn).permutation(len(examples)):
            features, label = examples[at]
            zs, ns = z[features], n[features]
            own = weights(zs, ns)
            bias = -bias_z / ((smoothing + bias_n ** 0.5) / rate)
            slope = importance[label] * (1.0 / (1.0 + np.exp(-np.clip(own.sum() + bias, -35, 35))) - label)
            square = slope * slope
            z[features] = zs + slope - (np.sqrt(ns + square) - np.sqrt(ns)) / rate * own
            n[features] = ns + square
            bias_z += slope - ((bias_n + square) ** 0.5 - bias_n ** 0.5) / rate * bias
            bias_n += square
    final = weights(z, n)
    kept = np.flatnonzero(final)
    return Weights(kept, final[kept], -bias_z / ((smoothing + bias_n ** 0.5) / rate))


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", settings: Settings = Settings()) -> Weights:
    """Fit the model on at most about ``settings.max_rows`` rows with label 0 or 1.

    Above that bound a share of the rows is taken by a hash of the text, so
    the choice is the same on every run. Rows whose label is null or another
    value are left out; without any row the model scores everything 0.5.
    Features are extracted where the rows lie; one task then applies the
    sequential updates to the bounded sample.
    """
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("t"), F.col(label).cast("int").alias("y")).where("y in (0, 1)")
    share = min(1.0, settings.max_rows / max(1, rows.count()))
    if share < 1.0:
        rows = rows.where(F.pmod(F.xxhash64("t", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "t"):
                where, features = _distinct(*text_features(*text_buffers(part.column("t"))))
                cuts = np.searchsorted(where, np.arange(part.num_rows + 1))
                packed = [features[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), part.column("y")], names=["f", "y"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(np.frombuffer(f, "<u4"), y) for batch in batches
                    for f, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        examples.sort(key=lambda example: (example[0].tobytes(), example[1]))
        model = _fit(examples, settings)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.features.astype("<i8").tobytes()], pa.binary()),
             pa.array([model.values.astype("<f8").tobytes()], pa.binary()), pa.array([model.intercept], pa.float64())],
            names=["features", "values", "intercept"])

    fitted = (rows.mapInArrow(extract, "f binary, y int").repartition(1)
              .mapInArrow(fit, "features binary, values binary, intercept double").head())
    if fitted is None:
        return Weights(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return Weights(np.frombuffer(fitted["features"], "<i8"), np.frombuffer(fitted["values"], "<f8"), fitted["intercept"])


def score_toxicity(documents: DataFrame, weights: Weights, text: str = "text") -> DataFrame:
    """Add ``toxic_score`` (0 to 1, higher for likelier toxic) to every row.

    Null and empty texts score the intercept alone. A column that already has
    the name is replaced.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << HASH_BITS, np.float32)
        table[weights.features] = weights.values
        batch = pa.RecordBatch.from_arrays([texts], names=["t"])
        out = []
        for part in row_slices(batch, "t"):
            rows, features = text_features(*text_buffers(part.column(0)))
            live = table[features] != 0
            rows, features = _distinct(rows[live], features[live])
            total = np.bincount(rows, table[features], part.num_rows) + weights.intercept
            out.append(1.0 / (1.0 + np.exp(-np.clip(total, -35, 35))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return documents.drop("toxic_score").withColumn("toxic_score", score(F.col(text)))
