"""Language identification by rank-order n-gram profiles.

A profile is the list of a language's most frequent letter n-grams (one to
three letters, words padded with a space), most frequent first. A text's own
most frequent n-grams are compared to each profile by the out-of-place
distance: how many ranks each n-gram lies from its place in the profile, and
the full profile length for one that the profile lacks. The nearest language
wins; equal distances go to the first name in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_LENGTH = 300
BLOCK_LANGUAGES = 64
BLOCK_CHARS = 1 << 18
_COMPACT_AT = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text; every run of non-letters is one space (1)."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[raw]
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]
    return np.where(letter, raw, 1)[keep].astype(np.int64)


def _grams(codes: np.ndarray) -> np.ndarray:
    """All n-grams of one to three symbols inside padded words, as integers."""
    single = codes[codes > 1]
    if len(codes) < 3:
        return single
    pairs = codes[:-1] << 21 | codes[1:]
    triples = (pairs[:-1] << 21 | codes[2:])[codes[1:-1] > 1]
    return np.concatenate((single, pairs, triples))


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text in ascending order and how often each occurs."""
    if len(text) <= BLOCK_CHARS:
        return np.unique(_grams(_codes(text)), return_counts=True)
    parts = []
    at = 0
    while at < len(text):  # blocks end after a space where there is one
        end = min(at + BLOCK_CHARS, len(text))
        cut = text.rfind(" ", at, end) + 1 if end < len(text) else end
        end = cut if cut > at else end
        parts.append(np.unique(_grams(_codes(text[at:end])), return_counts=True))
        at = end
    return _merged(parts)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([c for _, c in parts]), len(grams))
    return grams, counts.astype(np.int64)


def top_grams(text: str, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The text's most frequent n-grams, equal counts in ascending order of n-gram."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:length]]


def learn_profiles(labelled: DataFrame, text: str = "text", language: str = "lang",
                   length: int = PROFILE_LENGTH) -> dict[str, np.ndarray]:
    """The profile of every language over all labelled texts.

    Rows without a text or language teach nothing. N-grams are counted inside
    the tasks, so the shuffle carries one row per task, language and n-gram.
    Only profiles reach the driver: ``length`` n-grams for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        size = 0

        def flush():
            for name, parts in held.items():
                grams, counts = _merged(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                    names=["language", "gram", "n"])
            held.clear()

        for batch in batches:
            pending: dict[str, list[str]] = {}
            for body, name in zip(batch.column(0), batch.column(1).to_pylist()):
                group = pending.setdefault(name, [])
                group.append(body.as_py())
                if sum(map(len, group[-1:])) > BLOCK_CHARS or len(group) >= 64:
                    held.setdefault(name, []).append(gram_counts(" ".join(pending.pop(name))))
                    size += len(held[name][-1][0])
            for name, group in pending.items():
                held.setdefault(name, []).append(gram_counts(" ".join(group)))
                size += len(held[name][-1][0])
            if size > _COMPACT_AT:
                held = {name: [_merged(parts)] for name, parts in held.items()}
                size = sum(len(parts[0][0]) for parts in held.values())
                if size > _COMPACT_AT:
                    yield from flush()
                    size = 0
        yield from flush()

    rows = labelled.select(F.col(text).alias("t"), F.col(language).alias("l")).where("t is not null and l is not null")
    counts = (rows.mapInArrow(count, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    ranked = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= length)
    profiles = ranked.groupBy("language").agg(F.sort_array(F.collect_list(F.struct("place", "gram"))).alias("grams"))
    return {row["language"]: np.array([g["gram"] for g in row["grams"]], np.int64)
            for row in sorted(profiles.collect(), key=lambda row: row["language"])}


class Matcher:
    """Compares texts to a set of profiles, a block of languages at a time."""

    def __init__(self, profiles: dict[str, np.ndarray], length: int = PROFILE_LENGTH, block_languages: int = BLOCK_LANGUAGES):
        self.length = length
        self.blocks = []
        names = list(profiles)
        for start in range(0, len(names), block_languages):
            own = names[start:start + block_languages]
            grams = np.unique(np.concatenate([np.zeros(0, np.int64), *(profiles[name] for name in own)]))
            places = np.full((len(grams) + 1, len(own)), -1, np.int32)
            for column, name in enumerate(own):
                places[np.searchsorted(grams, profiles[name]), column] = np.arange(len(profiles[name]))
            self.blocks.append((own, grams, places))

    def best(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for the profile itself, 0 for nothing shared."""
        top = top_grams(text, self.length) if text else np.zeros(0, np.int64)
        if not len(top) or not self.blocks:
            return UNDETERMINED, 0.0
        name, least = UNDETERMINED, np.inf
        for names, grams, places in self.blocks:
            at = np.searchsorted(grams, top)
            at[at == len(grams)] = -1
            at[(at >= 0) & (grams[at] != top)] = -1
            found = places[at]
            distances = np.where(found < 0, self.length, np.abs(found - np.arange(len(top))[:, None])).sum(axis=0)
            nearest = int(np.argmin(distances))
            if distances[nearest] < least:
                name, least = names[nearest], distances[nearest]
        return name, 1.0 - float(least) / (self.length * len(top))


def identify_language(documents: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
                      length: int = PROFILE_LENGTH) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row.

    Null texts and texts without a letter give ``und`` and 0, as does every
    text when there are no profiles. Only the text decides. Columns that
    already have the two names are replaced.
    """
    matcher = Matcher(profiles, length)

    @F.arrow_udf("struct<name string, score double>")
    def nearest(texts: pa.Array) -> pa.Array:  # one text at a time becomes a Python string
        names, scores = zip(*(matcher.best(t.as_py()) for t in texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["name", "score"])

    kept = documents.drop("lang_pred", "lang_score", "_nearest")
    return (kept.withColumn("_nearest", nearest(F.col(text)))
            .withColumns({"lang_pred": F.col("_nearest.name"), "lang_score": F.col("_nearest.score")})
            .drop("_nearest"))
