"""Language-model scores from a probabilistic suffix tree and from single words.

The tree predicts the next byte of a text from the longest context it keeps, up
to five bytes back. Texts are read as lower-case words with one space after each and
one end mark. A context is kept if it was seen often enough and if what
follows it differs enough from what follows its own shorter suffix (a
log-likelihood ratio). Each kept distribution is smoothed towards that of the next shorter kept
context, down to all 256 bytes alike, so every text has a probability. A tree too large to be
held in memory is split: its frequent contexts are looked up where the text is read, the
others by a join, so that scores come from the whole tree whatever its size.

The word score is that of an add-a-half unigram model over the same words. Its counts are
exact for every word: frequent words, of which there can only be so many, are
looked up where the text is read; the rest is joined with the full count table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlapse.llm.words import hash_of, row_slices, split_words, text_buffers
from viewlapse.session import materialize

DEPTH = 5
END_MARK = 10
FREQUENT_WORDS = 2_000_000
_HELD = 1 << 21


@dataclass(frozen=True)
class Settings:
    """How the tree is grown.

    ``least_count``: times a context must be seen; ``least_gain``: log-likelihood ratio over its suffix;
    ``smoothing``: weight, in observations, of the shorter context. ``most_entries`` bounds the part
    that is broadcast: the most frequent contexts of a larger tree.
    """

    least_count: int = 8
    least_gain: float = 3.0
    smoothing: float = 8.0
    most_entries: int = 4_000_000


@dataclass(frozen=True)
class Tree:
    """By depth: contexts and their totals, and (context, next byte) codes and their counts; all in ascending order.

    A tree with more entries than may be held has the contexts seen less often in ``rest`` (``depth``, ``code``,
    ``n``, ``total``). Frequent contexts that aren't kept then stand here with a total of -1, to tell them from rare ones.
    """

    contexts: tuple[tuple[np.ndarray, np.ndarray], ...]
    entries: tuple[tuple[np.ndarray, np.ndarray], ...]
    smoothing: float
    rest: DataFrame | None = None

    def log_probability(self, windows: np.ndarray) -> np.ndarray:
        """Base-10 log probability of each window's last byte after the bytes before it, from the contexts held here."""
        return np.log10(self.chances(windows)[0])

    def chances(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """That probability, and the depth down to which it is final: only longer contexts can be in ``rest``."""
        chance = np.full(len(windows), 1 / 256)
        final = np.full(len(windows), -1, np.int32)
        for depth in range(DEPTH + 1):
            keys, totals = self.contexts[depth]
            if not len(keys):
                continue
            code = windows & np.uint64((1 << 8 * (depth + 1)) - 1)
            seen = _look_up(keys, totals, code >> np.uint64(8))
            own = _look_up(*self.entries[depth], code)
            chance = np.where(seen > 0, (own + self.smoothing * chance) / (seen + self.smoothing), chance)
            final[seen != 0] = depth
        return chance, final


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def text_windows(rows: np.ndarray, first: np.ndarray, end: np.ndarray, data: np.ndarray, count: int,
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Row number and window (the byte and the five before it) of every byte of the normalised texts.

    ``rows``, ``first`` and ``end`` are the words of ``count`` texts. Texts start after end marks.
    """
    sizes = end - first + 1
    per_row = np.bincount(rows, sizes, count).astype(np.int64) + DEPTH + 1
    row_start = np.cumsum(per_row) - per_row
    before = np.cumsum(sizes) - sizes
    start = before + (rows + 1) * DEPTH + rows
    stream = np.full(int(per_row.sum()), END_MARK, np.uint8)
    letters = sizes - 1
    offset = np.arange(int(letters.sum())) - np.repeat(np.cumsum(letters) - letters, letters)
    body = data[np.repeat(first, letters) + offset]
    stream[np.repeat(start, letters) + offset] = np.where((body >= 65) & (body <= 90), body + 32, body)
    stream[start + letters] = 32
    wide = stream.astype(np.uint64)
    windows = np.zeros(len(stream), np.uint64)
    for back in range(DEPTH + 1):
        windows[back:] |= wide[:len(wide) - back] << np.uint64(8 * back)
    predicted = np.full(len(stream), True)
    predicted[(row_start[:, None] + np.arange(DEPTH)).ravel()] = False
    return np.repeat(np.arange(count), per_row)[predicted], windows[predicted]


def count_symbols(texts: DataFrame) -> DataFrame:
    """How often every word (``kind`` 0, by hash) and every window (``kind`` 1) occurs in column ``t``.

    Counts are merged inside the tasks before the shuffle. The end of a text is a word as well.
    """
    mark = np.array([hash_of("\n")], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list] = ([], [])

        def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
            keys = np.concatenate([k for k, _ in parts])
            order = np.argsort(keys)
            keys, counts = keys[order], np.concatenate([n for _, n in parts])[order]
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            return keys[starts], np.add.reduceat(counts, starts)

        def flush(kind: int):
            if held[kind]:
                keys, counts = merged(held[kind])
                held[kind].clear()
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.astype(np.int64)),
                                                  pa.array(counts.astype(np.int64))], names=["kind", "key", "n"])

        for batch in batches:
            for part in row_slices(batch, "t"):
                offsets, data = text_buffers(part.column("t"))
                rows, words, first, end = split_words(offsets, data, lower=True)
                _, windows = text_windows(rows, first, end, data, part.num_rows)
                held[0].append(np.unique(words, return_counts=True))
                held[0].append((mark, np.array([part.num_rows])))
                held[1].append(np.unique(windows, return_counts=True))
                for kind in (0, 1):
                    if sum(len(k) for k, _ in held[kind]) > _HELD:
                        held[kind][:] = [merged(held[kind])]
                        if len(held[kind][0][0]) > _HELD // 2:
                            yield from flush(kind)
        yield from flush(0)
        yield from flush(1)

    return texts.select("t").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def grow_tree(windows: DataFrame, settings: Settings = Settings()) -> Tree:
    """Keep the contexts that tell more than their suffix, from the counts (``key``, ``n``) of all windows."""
    depth = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth")
    code = F.col("key").bitwiseAND(F.expr("shiftleft(1L, 8 * (depth + 1)) - 1"))
    counts = windows.select("key", "n", depth).select("depth", code.alias("code"), "n").groupBy("depth", "code").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("depth", F.shiftright("code", 8))
    totals = materialize(counts.withColumn("total", F.sum("n").over(own)).where(F.col("total") >= settings.least_count))
    suffix = totals.select((F.col("depth") + 1).alias("depth"), F.col("code").alias("short"), (F.col("n") / F.col("total")).alias("expected"))
    longer = totals.where("depth > 0").withColumn("short", F.col("code").bitwiseAND(F.expr("shiftleft(1L, 8 * depth) - 1")))
    gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("expected"))).over(own)
    kept = (longer.join(suffix, ["depth", "short"]).withColumn("gain", gain).where(F.col("gain") >= settings.least_gain)
            .select("depth", "code", "n", "total").unionByName(totals.where("depth = 0")))
    held, rest = materialize(kept), None
    if held.count() > settings.most_entries:
        context = F.shiftleft(F.shiftright("code", 8), 8).alias("code")
        seen = totals.groupBy("depth", context).agg(F.lit(0).cast("long").alias("n"), F.first("total").alias("total"))
        marked = materialize(held.unionByName(seen.join(held.select("depth", context).distinct(), ["depth", "code"], "left_anti")))
        least = settings.least_count
        while marked.where(F.col("total") >= least).count() > settings.most_entries:
            least *= 2
        held, rest = marked.where(F.col("total") >= least), held.where(F.col("total") < least)
    table = held.toArrow()
    depths, codes, n, total = (table.column(c).to_numpy() for c in ("depth", "code", "n", "total"))
    contexts, entries = [], []
    for level in range(DEPTH + 1):
        here = np.flatnonzero(depths == level)
        here = here[np.argsort(codes[here])]
        keys = codes[here].astype(np.uint64)
        entries.append((keys, n[here].astype(np.float64)))
        above, at = np.unique(keys >> np.uint64(8), return_index=True)
        contexts.append((above, np.where(n[here][at] > 0, total[here][at], -1).astype(np.float64)))
    return Tree(tuple(contexts), tuple(entries), settings.smoothing, rest)


def _rare_contexts(asked: DataFrame, tree: Tree) -> DataFrame:
    """What the contexts in ``tree.rest`` add to the log probability of each ``row``, as ``more``.

    ``asked`` has a row for every ``window`` of a text that they may change, with its ``chance`` and ``final`` depth so far.
    """
    branches = tree.rest.groupBy("depth", F.shiftright("code", 8).alias("context")).agg(
        F.first("total").alias("total"), F.map_from_entries(F.collect_list(F.struct(F.col("code").bitwiseAND(255), "n"))).alias("next"))
    windows = asked.groupBy("window").agg(F.min("chance").alias("chance"), F.min("final").alias("final"))
    steps = windows.select("window", "chance", F.explode(F.sequence(F.col("final") + 1, F.lit(DEPTH))).alias("depth")).withColumn(
        "context", F.shiftright(F.col("window").bitwiseAND(F.expr("shiftleft(1L, 8 * (depth + 1)) - 1")), 8))
    own = F.coalesce(F.try_element_at("next", F.col("window").bitwiseAND(255)), F.lit(0))
    found = steps.join(branches, ["depth", "context"]).groupBy("window").agg(
        F.min("chance").alias("chance"), F.sort_array(F.collect_list(F.struct("depth", "total", own.alias("n")))).alias("found"))
    chance = F.aggregate("found", F.col("chance"), lambda shorter, at: (at["n"] + tree.smoothing * shorter) / (at["total"] + tree.smoothing))
    changed = found.select("window", (F.log10(chance) - F.log10("chance")).alias("more"))
    return asked.select("row", "window").join(changed, "window").groupBy("row").agg(F.sum("more").alias("more"))


def score_texts(documents: DataFrame, learned: DataFrame, key: str = "doc_id", text: str = "text",
                settings: Settings = Settings(), frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score every row of ``documents`` with models learned from the texts of ``learned``.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (those that
    were learned), ``train_tokens``, ``base_score`` (words) and ``score`` (tree), both base-10 log
    probabilities of the whole text. Null texts count as empty. Nothing learned leaves all bytes, and all words, alike.
    """
    spark = documents.sparkSession
    counts = materialize(count_symbols(learned.select(F.col(text).alias("t"))))
    tree = grow_tree(counts.where("kind = 1"), settings)
    words = counts.where("kind = 0").select(F.col("key").alias("word"), "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).head()
    known = words.where(F.col("n") > tokens / frequent_words).toArrow()  # fewer than frequent_words rows, whatever the input
    order = np.argsort(known.column("word").to_numpy().astype(np.uint64))
    model = spark.sparkContext.broadcast((replace(tree, rest=None), known.column("word").to_numpy().astype(np.uint64)[order],
                                          known.column("n").to_numpy().astype(np.float64)[order]))
    mark = hash_of("\n")
    kind = documents.schema[key].dataType.simpleString()
    split = tree.rest is not None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, frequent, often = model.value
        for batch in batches:
            for part in (p for start in range(0, batch.num_rows, 1 << 15) for p in row_slices(batch.slice(start, 1 << 15), "t")):
                count = part.num_rows
                offsets, data = text_buffers(part.column("t"))
                rows, words, first, end = split_words(offsets, data, lower=True)
                owner, windows = text_windows(rows, first, end, data, count)
                packed = np.sort(windows << np.uint64(16) | owner.astype(np.uint64))
                windows = packed >> np.uint64(16)
                new = np.concatenate(([True], windows[1:] != windows[:-1]))
                chance, final = tree.chances(windows[new])
                place, owner = np.cumsum(new) - 1, (packed & np.uint64(0xFFFF)).astype(np.int64)
                total = np.bincount(owner, np.log10(chance)[place], count)
                loose = np.flatnonzero(final[place] < DEPTH) if split else np.zeros(0, np.int64)
                loose = loose[np.argsort(owner[loose], kind="stable")]
                asked = pa.StructArray.from_arrays([pa.array(windows[loose].astype(np.int64)), pa.array(chance[place[loose]]),
                                                    pa.array(final[place[loose]])], names=["window", "chance", "final"])
                asked = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[loose], np.arange(count + 1)).astype(np.int32)), asked)
                rows = np.concatenate((rows, np.arange(count)))
                words = np.concatenate((words, np.full(count, mark, np.uint64)))
                seen = _look_up(frequent, often, words)
                met = seen > 0
                rare = np.flatnonzero(~met)
                rare = rare[np.argsort(rows[rare], kind="stable")]
                cuts = np.searchsorted(rows[rare], np.arange(count + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("k"), pa.array(np.bincount(rows, minlength=count)), pa.array(np.bincount(rows[met], minlength=count)),
                     pa.array(np.bincount(rows[met], np.log10(seen[met] + 0.5), count).astype(float)), pa.array(total.astype(float)),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(words[rare].astype(np.int64))), asked],
                    names=["key", "n_tokens", "n_known", "base", "score", "rare", "asked"])

    scored = (documents.select(F.col(key).alias("k"), F.col(text).alias("t"))
              .mapInArrow(score, f"key {kind}, n_tokens long, n_known long, base double, score double, rare array<long>, "
                           "asked array<struct<window: long, chance: double, final: int>>"))
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_base"), F.count("n").alias("rare_known")))
    scores = scored.drop("rare", "asked").join(rare, "row", "left")
    if split:
        more = _rare_contexts(scored.select("row", F.inline("asked")), tree)
        scores = scores.join(more, "row", "left").withColumn("score", F.col("score") + F.coalesce("more", F.lit(0.0)))
    whole = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return scores.select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * whole).alias("base_score"), "score")
