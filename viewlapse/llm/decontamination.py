"""Benchmark decontamination by latent semantic retrieval.

Texts are cut into passages and weighted by TF-IDF over the words of the
benchmark. A randomised singular value decomposition, computed in tasks over all passages,
gives a low-dimensional space in which passages that share
the benchmark's wording lie close together. Passages near an item there
are candidates; the longest common subsequence of words then decides. A text that follows an item nearly word for
word is a leak; one that follows it loosely is a paraphrase and counts
only if it gives the item's answer as well.

The benchmark is the query set: it is taken in blocks of bounded size, each
against all texts, so only a block's words and vectors ever travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlapse.llm.words import row_slices, split_words, text_buffers
from viewlapse.session import materialize

STEP = 8
SPANS = (2, 4, 8)  # window lengths in steps
PASSAGE = 4 * STEP
_CHUNK_WORDS = 1 << 17
_CACHED_ROWS = 512


@dataclass(frozen=True)
class Settings:
    """``dimensions`` of the latent space; ``least_cosine`` for candidates; the share of an item's words that
    a text must follow in order to be a copy (``copied``) or a paraphrase (``paraphrased``); ``answer_words``:
    how many of an item's last words count as its answer when it has none of its own; at a time at most about
    ``block_items`` items of together ``block_chars`` characters."""

    dimensions: int = 128
    least_cosine: float = 0.5
    copied: float = 0.75
    paraphrased: float = 0.55
    answer_words: int = 8
    block_items: int = 10_000
    block_chars: int = 4_000_000


def word_places(item: np.ndarray) -> dict[int, int]:
    """For each word of a sequence its places there, as the bits of a number; word 0 has none."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        if word:
            places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(item: np.ndarray, text: np.ndarray, places: dict[int, int] | None = None) -> int:
    """Length of the longest common subsequence of two word sequences; word 0 matches nothing.

    ``places`` are the item's :func:`word_places`, to be given when one item meets many texts.
    """
    places = word_places(item) if places is None else places
    full = (1 << len(item)) - 1
    state = full
    for word in text[text > 0].tolist():
        hit = state & places.get(word, 0)
        if hit:
            state = ((state + hit) | (state - hit)) & full
    return len(item) - state.bit_count()


def part_starts(length: int, size: int) -> list[int]:
    """Where parts of ``size`` begin that cover ``length`` words; the last one ends with them."""
    return [0] if length <= size else [*range(0, length - size, size), length - size]


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    rows, hashes, _, _ = split_words(*text_buffers(pa.array(texts, pa.string())), lower=True, plain=True)
    return np.split(hashes, np.searchsorted(rows, np.arange(1, len(texts))))


def encode_words(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Column ``w``: every text as positions of its words in the sorted vocabulary, from 1; 0 for other words."""
    kind = documents.schema["k"].dataType.simpleString()
    width = "<u2" if len(vocabulary) < 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "t"):
                rows, hashes, _, _ = split_words(*text_buffers(part.column("t")), lower=True, plain=True)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                words = np.where(vocabulary[at] == hashes, at + 1, 0).astype(width)
                cuts = np.searchsorted(rows, np.arange(part.num_rows + 1))
                packed = [words[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([part.column("k"), pa.array(packed, pa.binary())], names=["k", "w"])

    return documents.mapInArrow(encode, f"k {kind}, w binary")


def _row_sums(table: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """For each row of ``grid`` the sum of the rows of ``table`` that it numbers from 1; 0 adds nothing.

    A few hundred rows at a time stay in the processor's cache.
    """
    table = np.concatenate((np.zeros((1, table.shape[1]), table.dtype), table))
    total = np.empty((len(grid), table.shape[1]), table.dtype)
    spare = np.empty((min(len(grid), _CACHED_ROWS), table.shape[1]), table.dtype)
    for low in range(0, len(grid), _CACHED_ROWS):
        rows, block = grid[low:low + _CACHED_ROWS], total[low:low + _CACHED_ROWS]
        table.take(rows[:, 0], axis=0, out=block, mode="clip")
        for column in range(1, grid.shape[1]):
            block += table.take(rows[:, column], axis=0, out=spare[:len(rows)], mode="clip")
    return total


def _fill_up(values: np.ndarray, lengths: np.ndarray, multiple: int) -> tuple[np.ndarray, np.ndarray]:
    """Lists that lie one after another in ``values``, each filled up with 0 to a multiple of a length; and their new lengths."""
    padded = -(-lengths // multiple) * multiple
    out = np.zeros(int(padded.sum()), np.int64)
    moved = np.cumsum(padded) - padded - np.cumsum(lengths) + lengths
    out[np.arange(len(values)) + np.repeat(moved, lengths)] = values
    return out, padded


class _Steps:
    """Several texts in steps of eight words; each text is filled up to whole passages of four steps with word 0."""

    def __init__(self, texts: list[np.ndarray]):
        lengths = np.array([len(t) for t in texts], np.int64)
        words, padded = _fill_up(np.concatenate(texts), lengths, PASSAGE)
        self.first, self.counts = (np.cumsum(padded) - padded) // STEP, padded // STEP
        self.grid = words.reshape(-1, STEP)
        known = np.flatnonzero(words)
        self.words, self.passage = words[known] - 1, known // PASSAGE
        self.passages = len(words) // PASSAGE

    def sums(self, places: np.ndarray) -> np.ndarray:
        """The summed places of the words of every step."""
        return _row_sums(places, self.grid)

    def sums_by_word(self, passages: np.ndarray, words: int) -> np.ndarray:
        """For each of ``words`` words the sum of the rows of the passages it occurs in, once for each occurrence."""
        counts = np.bincount(self.words, minlength=words)
        found, padded = _fill_up(self.passage[np.argsort(self.words, kind="stable")] + 1, counts, STEP)
        owner = np.repeat(np.arange(words), padded // STEP)
        partial = np.ascontiguousarray(_row_sums(passages, found.reshape(-1, STEP)).T)
        return np.stack([np.bincount(owner, line, words) for line in partial], axis=1)


def _chunks(batches: Iterator[pa.RecordBatch], width: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and word sequences of several texts at a time."""
    keys: list = []
    texts: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for key, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            if len(packed.as_buffer()):
                keys.append(key)
                texts.append(np.frombuffer(packed.as_buffer(), width))
                size += len(texts[-1])
            if size >= _CHUNK_WORDS:
                yield keys, texts
                keys, texts, size = [], [], 0
    if texts:
        yield keys, texts


def _sum_over_texts(encoded: DataFrame, width: str, shape: tuple[int, int],
                    one: Callable[[_Steps], np.ndarray]) -> np.ndarray:
    """Add up a matrix over all texts: in each task first, then by groups of rows."""
    rows_each = 256

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for _, texts in _chunks(batches, width):
            total += one(_Steps(texts))
        parts = range(0, shape[0], rows_each)
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array([total[p:p + rows_each].tobytes() for p in parts], pa.binary())],
                                         names=["part", "block"])

    def add(table: pa.Table) -> pa.Table:
        blocks = (np.frombuffer(b.as_buffer()) for b in table.column("block"))
        return pa.table({"part": table.column("part")[:1], "block": pa.array([reduce(np.add, blocks).tobytes()], pa.binary())})

    summed = encoded.mapInArrow(partial, "part long, block binary").groupBy("part").applyInArrow(add, "part long, block binary").collect()
    out = np.zeros(shape)
    for row in summed:
        block = np.frombuffer(row["block"]).reshape(-1, shape[1])
        out[row["part"]:row["part"] + len(block)] = block
    return out


def latent_space(encoded: DataFrame, words: int, width: str, dimensions: int) -> np.ndarray:
    """For each of ``words`` vocabulary words its IDF-weighted place in the latent space of all passages.

    A randomised range finder with one power iteration: two sums over all
    passages, of the size of the vocabulary block times ``dimensions``. Every
    dimension is divided by its singular value: else the wording that all
    passages of a language share would make them all alike.
    """
    def frequency(steps: _Steps) -> np.ndarray:
        distinct = np.unique(steps.passage * words + steps.words) % words
        out = np.bincount(distinct, minlength=words + 1).astype(float)
        out[words] = steps.passages
        return out[:, None]

    seen = _sum_over_texts(encoded, width, (words + 1, 1), frequency)[:, 0]
    idf = np.log((seen[words] + 1) / (seen[:words] + 1)) + 0.01
    squares = (idf ** 2).astype(np.float32)

    def project(steps: _Steps, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norm = (np.sqrt(np.bincount(steps.passage, squares[steps.words], steps.passages)) + 1e-9).astype(np.float32)
        return steps.sums(basis).reshape(steps.passages, -1, basis.shape[1]).sum(axis=1) / norm[:, None], norm

    def power(basis: np.ndarray) -> Callable[[_Steps], np.ndarray]:
        def one(steps: _Steps) -> np.ndarray:
            near, norm = project(steps, basis)
            return steps.sums_by_word(near / norm[:, None], words) * idf[:, None]
        return one

    def gram(basis: np.ndarray) -> Callable[[_Steps], np.ndarray]:
        def one(steps: _Steps) -> np.ndarray:
            near, _ = project(steps, basis)
            return near.T @ near
        return one

    size = min(dimensions, words)
    random = np.random.default_rng(0).standard_normal((words, size))
    found, _ = np.linalg.qr(_sum_over_texts(encoded, width, (words, size), power((random * idf[:, None]).astype(np.float32))))
    inner = _sum_over_texts(encoded, width, (size, size), gram((found * idf[:, None]).astype(np.float32)))
    squared, turned = np.linalg.eigh(inner)
    singular = np.sqrt(np.maximum(squared, 0))
    used = singular > 0.01 * singular.max()  # the rest is a space that no passage reaches
    return ((found @ turned[:, used]) / singular[used] * idf[:, None]).astype(np.float32)


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", answer: str | None = None, settings: Settings = Settings()) -> DataFrame:
    """One row per text and benchmark item it contains: ``key``, ``item``, ``overlap``, ``cosine``, ``paraphrase``.

    ``overlap`` is the share of the item's words that the text follows in order,
    ``cosine`` the nearness of the passage that showed it,
    ``paraphrase`` tells that the answer decided. Case and punctuation
    don't count. Null and empty texts and items match nothing. Repeated items are found each;
    repeated rows of a text give one row per item.
    """
    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("t"))
    items = benchmark.select(F.col(item).alias("i"), F.col(item_text).alias("t"), (F.col(answer) if answer else F.lit(None).cast("string")).alias("a"))
    items = items.where("t is not null")
    size = items.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.length("t")), F.lit(0)).alias("chars")).head()
    blocks = max(1, -(-size["n"] // settings.block_items), -(-size["chars"] // settings.block_chars))
    types = f"`{key}` {documents.schema[key].dataType.simpleString()}, `{item}` {benchmark.schema[item].dataType.simpleString()}"
    found = [_search(rows, items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).collect(), types, settings) for block in range(blocks)]
    leaks = reduce(DataFrame.unionByName, found)
    return leaks.groupBy(key, item).agg(F.max("overlap").alias("overlap"), F.max("cosine").alias("cosine"), F.min("paraphrase").alias("paraphrase"))


def _search(rows: DataFrame, items: list, types: str, settings: Settings) -> DataFrame:
    """All leaks of one block of benchmark items."""
    types += ", overlap double, cosine double, paraphrase boolean"
    words = _word_hashes([row["t"] for row in items]) if items else []
    answers = _word_hashes([row["a"] or "" for row in items]) if items else []
    used = [n for n, own in enumerate(words) if len(own)]
    if not used:
        return rows.sparkSession.createDataFrame([], types)
    vocabulary = np.unique(np.concatenate(words + answers))
    width = "<u2" if len(vocabulary) < 1 << 16 else "<u4"
    encoded = materialize(encode_words(rows, vocabulary))
    places = latent_space(encoded, len(vocabulary), width, settings.dimensions)
    names = [items[n]["i"] for n in used]
    sequences = [np.searchsorted(vocabulary, words[n]) + 1 for n in used]
    replies = [np.searchsorted(vocabulary, answers[n]) + 1 if len(answers[n]) else own[-settings.answer_words:]
               for n, own in zip(used, sequences)]
    # A window can't match an item much longer than itself, so long items are sought part by part.
    longest = SPANS[-1] * STEP
    parts = [(number, start) for number, own in enumerate(sequences) for start in part_starts(len(own), longest)]
    vectors = np.array([places[sequences[number][start:start + longest] - 1].sum(axis=0) for number, start in parts])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    lengths = np.array([min(len(sequences[number]), longest) for number, _ in parts])
    spans = np.array(SPANS)[np.argmin(np.abs(np.log(lengths[:, None] / (np.array(SPANS) * STEP))), axis=1)]
    names_text = types.split(", ")
    key, item = (part.split("`")[1] for part in names_text[:2])
    schema = pa.schema([(item, pa.infer_type(names))])

    item_places: dict[int, dict[int, int]] = {}

    def judge(own: np.ndarray, part: int, place: int) -> tuple[float, bool] | None:
        number, before = parts[part]
        start, size = place - before, len(sequences[number])
        region = own[max(0, start - size // 2):max(0, start + max(size, int(spans[part]) * STEP) + size // 2)]
        if number not in item_places:
            item_places[number] = word_places(sequences[number])
        overlap = common_subsequence(sequences[number], region, item_places[number]) / size
        if overlap >= settings.copied:
            return overlap, False
        reply = replies[number]
        if overlap >= settings.paraphrased and common_subsequence(reply, region) >= settings.copied * len(reply):
            return overlap, True
        return None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in _chunks(batches, width):
            steps = _Steps(texts)
            window = steps.sums(places)
            owner = np.repeat(np.arange(len(texts)), steps.counts)
            best: dict[tuple[int, int], tuple[float, float, bool]] = {}
            reach = 1
            for span in SPANS:
                while reach < span:  # a window of twice the length is two neighbours
                    same = (owner[reach:] == owner[:-reach]).astype(np.float32)[:, None]
                    window[:-reach] += window[reach:] * same
                    reach *= 2
                group = np.flatnonzero(spans == span)
                if not len(group):
                    continue
                norm = np.sqrt(np.einsum("ij,ij->i", window, window)) + 1e-9
                least, ends = (settings.least_cosine * norm).astype(np.float32)[:, None], np.ascontiguousarray(vectors[group].T)
                for low in range(0, len(window), _CACHED_ROWS):
                    near = window[low:low + _CACHED_ROWS] @ ends
                    for hit in np.flatnonzero(near >= least[low:low + _CACHED_ROWS]).tolist():
                        at, column = divmod(hit, len(group))
                        place, part = low + at, int(group[column])
                        pair = (int(owner[place]), parts[part][0])
                        verdict = None if pair in best and best[pair][0] == 1.0 else judge(
                            texts[pair[0]], part, (place - int(steps.first[pair[0]])) * STEP)
                        if verdict:
                            best[pair] = max(best.get(pair, (0.0, 0.0, True)), (verdict[0], float(near[at, column] / norm[place]), verdict[1]))
            if best:
                pairs = list(best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[t] for t, _ in pairs]), pa.array([names[n] for _, n in pairs], schema.field(0).type),
                     *(pa.array([best[p][c] for p in pairs]) for c in range(3))], names=[key, item, "overlap", "cosine", "paraphrase"])

    return encoded.mapInArrow(search, types)
