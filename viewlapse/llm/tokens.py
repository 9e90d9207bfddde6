"""Token ids of whole texts, encoding every distinct word once per worker.

Byte-pair encoders with a GPT-2 style pattern never join text across white
space, so a text's ids are those of its words, each taken with the white space
before it. A worker keeps the ids of the words it has met and looks later
ones up by hash. Texts where that rule could fail (white space beyond ASCII, or
the name of a special token) and tokenizers that fail a probe are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from viewlapse.llm.words import mix, split_words

MAX_CACHED = 1 << 19
SLICE_BYTES = 1 << 20  # text encoded at a time
_TOGETHER = 64
_AT_ONCE = 1 << 13
_PROBE = ["It's  an\n\n example, with 12 odd\tgaps \n and\r\n ends. ", "Ünï  cödé's 3rd\n", " x", "\n\n y\n ", "a b"]


class TextEncoder:
    """Ids of texts under one ``tokenizers`` definition, without special tokens around them.

    The name of a special token inside a text gets that token's id, as the library has it.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads only hold memory
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values() if token.content]
        self.spaced = self._whole([" a"]) != self._whole(["a"])
        self.folds_case = self._whole(["AZ"]) == self._whole(["az"])
        self.between = "\n" if self.spaced else " \0 "
        self.mark = self._whole([self.between])[0]
        self._clear()
        self.by_word = True
        blob = [text.encode() for text in _PROBE]
        offsets = np.cumsum([0, *map(len, blob)])
        ids, cuts = self.encode(offsets, np.frombuffer(b"".join(blob), np.uint8))
        self.by_word = [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])] == self._whole(_PROBE)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in a line, and for each word in turn where its ids begin and how many they are.

        Many words are encoded as one text with a mark between them.
        """
        own = self.between.strip(" ")
        plain = [i for i, word in enumerate(words) if own not in word] if len(self.mark) == 1 else []
        groups = [plain[i:i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)]
        lengths = np.full(len(words), -1, np.int64)
        order, parts = [], []
        for group, ids in zip(groups, self._whole([self.between.join(words[i] for i in group) for group in groups])):
            found = np.array(ids, np.uint32)
            marks = found == self.mark[0]
            cuts = np.flatnonzero(marks)
            if len(cuts) + 1 == len(group):  # else a word swallowed a mark
                lengths[group] = np.diff(cuts, prepend=-1, append=len(found)) - 1
                order += group
                parts.append(found[~marks])
        left = np.flatnonzero(lengths < 0).tolist()
        for i, ids in zip(left, self._whole([words[i] for i in left])):
            lengths[i] = len(ids)
            order.append(i)
            parts.append(np.array(ids, np.uint32))
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return np.concatenate([np.zeros(0, np.uint32), *parts]), starts, lengths

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _pieces(self, offsets: np.ndarray, data: np.ndarray):
        """Row, hash, first and end byte of every piece: a word, with the space before it where that counts."""
        rows, keys, first, end = split_words(offsets, data, lower=self.folds_case)
        if not self.spaced:
            return rows, keys, first, end
        same = np.concatenate(([False], rows[1:] == rows[:-1]))
        begin = np.where(same, np.concatenate(([0], end[:-1])), offsets[rows])
        gap = first - begin
        padded = np.append(data, 0).astype(np.uint64)
        space = np.where(gap == 1, padded[begin], np.uint64(0))
        for i in np.flatnonzero(gap > 1):
            space[i] = hash_bytes(data[begin[i]:first[i]])
        keys = mix(keys + mix(space))
        last = offsets[:-1].copy()
        np.maximum.at(last, rows, end)
        tail = np.flatnonzero(last < offsets[1:])
        if len(tail):
            ends = [hash_bytes(data[last[r]:offsets[r + 1]]) for r in tail]
            rows = np.concatenate((rows, tail))
            order = np.argsort(rows, kind="stable")
            rows = rows[order]
            keys = np.concatenate((keys, np.array(ends, np.uint64)))[order]
            begin = np.concatenate((begin, last[tail]))[order]
            end = np.concatenate((end, offsets[tail + 1]))[order]
        return rows, keys, begin, end

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, starts, lengths = self._words(words)
        starts += len(self.ids)
        self.ids = np.concatenate((self.ids, ids))
        at = np.searchsorted(self.keys, keys)
        self.keys, self.starts, self.lengths = (np.insert(old, at, new) for old, new in (
            (self.keys, keys), (self.starts, starts), (self.lengths, lengths)))

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in a line, and where each row's ids begin and end."""
        odd = np.arange(len(offsets) - 1)
        if self.by_word:
            odd = np.union1d(wide_space_rows(offsets, data), rows_with(self.added, offsets, data))
        rows, keys, begin, end = self._pieces(offsets, data)
        distinct, sample, inverse = np.unique(keys, return_index=True, return_inverse=True)
        missing = ~np.isin(distinct, self.keys, assume_unique=True)
        if missing.any():
            if len(self.keys) + int(missing.sum()) > MAX_CACHED:
                self._clear()
                missing[:] = True
            raw = data.tobytes()
            new, places = distinct[missing], sample[missing]
            for part in range(0, len(new), _AT_ONCE):
                self._learn(new[part:part + _AT_ONCE], [raw[begin[i]:end[i]].decode("utf-8", "replace") for i in places[part:part + _AT_ONCE]])
        at = np.searchsorted(self.keys, distinct)
        lengths = self.lengths[at][inverse]
        ends = np.cumsum(lengths)
        take = np.repeat(self.starts[at][inverse] - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)
        ids = self.ids[take]
        per_row = np.bincount(rows, lengths, len(offsets) - 1).astype(np.int64)
        cuts = np.concatenate(([0], np.cumsum(per_row)))
        if not len(odd):
            return ids, cuts
        parts = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for row in odd:
            text = data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "replace")
            parts[row] = np.array(self._whole([text])[0], np.uint32)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)


def hash_bytes(data: np.ndarray) -> int:
    """A hash of a run of white space, never equal to a single byte."""
    total = len(data)
    for byte in data.tolist():
        total = (total * 0x100000001B3 + byte + 1) % (1 << 64)
    return total | 1 << 63


def rows_with(names: list[bytes], offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Rows that hold one of ``names``."""
    raw, found = data.tobytes(), []
    for name in names:
        at = raw.find(name)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, side="right")) - 1
            if at + len(name) <= offsets[row + 1]:
                found.append(row)
                at = raw.find(name, int(offsets[row + 1]))
            else:  # runs over the end of a text
                at = raw.find(name, at + 1)
    return np.array(found, np.int64)


def wide_space_rows(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Rows holding white space other than space, tab, newline, vertical tab, form feed and carriage return."""
    found = [np.flatnonzero((data >= 0x1C) & (data <= 0x1F))]
    lead = np.flatnonzero((data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0)))
    found.append(lead)
    high = np.flatnonzero((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
    code = data[high].astype(np.int64) << 16 | data[high + 1].astype(np.int64) << 8 | data[high + 2]
    spaces = [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
    found.append(high[np.isin(code, spaces)])
    return np.unique(np.searchsorted(offsets, np.concatenate(found), side="right") - 1)


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer definition, kept from task to task."""
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    """The text of a ``tokenizers`` JSON file; it travels to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()
