"""Vectorised splitting and hashing of words in Arrow text columns.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Texts are read as UTF-8 buffers, so no Python
string is made per row; every step works on blocks of a few megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_NO_ALNUM = _SPACE.copy()
_NO_ALNUM[:128] = [not chr(i).isalnum() for i in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and UTF-8 bytes of a text column; null counts as empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    rows = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return rows - rows[0], body[rows[0]:rows[-1]]


def row_slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most_bytes`` (one row at least)."""
    offsets, _ = text_buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_of(word: str) -> int:
    """The hash :func:`split_words` gives a single word."""
    total = sum((b + 1) * pow(_BASE, i, 1 << 64) for i, b in enumerate(word.encode())) & _MASK
    return int(mix(np.array([total], np.uint64))[0])


def split_words(offsets: np.ndarray, data: np.ndarray, lower: bool = False, plain: bool = False,
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row number, 64-bit hash, first byte and end byte of every word, in text order.

    ``lower`` folds A-Z before hashing; ``plain`` ends words at ASCII punctuation
    too. A word never spans two rows.
    """
    gaps = _NO_ALNUM if plain else _SPACE
    rows, hashes, firsts, ends = [], [], [], []
    at, size = 0, len(data)
    while at < size:
        stop = min(at + BLOCK_BYTES, size)
        while stop < size:  # end the block after a whole word
            found = np.flatnonzero(gaps[data[stop:stop + 65536]])
            if len(found):
                stop += int(found[0])
                break
            stop = min(stop + 65536, size)
        block = data[at:stop]
        inside = np.concatenate(([False], ~gaps[block], [False]))
        breaks = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        opens = inside[1:-1] & ~inside[:-2]
        opens[breaks] = inside[1:-1][breaks]
        closes = inside[1:-1] & ~inside[2:]
        before = breaks[breaks > 0] - 1
        closes[before] = inside[1:-1][before]
        first, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        powers, inverses = _powers(1 << max(18, int(len(block) - 1).bit_length()))
        digits = (_LOWER[block] if lower else block).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(digits * powers[:len(block)], dtype=np.uint64)))
        hashes.append(mix((sums[end] - sums[first]) * inverses[first]))
        firsts.append(first + at)
        ends.append(end + at)
        at = stop
    if not hashes:
        none = np.zeros(0, np.int64)
        return none, np.zeros(0, np.uint64), none, none
    first = np.concatenate(firsts)
    rows = np.searchsorted(offsets, first, side="right") - 1
    return rows, np.concatenate(hashes), first, np.concatenate(ends)


def window_hashes(rows: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of every run of ``size`` words.

    A row with fewer words gives one hash of all its words; one without words gives none.
    """
    count = len(hashes)
    if count == 0:
        return rows, hashes
    starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    lengths = np.diff(np.concatenate((starts, [count])))
    short = lengths < size
    total = np.zeros(count, np.uint64)
    factor = 1
    for step in range(min(size, count)):
        factor = factor * _BASE & _MASK
        total[:count - step] += hashes[step:] * np.uint64(factor)
    last = np.full(count, False)
    full = max(count - size + 1, 0)
    last[:full] = rows[:full] == rows[size - 1:]
    out_rows, out = rows[last], mix(total[last])
    if short.any():
        own = []
        for begin, length in zip(starts[short], lengths[short]):
            factor, value = 1, int(length)
            for x in hashes[begin:begin + length].tolist():
                factor = factor * _BASE & _MASK
                value = (value + x * factor) & _MASK
            own.append(value)
        out_rows = np.concatenate((out_rows, rows[starts[short]]))
        out = np.concatenate((out, mix(np.array(own, np.uint64))))
        order = np.argsort(out_rows, kind="stable")
        out_rows, out = out_rows[order], out[order]
    return out_rows, out
