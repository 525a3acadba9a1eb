"""Whole Arrow text columns as numpy byte, word and shingle arrays.

Helpers for operators that look at every byte or word: a batch's texts lie
one after the other in one Arrow buffer, so words of all its rows are found
and hashed with a few array operations instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def _class_of(pred) -> np.ndarray:
    return np.array([bool(pred(b)) for b in range(256)])


# Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = _class_of(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
# Everything but blanks: space, tab, line feed, vertical tab, form feed, return.
NOT_BLANK = _class_of(lambda b: b != 32 and not 9 <= b <= 13)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the rows' offsets; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes, or of one longer row."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse to the powers 0..n-1."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on that has so many."""
    n = max(0, len(words) - size + 1)
    h = np.full(n, np.uint64(size))
    for i in range(size):
        h = mix(h * _BASE + words[i : i + n])
    return h


class Words:
    """The words of consecutive rows: hash, place, byte length and row of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
        data = LOWER[data]
        inside = word_bytes[data]
        n = len(offsets) - 1
        before = np.empty(len(data) + 1, bool)
        before[0], before[1:] = False, inside
        before[offsets] = False  # a word never runs on from the row before
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.empty(len(data) + 1, bool)
        after[:-1], after[-1] = inside, False
        after[offsets] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        up, down = powers(len(data) + 1)
        total = np.empty(len(data) + 1, np.uint64)
        total[0] = 0
        np.cumsum(_BYTE_VALUES[data] * up[:-1], out=total[1:])
        self.hash = mix((total[ends] - total[starts]) * down[starts])
        self.start = starts
        self.length = ends - starts
        # first[i]: the first word of row i; one more entry closes the last row
        self.first = np.searchsorted(starts, offsets)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(n), self.count)

    def shingles(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, also where they run
        into the next row (see :meth:`whole`)."""
        return shingle_hashes(self.hash, size)

    def whole(self, size: int) -> np.ndarray:
        """Whether the shingle from each word on ends within its row."""
        n = max(0, len(self.hash) - size + 1)
        return self.row[:n] == self.row[len(self.row) - n :]


def row_slices(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Words of a whole column, a bounded slice of rows at a time."""
    data, offsets = text_bytes(column)
    for lo, hi in slices(offsets):
        yield lo, hi, Words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], word_bytes)
