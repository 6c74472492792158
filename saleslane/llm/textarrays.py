"""Whole columns of text as NumPy arrays: words, lines and their hashes without a Python loop per word.

An Arrow string column is one run of UTF-8 bytes plus offsets.  The functions
here find words and lines in that run for many documents at once, and hash
any span of it in constant time from one running sum.  ``text_blocks`` cuts a
column into blocks of about a megabyte (a longer document is a block of its
own), so memory stays bounded by the longest document.

White space means the six ASCII characters ``[\\x20\\x09-\\x0D]`` throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_DRAW = np.random.default_rng(20240701)
_BASES = [np.uint64(int(b) | 1) for b in _DRAW.integers(1 << 62, 1 << 63, 2, dtype=np.uint64)]
_BYTE_CODES = _DRAW.integers(0, 1 << 63, (2, 256), dtype=np.uint64)
_WORD_FACTORS = _DRAW.integers(0, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64):
        inverse = pow(int(base), -1, 1 << 64)
        self.bases = (base, np.uint64(inverse))
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            steps = [np.full(n, b, dtype=np.uint64) for b in self.bases]
            for s in steps:
                s[0] = 1
            up, down = (np.multiply.accumulate(s) for s in steps)
            if n > 4 * BLOCK_BYTES:  # a rare very long document: don't keep its tables
                return up, down
            self.up, self.down = up, down
        return self.up[:n], self.down[:n]


_POWERS = [_Powers(b) for b in _BASES]


class TextBlock:
    """Some consecutive documents: their bytes and the offsets where each begins and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.n_docs = data, offsets, len(offsets) - 1
        self._sums: dict[tuple[int, bool], np.ndarray] = {}

    @cached_property
    def space(self) -> np.ndarray:
        return SPACE[self.data]

    @cached_property
    def char_starts(self) -> np.ndarray:
        """True at the first byte of every code point."""
        return (self.data & 0xC0) != 0x80

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Number of true bytes in each document."""
        return self.per_span(flags, self.offsets[:-1], self.offsets[1:])

    @staticmethod
    def per_span(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total[ends] - total[starts]

    def doc_of(self, starts: np.ndarray) -> np.ndarray:
        """The document holding each position that carries at least one byte."""
        return np.searchsorted(self.offsets, starts, side="right") - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every run of characters that are not white space."""
        inside = ~self.space
        before = np.ones(len(inside) + 1, dtype=bool)
        before[1:] = self.space
        before[self.offsets] = True
        starts = np.flatnonzero(inside & before[:-1])
        after = np.ones(len(inside) + 1, dtype=bool)
        after[:-1] = self.space
        after[self.offsets] = True
        ends = np.flatnonzero(inside & after[1:]) + 1
        return starts, ends, self.doc_of(starts)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every line; an empty document has one empty line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        doc = np.concatenate([np.arange(self.n_docs), self.doc_of(breaks)])
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        order = np.lexsort((starts, doc))
        starts, doc = starts[order], doc[order]
        last = np.append(doc[1:] != doc[:-1], True) if len(doc) else np.zeros(0, dtype=bool)
        ends = np.append(starts[1:] - 1, 0)[: len(starts)]
        ends[last] = self.offsets[1:]
        return starts, ends, doc

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0, lower: bool = False) -> np.ndarray:
        """64-bit hash of every span; equal bytes give equal hashes in any block.

        ``seed`` is 0 or 1, for two independent hashes; ``lower`` reads A-Z as a-z.
        """
        up, down = _POWERS[seed].upto(len(self.data) + 1)
        if (seed, lower) not in self._sums:
            codes = _BYTE_CODES[seed][LOWER] if lower else _BYTE_CODES[seed]
            total = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(codes[self.data] * up[:-1], out=total[1:])
            self._sums[seed, lower] = total
        total = self._sums[seed, lower]
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, document and first word of every run of ``size`` words within one document."""
        starts, ends, doc = self.words
        n = len(starts) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        word = self.hashes(starts, ends, lower=lower)
        total = np.zeros(n, dtype=np.uint64)
        for i in range(size):
            total += word[i : i + n] * _WORD_FACTORS[i]
        first = np.flatnonzero(doc[:n] == doc[size - 1 :])
        return mix(total[first]), doc[first], first


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, TextBlock]]:
    """Blocks of a string column in order, each with the number of its first row; null is empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
