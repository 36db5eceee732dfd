"""Words of whole texts as arrays, for tasks that receive texts in Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  Those six are single bytes in UTF-8, so words are found on
the bytes without decoding.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are worked on in slices of about this many bytes (one text at least), which
# bounds the arrays a task holds; it has no effect on results.
SLICE_BYTES = 4_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, 1024), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        _powers[int(base)] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of values[start:end]; equal sequences have equal fingerprints."""
    terms = values.astype(np.uint64) + np.uint64(1)
    terms *= _power_table(_BASE, len(terms))
    sums = np.zeros(len(terms) + 1, dtype=np.uint64)
    np.cumsum(terms, out=sums[1:])
    found = sums[ends] - sums[starts]
    found *= _power_table(_INVERSE, len(terms) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of some texts: byte ranges in ``data``; text i has words first[i]:first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def joined(self) -> Words:
        """The same words with one space between neighbours of a text."""
        sizes = self.ends - self.starts
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        data = np.full(int(ends[-1]) if len(ends) else 0, 32, dtype=np.uint8)
        data[_covered(starts, ends, len(data))] = \
            self.data[_covered(self.starts, self.ends, len(self.data))]
        return Words(data, starts, ends, self.first)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which positions lie in one of the ranges, which are in order and don't overlap."""
    steps = np.zeros(size + 1, dtype=np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8).view(np.bool_)


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of texts data[offsets[i]:offsets[i + 1]]; ``lower`` turns A-Z into a-z."""
    if lower:
        data = data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)
    inside = (data != 32) & ((data - np.uint8(9)) > 4)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # where texts that aren't empty begin
    opens[edges] = inside[edges]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[lasts] = inside[lasts]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def text_slices(texts: pa.Array | pa.ChunkedArray,
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a string column as (first row, end row, UTF-8 bytes, offsets)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.chunk(0) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, where, held = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end
