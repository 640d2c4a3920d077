"""Vectorised hashing of the words of many texts at once.

A word is a run of characters other than space and U+0009 to U+000D.  All of these are
single bytes in UTF-8, so words are found and hashed on the bytes of an Arrow string
column, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
"""Texts are taken together up to this size; a longer text is taken by itself."""

_BASE = np.uint64(0x9E3779B97F4A7C1B)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, n of them at least."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run values[start:end], from one pass over the values."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values))[: len(values)], out=total[1:])
    runs = (total[ends] - total[starts]) * _power(_INVERSE, len(values) + 1)[starts]
    return mix(runs + (ends - starts).astype(np.uint64))


def run_variants(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position i, the hash of the run values[starts[i]:ends[i]] without values[i]."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values))[: len(values)], out=total[1:])
    back, at = _power(_INVERSE, len(values) + 2), np.arange(len(values))
    left = (total[at] - total[starts]) * back[starts]
    right = (total[ends] - total[at + 1]) * back[starts + 1]
    return mix(left + right + (ends - starts - 1).astype(np.uint64))


@dataclass
class Words:
    """The words of some consecutive rows: byte ranges in data, hash, and words per row."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def row(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(self.rows), np.diff(self.offsets))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of `size` words that lies in one row."""
        n = np.maximum(np.diff(self.offsets) - size + 1, 0)
        shift = self.offsets[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]])
        starts = np.arange(n.sum()) + np.repeat(shift, n)
        return starts, run_hashes(self.hashes, starts, starts + size)


def words_of(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of a string column, some rows at a time; a null text has none.

    `lower` turns A to Z into a to z first.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
        data, at = whole[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        data = _LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _WORD[data]
        opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cut = at[1:-1]
        cut = cut[inside[cut] & inside[cut + 1]]
        opens[cut] = closes[cut] = True
        starts, stops = np.flatnonzero(opens), np.flatnonzero(closes)
        hashes = run_hashes(data.astype(np.uint64) + np.uint64(1), starts, stops)
        yield Words(first, data, starts, stops, hashes, np.searchsorted(starts, at))
        first = last
