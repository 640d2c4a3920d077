"""Stretches of a text that repeat themselves, such as "the same the same the same".

A run is a stretch of consecutive words with a smallest period q: words q apart are equal.  It has at least
two periods and 12 words, and no neighbouring word continues it.

Most words lie in no run, and splitting by frequency finds them quickly.  In a run every word occurs twice, and so do
some six words around it.  A word for which this doesn't hold in its segment of the text splits the segment.
That makes further words rare in what is left, so splitting goes on until nothing changes.

The surviving segments are scanned lag by lag: words that equal the word one lag on, without a gap, make a run.
All short lags are tried.  A longer lag is tried where a window of words recurs at that distance, so a
long text costs little more than its length.

Defined results: a null text and one without words have no runs and an empty text; rows with the same doc_id are judged
one by one; an empty table gives an empty result.  Memory grows with the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.words import Words, mix, run_hashes, words_of

LEAST_WORDS = 12
"""Words of the shortest run."""

AROUND = LEAST_WORDS // 2
"""Every word of a run lies in so many words that the run holds twice."""

WINDOW = 8
"""Lags below twice this size are all tried."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _twice(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def split_by_frequency(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that survive, and the segment of each."""
    at, segment = np.arange(len(hashes)), rows
    runs = run_hashes(hashes, at[: len(at) - AROUND + 1], at[: len(at) - AROUND + 1] + AROUND) if len(at) >= AROUND else hashes[:0]
    while True:
        n = len(at)
        stays = _twice(hashes[at] ^ mix(segment.astype(np.uint64)))
        # six words in a row lie in one segment if the first and the last do
        whole = np.flatnonzero(segment[: max(n - AROUND + 1, 0)] == segment[AROUND - 1 :])
        held = whole[_twice(runs[at[whole]] ^ mix(segment[whole].astype(np.uint64)))]
        around = np.zeros(n + 1, np.int64)
        around[held] += 1
        around[held + AROUND] -= 1
        stays &= np.cumsum(around[:-1]) > 0
        left, old = at[stays], segment[stays]
        new = np.ones(len(left), bool)
        new[1:] = (left[1:] != left[:-1] + 1) | (old[1:] != old[:-1])
        segment = np.cumsum(new) - 1
        enough = np.bincount(segment)[segment] >= LEAST_WORDS if len(left) else new
        at, segment = left[enough], segment[enough]
        if len(at) == n:
            return at, segment


class _Scan:
    """Equal stretches of a sequence, compared by hash."""

    def __init__(self, values: np.ndarray):
        self.powers = np.full(len(values) + 1, _BASE)
        self.powers[0] = 1
        self.powers = np.cumprod(self.powers)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.powers[:-1])])

    def windows(self, size: int) -> np.ndarray:
        """Hash of each run of `size` values."""
        sums = self.total[size:] - self.total[:-size]
        return sums * self.powers[::-1][: len(sums)]

    def same(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the n values from a on equal those from b on, where a < b."""
        return (self.total[a + n] - self.total[a]) * self.powers[b - a] == self.total[b + n] - self.total[b]

    def reach(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, way: int) -> np.ndarray:
        """How many values from a and b on are equal, going right (way 1) or left (way -1)."""
        low, high = np.zeros_like(a), limit
        while (low < high).any():
            half = (low + high + 1) // 2
            back = half if way < 0 else 0
            same = self.same(a - back, b - back, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _short_lags(values: np.ndarray) -> Iterator[np.ndarray]:
    """(start, end, lag) of the runs with a period below twice the window."""
    for lag in range(1, min(2 * WINDOW, len(values) // 2 + 1)):
        same = np.zeros(len(values) - lag + 2, np.int8)
        same[1:-1] = values[lag:] == values[:-lag]
        edge = np.diff(same)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + lag
        long = end - start >= max(LEAST_WORDS, 2 * lag)
        yield np.stack([start[long], end[long], np.full(long.sum(), lag)])


def _long_lags(values: np.ndarray, size: int) -> np.ndarray:
    """(start, end, lag) of the runs with a period from 2 to 4 times `size`.

    Such a run repeats, one period on, the window at some multiple of `size`.
    """
    scan, n = _Scan(values), len(values)
    windows = scan.windows(size)
    order = np.argsort(windows, kind="stable")
    kind = np.concatenate([[0], np.cumsum(windows[order[1:]] != windows[order[:-1]])])
    places = kind * (n + 1) + order
    own = np.empty(len(order), np.int64)
    own[order] = np.arange(len(order))
    a = np.arange(0, len(windows), size)
    base = places[own[a]]
    first, last = (np.searchsorted(places, np.minimum(base + k * size, (kind[own[a]] + 1) * (n + 1))) for k in (2, 4))
    many = last - first
    which = np.repeat(np.arange(len(a)), many)
    found = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + first[which]
    a, b, steps = a[which], order[found], found - own[a[which]]
    # a window that overlaps its next occurrence, and so on up to b, lies in a run with that shorter period
    step = order[np.minimum(own[a] + 1, len(order) - 1)] - a
    new = (step > size) | (b - a != steps * step)
    a, b = a[new], b[new]
    left = scan.reach(a, b, a, -1)
    right = scan.reach(a, b, n - b, 1)
    start, end, lag = a - left, b + right, b - a
    long = end - start >= 2 * lag
    return np.stack([start[long], end[long], lag[long]])


def find_runs(words: Words) -> np.ndarray:
    """(start, end, period) of every run, by place among all the words, in order of start and period."""
    at, segment = split_by_frequency(words.hashes, words.row)
    # equal words of different segments get different values, so that no run crosses from one to the next
    values = mix(words.hashes[at] ^ mix(segment.astype(np.uint64)))
    found = [np.zeros((3, 0), np.int64)]
    for runs in _short_lags(values):
        found.append(np.stack([at[runs[0]], at[runs[1] - 1] + 1, runs[2]]))
    size = WINDOW
    while len(at):
        long = np.bincount(segment)[segment] >= 4 * size
        at, segment, values = at[long], segment[long], values[long]
        if len(at):
            runs = _long_lags(values, size)
            found.append(np.stack([at[runs[0]], at[runs[1] - 1] + 1, runs[2]]))
        size *= 2
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    runs = np.stack([start, end, period])[:, order]
    # a run is found at multiples of its period too
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    runs = runs[:, new]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapsed(words: Words, runs: np.ndarray) -> list[str]:
    """Each text with one space between its words, and of each run only the first period."""
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, runs[0] + runs[2], 1)
    np.add.at(cover, runs[1], -1)
    kept = np.cumsum(cover[:-1]) == 0
    texts = []
    for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        text = words.data[words.starts[a] : words.ends[b - 1]].tobytes().split() if b > a else []
        if not kept[a:b].all():
            text = [text[i] for i in np.flatnonzero(kept[a:b])]
        texts.append(b" ".join(text).decode())
    return texts


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text) of every document: its runs, and its words without all but the first period of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                runs = find_runs(words)
                row = np.searchsorted(words.offsets, runs[0], "right") - 1
                values = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (runs[0] - words.offsets[row], runs[1] - runs[0], runs[2])], fields=list(RUNS.value_type))
                ends = pa.array(np.searchsorted(row, np.arange(words.rows + 1)).astype(np.int32))
                yield pa.record_batch(
                    [batch["doc_id"].slice(words.first, words.rows), pa.ListArray.from_arrays(ends, values),
                     pa.array(_collapsed(words, runs), pa.string())], ["doc_id", "runs", "text"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")


def describe_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.less")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.less")).cast("long").alias("exponent_milli"),
        digest(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")).alias("runs_sha256"),
        digest(F.col("text")).alias("collapsed_sha256"))
