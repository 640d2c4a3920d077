"""Spelling variants: words that differ from a more frequent one by a single letter.

A word's letters are counted in 32 groups, which makes it a point.  One letter more, less or changed moves a point by two at
most, in the sum over all coordinates.  So the words near a given one lie in a small part of a k-d tree of the words with
its length or one letter more, and whole boxes of the tree are ruled out at once.  The few points left are compared letter
by letter.

No task holds all words of a length.  The counts of 6 larger groups of letters say which task a word lies in, and a word is looked up
where words one edit away can lie.

Defined results: a null text has no words; an empty table gives an empty result; a word that is as near to several
equally frequent ones is a variant of the first of them in code-point order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.words import mix
from fxlake.sources.workspace import materialise

LEAST_LETTERS, LEAST_OCCURRENCES = 5, 3
RATIO = 2
"""How many times as frequent as its variant a word must be."""

_LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = bytes(c + 32 if ord("A") <= c <= ord("Z") else c for c in range(256))

COORDINATES, CELL_COORDINATES = 32, 6
LEAF = 32
TASK_WORDS = 5000
COUNTED_WORDS = 500_000
QUERIES = 2048
"""Words looked up at once in a tree."""


def letter_runs(text: str | None) -> list[str]:
    """The runs of letters in a text; only A to Z are made small."""
    return _LETTERS.findall((text or "").encode().translate(_LOWER).decode())


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) of the frequent words of the column `text` that are long enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for text in batch["text"]:
                found += letter_runs(text.as_py())
                if len(found) > COUNTED_WORDS:
                    yield _counts(found)
                    found = []
        yield _counts(found)

    return texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= LEAST_OCCURRENCES)


def _counts(words: list[str]) -> pa.RecordBatch:
    counts = pc.value_counts(pa.array(words, pa.string()))
    long = pc.greater_equal(pc.utf8_length(counts.field("values")), LEAST_LETTERS)
    return pa.record_batch(counts.flatten(), ["word", "n"]).filter(long)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words one after another, and the length of each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.array([len(w) for w in words], np.int64)


def letter_counts(words: list[str]) -> np.ndarray:
    """The point of each word: how many of its letters fall into each group."""
    codes, lengths = _codes(words)
    place = np.repeat(np.arange(len(words)) * COORDINATES, lengths) + codes % COORDINATES
    return np.bincount(place, minlength=len(words) * COORDINATES).reshape(-1, COORDINATES)


def packed_points(words: list[str]) -> np.ndarray:
    """Each point in 64 bits, two for a coordinate: set if it is at least 1, and at least 2.

    The bits in which two points differ are at most their distance.
    """
    counts = letter_counts(words)
    return np.packbits(np.stack([counts > 0, counts > 1], axis=2).reshape(-1, 2 * COORDINATES), axis=1).view(np.uint64)[:, 0]


def _moves() -> tuple[np.ndarray, np.ndarray]:
    """What one edit can do to the length and the larger counts of a word: nothing, a changed or an added letter."""
    one = np.eye(CELL_COORDINATES, dtype=np.int64)
    changed = [np.zeros(CELL_COORDINATES, np.int64)] + [a - b for i, a in enumerate(one) for j, b in enumerate(one) if i != j]
    return np.r_[np.zeros(len(changed), np.int64), np.ones(CELL_COORDINATES, np.int64)], np.concatenate([changed, one])


def _in_tasks(words: DataFrame, tasks: int) -> DataFrame:
    """(word, n, task, asks): each word once where it lies, and once in each task where near ones can lie."""
    longer, moves = _moves()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = letter_counts(batch["word"].to_pylist())
            cells = np.stack([points[:, i::CELL_COORDINATES].sum(axis=1) for i in range(CELL_COORDINATES)], axis=1)
            length = points.sum(axis=1)
            around = cells[:, None] + moves
            key = mix((length[:, None] + longer).astype(np.uint64))
            for i in range(CELL_COORDINATES):
                key = mix(key + around[:, :, i].astype(np.uint64))
            task = (key % np.uint64(tasks)).astype(np.int64)
            own = task[:, 0]
            task = np.where((around >= 0).all(axis=2), task, own[:, None])
            task.sort(axis=1)
            new = np.ones(task.shape, bool)
            new[:, 1:] = task[:, 1:] != task[:, :-1]
            row = np.r_[np.arange(len(own)), np.nonzero(new)[0]]
            asks = np.arange(len(row)) >= len(own)
            yield pa.record_batch(
                [*(batch[c].take(pa.array(row)) for c in ("word", "n")), np.r_[own, task[new]], pa.array(asks)], ["word", "n", "task", "asks"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, task long, asks boolean")


class LetterTree:
    """A k-d tree of packed points: each level splits a box where a coordinate reaches the bound that comes nearest to halving it."""

    def __init__(self, points: np.ndarray):
        self.order, path = np.arange(len(points)), np.zeros(len(points), np.int64)
        self.levels = []
        for level in range(max(1, len(points) // LEAF).bit_length()):
            if level:
                bits = np.unpackbits(points[self.order].view(np.uint8).reshape(-1, 8), axis=1)
                sizes = np.diff(np.r_[starts, len(points)])
                split = np.abs(2 * np.add.reduceat(bits, starts, axis=0, dtype=np.int64) - sizes[:, None]).argmin(axis=1)
                path = 2 * path + bits[np.arange(len(bits)), np.repeat(split, sizes)]
                sort = np.argsort(path, kind="stable")
                self.order, path = self.order[sort], path[sort]
            starts = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
            there = points[self.order]
            self.levels.append((path[starts], np.bitwise_and.reduceat(there, starts), np.bitwise_or.reduceat(there, starts)))
        self.edges, self.points = np.r_[starts, len(points)], points[self.order]

    def near(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, point) of all pairs at most so far apart."""
        query, box, above = np.arange(len(queries)), np.zeros(len(queries), np.int64), None
        for paths, low, high in self.levels:
            if above is not None:
                first = np.searchsorted(paths, 2 * above)
                query, box = _expand(query, first[box], np.searchsorted(paths, 2 * above + 2)[box])
            asked, above = queries[query], paths
            # the coordinates in which the query lies below or above the whole box
            inside = np.bitwise_count(low[box] & ~asked) + np.bitwise_count(asked & ~high[box]) <= most
            query, box = query[inside], box[inside]
        query, point = _expand(query, self.edges[box], self.edges[box + 1])
        inside = np.bitwise_count(queries[query] ^ self.points[point]) <= most
        return query[inside], self.order[point[inside]]


def _expand(query: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each query with every number from `first` up to `last`."""
    many = last - first
    return np.repeat(query, many), np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of letters differs from its partner by one edit; rows of b are as long or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    # the letters before the added one are equal, and those after it, counted from the end
    front, back = (np.c_[same, np.zeros(len(a), bool)] for same in (a == b[:, :-1], (a == b[:, 1:])[:, ::-1]))
    return front.argmin(axis=1) + back.argmin(axis=1) >= a.shape[1]


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, near, near_n): pairs of words one edit apart, in both directions."""
    rows = rows.assign(length=rows["word"].str.len())
    stored = {n: part for n, part in rows[~rows["asks"]].groupby("length")}
    asking = {n: part for n, part in rows[rows["asks"]].groupby("length")}
    out = [pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"near_n": "int64"})]
    for length, there in stored.items():
        words, letters = there["word"].to_numpy(), _codes(list(there["word"]))[0].reshape(-1, length)
        tree = LetterTree(packed_points(list(words)))
        for shorter in (0, 1):
            asks = asking.get(length - shorter)
            for at in range(0, 0 if asks is None else len(asks), QUERIES):
                some = asks.iloc[at : at + QUERIES]
                asked = some["word"].to_numpy()
                a, b = tree.near(packed_points(list(asked)), 2 - shorter)
                own = _codes(list(asked))[0].reshape(-1, length - shorter)
                true = one_letter_apart(own[a], letters[b])
                a, b = a[true], b[true]
                out.append(pd.DataFrame({"word": asked[a], "near": words[b], "near_n": there["n"].to_numpy()[b]}))
                if shorter:
                    out.append(pd.DataFrame({"word": words[b], "near": asked[a], "near_n": some["n"].to_numpy()[a]}))
    return pd.concat(out)


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of each (word, form): the last word that its forms lead to."""
    steps = materialise(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        # each round doubles the way gone
        steps = materialise(steps.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-forms")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def group_spellings(texts: DataFrame) -> DataFrame:
    """Each frequent word of the column `text` with the more frequent spelling next to it, if it has one, and the last such one.

    Columns: word, form, root, n (occurrences), n_near (words one letter apart) and form_n.
    """
    words = materialise(count_words(texts), "word-counts")
    tasks = max(1, words.count() // TASK_WORDS)
    near = _in_tasks(words, tasks).groupBy("task").applyInPandas(_near_words, "word string, near string, near_n long")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best"))
    found = materialise(best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")), "near-words")
    frequent = F.col("near_n") >= RATIO * F.col("n")
    judged = materialise(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("near")).alias("form"), F.when(frequent, F.col("near_n")).alias("form_n")), "spellings")
    return judged.join(follow_forms(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
