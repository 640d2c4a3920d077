"""Quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a few shares and counts over all of it.  Every feature is cut into bins,
and the model is one lookup table for each feature and for some pairs of features.  The tables are
learned by cyclic boosting: shallow trees over the bins of one table after another, each a
small step towards what the sum still gets wrong.  A text's score is the sum of its bins' values.

Labels are learned from a bounded sample of rows.  Defined results: a null text counts as an
empty one and is scored like any other; a null label is not learned; without labels, or with labels
of one kind only, every score is the share of good labels (a half without labels).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.sources.tables import read_table

SAMPLE_ROWS = 20_000
"""Most labelled rows to learn from."""
BINS = 32
THRESHOLD = 0.3
FEATURES = ("words", "word_length", "distinct_words", "top_word", "lines", "distinct_lines", "upper", "digits",
            "symbols", "marks", "bars", "stops", "capitals", "not_ascii")


def describe(text: str) -> list[float]:
    """The features of one whole text."""
    words, lines = text.split(), text.split("\n")
    n, data = max(1, len(words)), np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    seen, size = np.bincount(data, minlength=256), max(1, len(data))
    counts = Counter(words)
    letters = max(1, seen[65:91].sum() + seen[97:123].sum())
    return [
        np.log1p(len(words)), size / n, len(counts) / n, max(counts.values(), default=0) / n,
        len(lines) / n, len(set(lines)) / len(lines), seen[65:91].sum() / letters, seen[48:58].sum() / size,
        seen[[35, 36, 37, 38, 42, 60, 62, 64, 126]].sum() / n, seen[[33, 63]].sum() / n, seen[124] / n,
        seen[[44, 46]].sum() / n, sum(map(str.isupper, counts)) / n, (seen[128:].sum()) / size,
    ]


def _best_cut(grad: np.ndarray, hess: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins into two."""
    g, h = np.cumsum(grad), np.cumsum(hess)
    left, right = g[:-1] ** 2 / (h[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
    gain = left + right - g[-1] ** 2 / (h[-1] + 1)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (0.0, 0)


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int) -> np.ndarray:
    """Value of each bin of one feature, or of each cell of two, in a tree of that depth."""
    step = np.full(grad.shape, grad.sum() / (hess.sum() + 1))
    if depth:
        cuts = [(*_best_cut(*(x.sum(axis=tuple(a for a in range(x.ndim) if a != axis)) for x in (grad, hess))), axis)
                for axis in range(grad.ndim)]
        gain, at, axis = max(cuts)
        if gain > 1e-9:
            low = (slice(None),) * axis + (slice(0, at),)
            high = (slice(None),) * axis + (slice(at, None),)
            step[low], step[high] = _tree(grad[low], hess[low], depth - 1), _tree(grad[high], hess[high], depth - 1)
    return step


@dataclass
class AdditiveModel:
    """Bin edges of the features, and a lookup table for each feature or pair of features."""

    constant: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 120, pairs: int = 8, rate: float = 0.15) -> AdditiveModel:
        share = min(max(y.mean(), 1e-3), 1 - 1e-3) if len(y) else 0.5
        model = cls(float(np.log(share / (1 - share))), [], {})
        if not 0 < y.sum() < len(y):
            return model
        model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        bins = model.bins(x)
        total = np.full(len(y), model.constant)
        singles = [(i,) for i in range(x.shape[1])]
        total = model._boost(singles, bins, y, total, rounds, rate)
        worth = {}
        for pair in combinations(range(x.shape[1]), 2):
            grad, hess = model._sums(pair, bins, y, total)
            step = _tree(grad, hess, 2)
            worth[pair] = float((step * grad).sum())
        model._boost(sorted(worth, key=worth.get, reverse=True)[:pairs], bins, y, total, rounds // 2, rate)
        return model

    def _shape(self, table: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(len(self.edges[i]) + 1 for i in table)

    def _sums(self, table, bins, y, total):
        """Gradient and curvature of the loss, summed over the rows of each cell."""
        p = 1 / (1 + np.exp(-total))
        shape = self._shape(table)
        cell = np.ravel_multi_index([bins[:, i] for i in table], shape)
        return [np.bincount(cell, w, minlength=int(np.prod(shape))).reshape(shape) for w in (y - p, p * (1 - p))]

    def _boost(self, tables, bins, y, total, rounds, rate):
        for table in tables:
            self.tables[table] = np.zeros(self._shape(table))
        for _ in range(rounds):
            for table in tables:
                step = rate * _tree(*self._sums(table, bins, y, total), 2)
                self.tables[table] += step
                total = total + step[tuple(bins[:, i] for i in table)]
        return total

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, "right") for e, column in zip(self.edges, x.T, strict=True)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of a good label for each row."""
        total = np.full(len(x), self.constant)
        if self.tables and len(x):
            bins = self.bins(x)
            for table, values in self.tables.items():
                total += values[tuple(bins[:, i] for i in table)]
        return 1 / (1 + np.exp(-total))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Learns from (doc_id, quality) of `rows` labels at most, taken by a hash of their doc_id."""
    sample = (
        labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [describe(t.as_py() or "") for t in batch["text"]]
            yield pa.record_batch([batch["quality"], pa.array(x, pa.list_(pa.float64()))], ["quality", "x"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("double"))
    found = labelled.mapInArrow(run, "quality double, x array<double>").collect()
    x = np.array([r.x for r in found], float).reshape(len(found), len(FEATURES))
    order = np.lexsort(x.T)
    return AdditiveModel.fit(x[order], np.array([r.quality for r in found], float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([describe(t.as_py() or "") for t in batch["text"]], float).reshape(batch.num_rows, len(FEATURES))
            score = model.score(x)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, predicted int")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    model = learn_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
