"""Language identification in two steps: first the family of languages, then the language.

A text is described by how often each hashed run of one to three bytes occurs in it.  One linear
support vector machine for each pair of families picks the family by votes, then one for each
pair of its languages picks the language.  All of them are weight vectors over the same counts, so
a text is scored by looking up and adding the weights of its bytes, whatever its length.

The machines are learned on a bounded sample of labelled texts; the families are learned too, by
joining the languages whose average texts are most alike.

Defined results: a text that is null or has no letter is `und` with score 0; a language whose
label is null is not learned; with no labelled text at all every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.sources.tables import read_table

BUCKETS = 1 << 12
SAMPLE_ROWS = 2000
"""Most labelled texts to learn from."""
ALIKE = 0.6
"""Languages are one family while their average texts have this cosine similarity."""
_BLOCK_BYTES = 1 << 18


def _codes(data: np.ndarray) -> np.ndarray:
    """Bucket of the one-, two- and three-byte run that ends at each byte, side by side."""
    one = data.astype(np.uint32)
    two = one.copy()
    two[1:] += one[:-1] << 8
    three = two.copy()
    three[2:] += one[:-2] << 16
    runs = np.stack([one, two + (1 << 25), three + (1 << 26)], axis=1)
    return ((runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)).astype(np.int32)


def _plain(texts: pa.Array) -> pa.Array:
    """Lower-case letters, with one space for whatever stands between words."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\p{L}]+", " ")


def _frequencies(texts: list[str]) -> np.ndarray:
    """Bucket counts of each text, scaled to length 1."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for i, text in enumerate(_plain(pa.array(texts, pa.string())).to_pylist()):
        data = np.frombuffer(text.encode(), np.uint8)
        if len(data):
            counts = np.bincount(_codes(data).ravel(), minlength=BUCKETS)
            out[i] = counts / np.linalg.norm(counts)
    return out


def _machine(x: np.ndarray, y: np.ndarray, rounds: int = 40, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) for labels -1 and 1.

    The last weight is the constant.  Both sides count alike, however many rows they have.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    side = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    weights = np.zeros(x.shape[1], np.float32)
    ahead, momentum = weights, 1.0
    step = 1 / (2 * float((side * (x * x).sum(1)).sum()) + penalty)
    for _ in range(rounds):  # accelerated gradient descent
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * x.T @ (side * y * short))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        weights, momentum = new, following
    return weights


def _families(means: dict[str, np.ndarray], alike: float) -> list[list[str]]:
    """Joins the two most similar groups of languages while they are similar enough."""
    names = sorted(means)
    overall = np.mean([means[n] for n in names], axis=0)
    unit = {n: (d := means[n] - overall * 0.5) / (np.linalg.norm(d) or 1) for n in names}
    groups = [[n] for n in names]
    while len(groups) > 1:
        near = {(i, j): np.mean([unit[a] @ unit[b] for a in groups[i] for b in groups[j]])
                for i, j in combinations(range(len(groups)), 2)}
        (i, j), best = max(near.items(), key=lambda item: item[1])
        if best < alike and len(groups) <= max(2, len(names) // 2):
            break
        if len(groups) == 2:
            break
        groups[i] += groups.pop(j)
    return groups


@dataclass
class LanguageModel:
    """Machines between families and between the languages of each, as columns of `weights`."""

    families: list[list[str]]
    pairs: list[tuple[int, int, str | None, str | None]]
    weights: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], alike: float = ALIKE) -> LanguageModel:
        x, y = _frequencies(texts), np.array(languages)
        names = sorted(set(languages))
        families = _families({n: x[y == n].mean(axis=0) for n in names}, alike) if names else []
        family = np.array([next(i for i, f in enumerate(families) if n in f) for n in languages])
        pairs, columns = [], []
        for i, j in combinations(range(len(families)), 2):
            rows = (family == i) | (family == j)
            columns.append(_machine(x[rows], np.where(family[rows] == i, 1, -1).astype(np.float32)))
            pairs.append((i, j, None, None))
        for i, group in enumerate(families):
            for a, b in combinations(sorted(group), 2):
                rows = (y == a) | (y == b)
                columns.append(_machine(x[rows], np.where(y[rows] == a, 1, -1).astype(np.float32)))
                pairs.append((i, i, a, b))
        table = np.array(columns, np.float32).reshape(len(columns), BUCKETS + 1)
        return cls(families, pairs, np.ascontiguousarray(table[:, :-1].T), table[:, -1])

    def margins(self, texts: pa.Array) -> np.ndarray:
        """What each machine says of each text, from all of its bytes."""
        out = np.zeros((len(texts), len(self.pairs)), np.float64)
        for i, text in enumerate(texts.to_pylist()):
            data = np.frombuffer(text.encode(), np.uint8)
            counts = np.zeros(BUCKETS, np.int64)
            for at in range(0, len(data), _BLOCK_BYTES):
                before = min(at, 2)
                block = _codes(data[at - before : at + _BLOCK_BYTES])[before:]
                counts += np.bincount(block.ravel(), minlength=BUCKETS)
            out[i] = counts.astype(np.float32) @ self.weights / (np.linalg.norm(counts) or 1) + self.constants
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how sure the weakest decision for it is (0 to 1)."""
        texts = _plain(texts.cast(pa.string()))
        some = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        margins = self.margins(texts)
        names, scores = [], np.zeros(len(texts))
        for row, letters in enumerate(some):
            if not letters or not self.families:
                names.append("und")
                continue
            sure = 1 / (1 + np.exp(-4 * margins[row]))
            family, a = self._winner(range(len(self.families)), sure, lambda p: p[2] is None and p[:2])
            language, b = self._winner(sorted(self.families[family]), sure, lambda p, f=family: p[0] == f and p[2] is not None and p[2:])
            names.append(language)
            scores[row] = min(a, b)
        return names, scores

    def _winner(self, sides, sure, duel):
        """The side that wins most duels, then the surest; with its least sure duel."""
        won = {side: [] for side in sides}
        for p, pair in zip(sure, self.pairs, strict=True):
            if sides_of := duel(pair):
                won[sides_of[0]].append(p)
                won[sides_of[1]].append(1 - p)
        best = max(won, key=lambda side: (sum(p > 0.5 for p in won[side]), sum(won[side])))
        return best, min(won[best], default=1.0)


def learn_languages(labelled: DataFrame, rows: int = SAMPLE_ROWS, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns from `rows` labelled texts at most, shared out evenly over the languages."""
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    share = {name: min(1.0, 0.9 * rows / len(counts) / n) for name, n in counts.items()}
    sample = labelled.select(F.col(text), F.col(lang)).sampleBy(lang, share, seed=7).limit(rows).collect() if counts else []
    return LanguageModel.fit([r[0] for r in sample], [r[1] for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                names, scores = shared.value.predict(part.column(1))
                yield pa.record_batch([part.column(0), pa.array(names, pa.string()), pa.array(scores)], [key, "lang_pred", "score"])

    return docs.select(key, text).mapInArrow(run, f"{key} {dict(docs.dtypes)[key]}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
