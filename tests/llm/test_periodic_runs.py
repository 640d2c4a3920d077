import hashlib
import random

import numpy as np
import pyarrow as pa

from fxlake.llm.periodic_runs import collapse_runs, describe_runs, find_runs
from fxlake.llm.words import words_of
from tests.llm.rows import ODD_ROWS, documents, sentence, words


def expected(w):
    """Runs (start, length, period) by trying every lag at every word."""
    found = {}
    for lag in range(1, len(w) // 2 + 1):
        start = 0
        while start + lag < len(w):
            end = start
            while end + lag < len(w) and w[end] == w[end + lag]:
                end += 1
            length = end - start + lag
            if length >= max(12, 2 * lag):
                found.setdefault((start, length), lag)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_texts(rng, n):
    """Texts of few words, with repeated stretches inside each other."""
    for _ in range(n):
        text = []
        for _ in range(rng.randrange(1, 5)):
            part = sentence(rng, rng.randrange(1, 30), rng.choice([1, 2, 3, 50]))
            if rng.random() < 0.5:
                part = (part * rng.randrange(2, 6))[: -rng.randrange(1, 4)]
            if rng.random() < 0.3:
                part = part * 2 + part[: rng.randrange(len(part) + 1)]
            text += part
        yield text


def test_runs_equal_those_of_all_lags():
    texts = list(made_up_texts(random.Random(8), 600))
    rng = random.Random(9)
    texts += [["a"] * 500, (["a"] * 40 + ["b"]) * 9, sentence(rng, 97) * 7 + ["end"], sentence(rng, 400, 2), ["a"] * 11, ["a"] * 12]
    at = 0
    for found in words_of(pa.array([" ".join(t) for t in texts])):
        runs = find_runs(found)
        row = np.searchsorted(found.offsets, runs[0], "right") - 1
        for r in range(found.rows):
            own = runs[:, row == r]
            got = [(int(a - found.offsets[r]), int(b - a), int(q)) for a, b, q in own.T]
            assert got == expected(texts[at]), texts[at]
            at += 1
    assert at == len(texts)


def test_collapsed_texts_and_digests(spark):
    rng = random.Random(3)
    rows = [*ODD_ROWS, (1, "x " + "to be or\nnot  " * 4 + "to be end"), (1, "same id"), (2, "na " * 12)]
    rows += [(10 + i, " ".join(t)) for i, t in enumerate(made_up_texts(rng, 60))]
    docs = documents(spark, rows)
    texts = {(r.doc_id, r.text) for r in collapse_runs(docs).collect() if r.doc_id in (1, 2)}
    assert texts == {(1, "x to be or not end"), (1, "same id"), (2, "na")}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc, text in rows:
        w = words(text)
        runs = expected(w)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        want.append((doc, len(runs), *((*best, 1000 * best[1] // best[2]) if best else (None,) * 4),
                     sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    assert sorted(map(repr, (tuple(r) for r in describe_runs(docs).collect()))) == sorted(map(repr, want))
    assert describe_runs(docs.limit(0)).count() == 0
