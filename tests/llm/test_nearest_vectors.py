import os

import numpy as np
from pyspark.sql import functions as F

from fxlake.llm.nearest_vectors import choose_windows, curve_places, curve_ranges, nearest_vectors, usable_vectors, vector_neighbours


def test_recall_against_all_vectors(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [r for r in rows if r.embedding and all(v is not None and np.isfinite(v) for v in r.embedding) and any(r.embedding)]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    unit, found, total = x / np.linalg.norm(x, axis=1, keepdims=True), {}, 0
    for r in vector_neighbours(spark, folder).collect():
        found.setdefault(r.query_id, []).append(r.score)
    hits = 0
    for q in np.flatnonzero(ids % 50 == 0):
        scores = unit @ unit[q]
        best = np.sort(scores[ids != ids[q]])[::-1][:5]
        hits += sum(s >= best[-1] - 1e-9 for s in found[ids[q]])
        total += len(best)
    assert hits / total >= 0.9


def test_clustered_vectors_need_few_comparisons(spark):
    # made up: 400 clusters of 20 vectors each
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(400, 32)), 20, axis=0) + rng.normal(size=(8000, 32)) * 0.1
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 50 == 0
    ranged = curve_ranges(curve_places(usable_vectors(table)), 40)
    curves, width = choose_windows(ranged, asks, 5, 40)
    assert curves * (2 * width + 1) / 40 < 0.2
    unit, found = x / np.linalg.norm(x, axis=1, keepdims=True), {}
    for r in nearest_vectors(table, asks).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = sum(len(found[q] & set(np.argsort(-(unit @ unit[q]))[1:6].tolist())) for q in range(0, 8000, 50))
    assert hits / (5 * 160) >= 0.9


def test_odd_vectors_and_ties(spark):
    # made up: equal vectors, and others that can't be compared
    rows = [(0, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (4, [0.0, 1.0]), (5, None), (6, [0.0, 0.0]),
            (7, [float("nan"), 1.0]), (8, [None, 1.0]), (9, [float("inf"), 1.0]), (10, []), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, curve int, place string")
    got = sorted(map(tuple, nearest_vectors(table, F.col("vec_id") == 0).collect()))
    assert got == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 0.0)]
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0
