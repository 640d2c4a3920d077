import numpy as np

from fxlake.llm import vector_groups
from fxlake.llm.vector_groups import group_vectors

SCHEMA = "vec_id long, embedding array<double>, node long, bucket string"


def expected(rows):
    """Links and least member of each group, by all pairs."""
    ids = [i for i, _ in rows]
    x = np.array([v for _, v in rows])
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    least = np.array(ids)
    for _ in ids:
        least = np.where(near, least, max(ids)).min(axis=1)
    return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), least, strict=True)}


def made_up_vectors(seed):
    """Vectors alone, in groups of near copies, along a chain, and some of them twice."""
    chance = np.random.default_rng(seed)
    rows = [chance.normal(size=32) for _ in range(150)]
    for size in (2, 3, 60):
        centre = chance.normal(size=32)
        rows += [centre + chance.normal(size=32) * chance.choice([0.01, 0.1]) for _ in range(size)]
    a, b = (v / np.linalg.norm(v) for v in chance.normal(size=(2, 32)))
    rows += [a * np.cos(t) + b * np.sin(t) for t in np.arange(12) * 0.25]
    rows += [rows[i] for i in (0, 0, 155, 200)] + [5.0 * rows[1]]
    order = chance.permutation(len(rows))
    return [(int(i), rows[j].tolist()) for i, j in enumerate(order)]


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    rows = made_up_vectors(5)
    for part_rows in (2000, 20):  # with small parts, buckets are searched part against part
        monkeypatch.setattr(vector_groups, "PART_ROWS", part_rows)
        table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
        assert {r.vec_id: (r.n_links, r.component_id) for r in group_vectors(table).collect()} == expected(rows)


def test_odd_vectors(spark):
    # made up: vectors that can't be compared, and ids that occur twice
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]),
            (8, [1.0, 0.0, 0.0]), (9, [0.0, 1e300]), (9, [0.0, 1e300]), (10, [0.0, 1e-300])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in group_vectors(table).collect())
    assert got == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 0, 7), (8, 0, 8), (9, 1, 9), (9, 1, 9), (10, 1, 9)]
    assert group_vectors(table.limit(0)).count() == 0
