import random

from fxlake.llm.shingle_join import keep_first_copies, similar_documents
from tests.llm.rows import ODD_ROWS, documents, sentence, words


def shingles(text):
    w = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x) for x in words(text)]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows if doc_id is not None}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in ids}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [r for r in ODD_ROWS if r[0] is not None]
    for i in range(60):
        base = sentence(rng, rng.choice([3, 6, 12, 40, 150, 600]))
        for k in range(rng.choice([1, 2, 5])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 35)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((i + 100 * k, " ".join(copy) if k % 2 else " ".join(copy).upper()))
    # a chain, each link of which resembles the next one only
    chain = sentence(rng, 200, 10**6)
    rows += [(2000 + i, " ".join(chain[12 * i : 12 * i + 110])) for i in range(6)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, rows)).collect()}
    assert got == expected(rows)


def test_large_group_of_copies_keeps_one(spark):
    rng = random.Random(5)
    base = sentence(rng, 100)
    rows = [(i, " ".join(base[:i % 90] + ["x"] + base[i % 90 + 1 :])) for i in range(400)] + [(1000, None), (None, "no id")]
    docs = documents(spark, rows)
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "1000", "None"]
    assert similar_documents(docs.limit(0)).count() == 0
