import hashlib
import random

import pytest

from fxlake.llm.substring_dedup import remove_repeats, repeated_spans
from fxlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.rows import ODD_ROWS, documents, sentence, words


def expected(rows, size):
    first = {}
    for doc_id, text in rows:
        w = words(text)
        for i in range(len(w) - size + 1 if doc_id is not None else 0):
            key = tuple(w[i : i + size])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        w = words(text)
        gone = {i + k for i in range(len(w) - size + 1) if doc_id is not None and first[tuple(w[i : i + size])] < doc_id for k in range(size)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_removed_words_equal_a_search_of_all_windows(spark):
    rng = random.Random(3)
    passages = [sentence(rng, n) for n in (50, 51, 60, 90, 200, 49)]
    rows = list(ODD_ROWS)
    for i in range(150):
        parts = [sentence(rng, rng.randrange(30)) for _ in range(3)]
        for p in rng.sample(passages, 2):
            cut = rng.randrange(12)
            parts.append(p[cut:] if rng.random() < 0.5 else p)
            parts.append(sentence(rng, rng.randrange(5)))
        rows.append((i, "  ".join(w for part in parts for w in part)))
    rows += [(300 + i, "go " * (48 + 3 * i)) for i in range(6)] + [(7, rows[20][1])]
    got = remove_repeats(documents(spark, rows)).select("doc_id", "repeats.*").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, 50)


def test_text_left_keeps_its_white_space_and_columns(spark):
    shared = " ".join(f"s{i}" for i in range(50))
    docs = documents(spark, [(1, f"a\nb {shared} c"), (2, f"x\ty {shared}\n\nz")])
    out = remove_repeats(docs)
    assert out.columns == [*docs.columns, "repeats"]
    assert {r.doc_id: r.text for r in out.collect()} == {1: f"a\nb {shared} c", 2: "x\ty\n\nz"}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_a_column_named_like_the_report_survives_under_another_name(spark):
    docs = documents(spark, [(1, "a b"), (2, None)]).withColumnRenamed("key", "repeats")
    rows = remove_repeats(docs, report="counts").collect()
    assert [r.repeats for r in rows] == ["k", "k"] and sorted(r.counts.n_words for r in rows) == [0, 2]


def test_automaton_finds_the_longest_shared_stretches():
    rng = random.Random(5)
    for _ in range(300):
        texts = ["".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(3)]
        text, automaton = "".join(rng.choices("abc", k=15)), SuffixAutomaton()
        for t in texts:
            automaton.add(t)
        held = {(i, n) for i in range(15) for n in range(2, 16 - i) if any(text[i : i + n] in t for t in texts)}
        assert sorted(automaton.spans(text, 2)) == sorted(
            (i, n) for i, n in held if (i - 1, n + 1) not in held and (i, n + 1) not in held)


@pytest.mark.parametrize("automaton_words", [0, 300, 100_000])
def test_spans_do_not_depend_on_the_size_of_automata(spark, automaton_words):
    rng = random.Random(6)
    passage = sentence(rng, 40)
    rows = [(i, " ".join([*sentence(rng, 9), *passage[rng.randrange(9) :], *sentence(rng, 5)])) for i in range(60)]
    # the same document may repeat itself, under one doc_id or in one text
    rows += [(60, " ".join(passage * 3)), (60, " ".join(passage * 2)), (61, " ".join(passage * 4))]
    size, first = 20, {}
    for doc_id, text in rows:
        for i in range(len(text.split()) - size + 1):
            key = tuple(text.split()[i : i + size])
            first[key] = min(first.get(key, doc_id), doc_id)
    want = {(doc_id, i + k) for doc_id, text in rows for i in range(len(text.split()) - size + 1)
            if first[tuple(text.split()[i : i + size])] < doc_id for k in range(size)}
    found = repeated_spans(documents(spark, rows), size, automaton_words).collect()
    assert {(r.doc_id, s.first + k) for r in found for s in r.spans for k in range(s.n)} == want
