import random
from collections import defaultdict

from fxlake.llm.quality_rules import clean_documents, frequent_lines, judge_documents, keep_good_documents
from tests.llm.rows import ODD_ROWS, documents, sentence, words


def statistics(text):
    found, lines = words(text), (text or "").split("\n")
    windows = defaultdict(list)
    for i in range(len(found) - 7):
        windows[tuple(found[i : i + 8])].append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    dup = sum(1 for i, line in enumerate(lines) if words(line) and line in lines[:i])
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    failed = len(found) < 20 or 100 * len(covered) > 30 * len(found)
    return len(found), sum(map(len, found)), symbols, dup, len(covered), failed


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(1)
    rows = list(ODD_ROWS)
    for i in range(120):
        part = sentence(rng, rng.randrange(1, 40), 30)
        text = " ".join(part * rng.randrange(1, 4) + sentence(rng, rng.randrange(60), 12))
        rows.append((i, text.replace("w1 ", rng.choice(["\n", "# | ", "\t", "w1  "]))))
    rows += [(500, "again\nagain\n\n \nagain \nx"), (501, "same " * 3000)]
    got = {r.doc_id: tuple(r)[1:7] for r in judge_documents(documents(spark, rows)).collect()}
    assert got == {r[0]: statistics(r[1]) for r in rows}


def test_lines_of_a_host_go_from_all_but_the_first_document(spark):
    rng = random.Random(2)
    boiler = " ".join(sentence(rng, 40))
    rows = [(i, f"{boiler.upper() if i % 2 else boiler}  \n{' '.join(sentence(rng, 3))}", "a") for i in range(12)]
    rows += [(100 + i, boiler + "\n" + " ".join(sentence(rng, 100)), "a") for i in range(2)]
    rows += [(200 + i, boiler, "b") for i in range(5)]
    docs = documents(spark, rows)
    kept = {r.doc_id for r in keep_good_documents(docs).collect()}
    assert kept == {0, 100, 101, *range(200, 205)}
    assert keep_good_documents(docs).columns == docs.columns
    removed = frequent_lines(docs, "source", 10).where("removed").count()
    assert removed == 13


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [(1, " ".join(f"t{i}" for i in range(30)))] * 3 + [(2, None, None)])
    assert [r.kept for r in judge_documents(docs).orderBy("doc_id").collect()] == [True] * 3 + [False]
    assert judge_documents(docs.limit(0)).count() == 0


def test_text_without_the_lines_of_a_host(spark):
    rng = random.Random(3)
    own = [" ".join(sentence(rng, 30)) for _ in range(12)]
    rows = [(i, f"{text}\n\n Read\tMORE \nEnd {i}", "a") for i, text in enumerate(own)] + [(50, f"{own[0]}\nread more", "b"), (51, "read more", "a")]
    docs = documents(spark, rows)
    out = clean_documents(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {
        0: rows[0][1], 50: rows[12][1]} | {i: f"{own[i]}\n\nEnd {i}" for i in range(1, 12)}


def test_rows_of_one_document_count_once(spark):
    docs = documents(spark, [(1, "same line")] * 11 + [(2, "same line")])
    assert frequent_lines(docs, "source", 10).where("removed").count() == 0
