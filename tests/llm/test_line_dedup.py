import random

from fxlake.llm.line_dedup import remove_repeated_lines, repeated_lines
from tests.llm.rows import ODD_ROWS, documents, sentence, words


def near(a, b):
    """Whether one word changed, added or left out turns the one list into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(rows):
    lines = [((d, i), words(x)) for d, t in rows if d is not None for i, x in enumerate((t or "").split("\n"))]
    lines.sort(key=lambda x: x[0])
    lines = [x for x in lines if x[1]]
    gone = {}
    for n, (place, line) in enumerate(lines):
        if any(line == other or max(len(line), len(other)) >= 8 and near(line, other) for _, other in lines[:n]):
            gone.setdefault(place[0], []).append(place[1])
    return gone


def test_removed_lines_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    bases = [sentence(rng, n) for n in (1, 3, 6, 7, 8, 9, 9, 12, 13, 30) for _ in range(4)]
    rows = list(ODD_ROWS)
    for i in range(80):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(bases))
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randrange(2)] = ["new"] * rng.randrange(2)
            lines.append((" " * rng.randrange(1, 3)).join(line))
        rows.append((i, "\n".join(lines)))
    got = {r.doc_id: r.lines for r in repeated_lines(documents(spark, rows)).collect()}
    assert got == expected(rows)


def test_text_without_the_lines(spark):
    line = "one two three four five six seven eight"
    docs = documents(spark, [(1, f"a\n{line}"), (2, f"b\n{line} nine\nc"), (3, line), (4, None), (4, None), (None, line), (2, "other\ntext")])
    out = remove_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in out.collect() if r.text) == [
        ("1", f"a\n{line}"), ("2", "b\nc"), ("2", "other\ntext"), ("None", line)]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_where_they_are_equal(spark):
    seven = "one two three four five six seven"
    docs = documents(spark, [(1, f"Read more\n\n{seven}"), (2, f"Read  more\n\nRead less\n{seven} eight"), (3, "Read more\n\nend")])
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {
        1: f"Read more\n\n{seven}", 2: "\nRead less", 3: "\nend"}
