import random
import re
from collections import Counter

from fxlake.llm import spelling_variants
from fxlake.llm.spelling_variants import group_spellings
from tests.llm.rows import ODD_ROWS, documents


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    small = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in small for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_variants_equal_those_of_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    # made-up words of few letters, and misspelt ones
    words = ["".join(rng.choice("abcé×") for _ in range(rng.randrange(3, 9))) for _ in range(300)]
    words += ["Grüße", "grüße", "GRÜSSE", "x" * 3000, "x" * 3001, "letter", "letters", "leter", "setter"]
    rows = list(ODD_ROWS)
    for i in range(300):
        text = []
        for _ in range(40):
            word = words[int(len(words) * rng.random() ** 3)] if rng.random() < 0.9 else rng.choice(words[-9:])
            if rng.random() < 0.2:
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", "b" + word[at]]) + word[at + 1 :]
            text.append(word)
        rows.append((i, rng.choice([" ", ", ", "1"]).join(text)))
    want = expected([r[1] for r in rows])
    assert any(form and form != root for _, form, root, *_ in want)
    for size in (5000, 50):  # words in one task, and spread over many
        monkeypatch.setattr(spelling_variants, "TASK_WORDS", size)
        assert {tuple(r) for r in group_spellings(documents(spark, rows)).collect()} == want


def test_without_words(spark):
    assert group_spellings(documents(spark, ODD_ROWS[:5])).count() == 0
    assert group_spellings(documents(spark, ODD_ROWS).limit(0)).count() == 0
