"""Small made-up documents, and plain Python versions of what the operators compute."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# the last columns have names that the operators use themselves
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, line int, key string, component int"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, source), with columns of clashing names."""
    return spark.createDataFrame(
        [(r[0], r[1], None, r[2] if len(r) > 2 else "host", len(r[1] or ""), "w", 1, "k", 2) for r in rows], SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


ODD_ROWS = [
    (9001, None), (9002, ""), (9003, " \t\n\r "), (9004, "one"), (9005, "é ü x   ß"),
    (9006, "a\x00b \U0001f600"), (None, "a row without an id " * 30),
]
