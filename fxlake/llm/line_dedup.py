"""Removal of lines that an earlier line equals but for one word.

Lines are compared by the deletion-neighbourhood join: a line goes out under a hashed key for each
way to leave out one word, and lines that meet under a key differ in that word at most.  The
key names the place of the gap, so that two lines never meet with gaps in different places.
The words of each pair are compared before a line goes.

Few lines need their variants.  With one edit between them, two lines share their first or their last
half, so only lines that share a half with a different line take part, and equal lines once.

The earliest line, by doc_id and then by place in the text, stays.  Every line with an earlier one
within the bound goes, whether that one goes itself or not.  Equal lines count at any length.  Lines
that differ in a word count from `least` words on, which the longer of the two must have: in a short line, one
word is much of what it says.

Defined results: a null text has no lines; a line without a word stays; different texts with the same doc_id are judged one by one; a row
without a doc_id stays whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.words import mix, run_hashes, run_variants, words_of
from fxlake.sources.tables import read_table
from fxlake.sources.workspace import materialise

LEAST_WORDS = 8


def line_table(docs: DataFrame, least: int) -> DataFrame:
    """(doc_id, line, version, wording, halves) of the lines that have a word.

    `version` tells apart different texts with the same doc_id, `wording` is the hash of the words, `halves` the hashes of the first and last halves.
    Lines too short to differ in a word have no halves.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                a, b = words.offsets[:-1], words.offsets[1:]
                rows = np.flatnonzero(b > a)
                a, b = a[rows], b[rows]
                wording = run_hashes(words.hashes, a, b).view(np.int64)
                long = b - a >= least - 1
                ends = pa.array(np.concatenate([[0], 4 * np.cumsum(long)]).astype(np.int32))
                a, b = a[long], b[long]
                halves = []
                # a line one word shorter has its middle elsewhere
                for half in ((b - a) // 2, (b - a - 1) // 2):
                    halves += [run_hashes(words.hashes, a, a + half), mix(run_hashes(words.hashes, b - half, b))]
                take = pa.array(rows + words.first)
                yield pa.record_batch(
                    [*(batch[c].take(take) for c in ("doc_id", "line", "version")), wording,
                     pa.ListArray.from_arrays(ends, np.stack(halves, 1).view(np.int64).ravel())],
                    ["doc_id", "line", "version", "wording", "halves"])

    return docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line", "text")).mapInArrow(
        run, f"doc_id {kind}, line int, version long, wording long, halves array<long>")


def _variants(texts: DataFrame, least: int) -> DataFrame:
    """(key, side, doc_id, line, wording) of each line: without word i at gap i, without it anywhere, and whole.

    Lines of fewer than `least` words only go out whole, to meet a line with one word more.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                a, b = words.offsets[:-1], words.offsets[1:]
                whole = run_hashes(words.hashes, a, b)
                row = words.row
                short = run_variants(words.hashes, a[row], b[row])
                gap = mix(short ^ mix((np.arange(len(row)) - a[row] + 1).astype(np.uint64)))
                long = (b - a >= least)[row]
                row, short, gap = row[long], short[long], gap[long]
                sides = np.repeat(np.array([0, 1, 2], np.int32), [len(row), len(row), len(whole)])
                owner = pa.array(np.concatenate([row, row, np.arange(len(whole))]) + words.first)
                names = ["doc_id", "line", "wording"]
                yield pa.record_batch(
                    [np.concatenate([gap, short, whole]).view(np.int64), sides, *(batch[c].take(owner) for c in names)], ["key", "side", *names])

    return texts.mapInArrow(run, f"key long, side int, doc_id {dict(texts.dtypes)['doc_id']}, line int, wording long")


def within_one_word(a: str, b: str) -> bool:
    """Whether the words of two lines are equal but for one changed, added or left out."""
    a, b = ([w for w in x.translate(_SPACES).split(" ") if w] for x in (a, b))
    n = min(len(a), len(b))
    same = next((i for i in range(n) if a[i] != b[i]), n)
    rest = next((i for i in range(n - same) if a[-1 - i] != b[-1 - i]), n - same)
    return max(len(a), len(b)) - same - rest <= 1


_SPACES = dict.fromkeys(range(9, 14), " ")


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [within_one_word(a, b) for a, b in zip(batch["text"].to_pylist(), batch["other"].to_pylist(), strict=True)]
        yield batch.select(["wording", "earlier"]).filter(pa.array(keep, pa.bool_()))


def repeated_lines(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, version, lines): the places, from 0, of the lines that go from each document."""
    kind = dict(docs.dtypes)["doc_id"]
    lines = materialise(line_table(docs, least), "lines")
    place = F.struct("doc_id", "line")
    wordings = lines.groupBy("wording").agg(
        F.min(F.struct("doc_id", "line", "version")).alias("first"), F.count("*").alias("n"))
    halves = lines.select(F.explode(F.array_distinct("halves")).alias("half"), "wording")
    shared = halves.groupBy("half").agg(F.min("wording").alias("a"), F.max("wording").alias("b")).where("a <> b").select("half")
    candidates = halves.join(shared, "half", "left_semi").select("wording").distinct().join(wordings.drop("n"), "wording")
    wanted = candidates.groupBy("first.doc_id", "first.version").agg(F.collect_set("first.line").alias("lines"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).where("text is not null").join(
        wanted, ["doc_id", "version"]).select(
        "doc_id", "version", F.split("text", "\n").alias("all"), F.explode("lines").alias("line")).select(
        "doc_id", "version", "line", F.get("all", F.col("line")).alias("text"))
    texts = materialise(
        candidates.select("wording", "first", "first.*").join(
            texts.dropDuplicates(["doc_id", "line", "version"]), ["doc_id", "line", "version"]).select("wording", "doc_id", "line", "text"), "line-texts")

    variants = _variants(texts, least)
    line = F.struct("doc_id", "line", "wording")
    # a changed word meets its like; a line with one word more meets the line without it
    met = variants.groupBy("key").agg(
        F.count("*").alias("n"), *(F.min(F.when(F.col("side") == side, line)).alias(f"best{side}") for side in (0, 1, 2))).where(
        "n > 1 and (best0 is not null or best1 is not null and best2 is not null)").drop("n")
    best = F.when(F.col("side") == 0, F.col("best0")).when(F.col("side") == 1, F.col("best2")).otherwise(F.col("best1"))
    pairs = variants.join(met, "key").select("wording", place.alias("place"), best.alias("best")).where(
        F.struct("best.doc_id", "best.line") < F.col("place")).groupBy("wording").agg(F.min("best").alias("best"))
    near = pairs.select("wording", F.struct("best.doc_id", "best.line").alias("first"), F.col("best.wording").alias("other_wording")).join(
        texts.select("wording", "text"), "wording").join(
        texts.select(F.col("wording").alias("other_wording"), F.col("text").alias("other")), "other_wording").select(
        "wording", F.col("first").alias("earlier"), "text", "other").mapInArrow(
        _close, f"wording long, earlier struct<doc_id: {kind}, line: int>")
    # written before the join, so that Spark can split the rows of a very common line
    earliest = materialise(wordings.join(near, "wording", "left").where("n > 1 or earlier is not null").select(
        "wording", F.least(F.struct("first.doc_id", "first.line"), "earlier").alias("earliest")), "earliest-lines")
    return lines.select("doc_id", "line", "version", "wording").join(earliest, "wording").where(F.col("earliest") < place).groupBy(
        "doc_id", "version").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def remove_repeated_lines(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """`docs` without the repeated lines; a document that loses every line with a word goes too."""
    found = repeated_lines(docs, least).select(
        F.col("doc_id").alias("_found_in"), F.col("version").alias("_version"), F.col("lines").alias("_lines"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_lines", i)), "\n")
    same = (docs["doc_id"] == found["_found_in"]) & (F.xxhash64(docs["text"]) == found["_version"])
    joined = docs.join(found, same, "left")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept)
    return joined.withColumn("text", text).where(
        F.col("_lines").isNull() | F.col("text").rlike(r"[^ \t\n\x0B\f\r]")).select(*docs.columns)


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that repeat an earlier line, with one word changed at most."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    n = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long")
    lines = F.coalesce("lines", F.array().cast("array<int>"))
    return docs.select("doc_id", F.xxhash64("text").alias("version"), n.alias("n_lines")).join(
        repeated_lines(docs), ["doc_id", "version"], "left").select(
        "doc_id", "n_lines", F.size(lines).cast("long").alias("n_removed"), lines.alias("removed_lines"))
