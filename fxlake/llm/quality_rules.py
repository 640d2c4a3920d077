"""Quality rules: text statistics of each document, and lines that recur across a host.

Everything here is DataFrame functions; no Python runs on the rows.

A line that many documents of one host hold is boilerplate.  Lines are compared after
lower-casing and trimming, by a 64-bit hash of host and line.  A line above the
limit is removed from every document but the first that holds it (smallest doc_id), so
that one document of a group of copies always stays.  A document with too small a share of
its lines' text left is depleted and rejected.

Defined results: a null text has no words and fails; a null host counts as a host of its own;
rows with the same doc_id are judged together on their lines; a row without a doc_id is judged
by its own statistics alone; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8  # a power of two


def words(text: Column) -> Column:
    """The runs of characters other than space and U+0009 to U+000D."""
    return F.array_remove(F.split(_spaced(text, "\t\n\x0b\x0c\r"), " "), "")


def _spaced(text: Column, characters: str) -> Column:
    """The text with a space for each of the characters; much faster than translate()."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def _with_window_hashes(split: DataFrame) -> DataFrame:
    """Adds the hash of each run of 8 words: of pairs, of pairs of pairs, then of pairs of those.

    Each step is a column of its own, which Spark computes once a row.
    """
    split = split.withColumn("hashes", F.when(F.size("words") >= REPEAT_WINDOW, F.col("words")))
    for step in (1, 2, 4):
        n = F.size("hashes") - step
        split = split.withColumn("hashes", F.zip_with(
            F.slice("hashes", 1, n), F.slice("hashes", step + 1, n), lambda a, b: F.xxhash64(a, b)))
    return split


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the base rules use, one row for each row of `docs`."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\x0B\f\r]"))
    split = docs.select("doc_id", text.alias("text"), words(text).alias("words"), lines.alias("lines"))
    hashed = _with_window_hashes(split)
    # only the few texts that repeat a window need its places
    windows = F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    counted = hashed.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.when(F.col("text").rlike(f"[{SYMBOLS}]"), F.length("text") - F.length(F.translate("text", SYMBOLS, "")))
        .otherwise(0).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # windows lie sorted by hash, so equal ones are neighbours
    repeated = F.filter("windows", lambda w, i: (
        (w["hash"] == F.get("windows", i - 1)["hash"]) | (w["hash"] == F.get("windows", i + 1)["hash"])))
    starts = counted.withColumn("starts", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    # each repeated window covers its own words up to the start of the next one
    reach = F.transform("starts", lambda at, i: F.least(
        F.lit(REPEAT_WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(REPEAT_WINDOW))))
    covered = F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("windows", "starts")


def base_failed() -> Column:
    """Too few words, or too large a part of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _plain(text: Column) -> Column:
    return F.lower(_spaced(text, "\t\x0b\x0c\r"))


def _line_keys(host: Column, text: Column) -> Column:
    """Hash and length of each distinct normalised line of a text that has a word."""
    lines = F.array_remove(F.array_distinct(F.transform(F.split(_plain(text), "\n"), lambda line: F.trim(line))), "")
    return F.transform(lines, lambda line: F.struct(
        F.xxhash64(host, line).alias("line"), F.length(line).alias("n")))


def frequent_lines(docs: DataFrame, host: str, limit: int) -> DataFrame:
    """(doc_id, line, n, removed) of each document's distinct lines.

    `removed` is true where more than `limit` documents of the host hold the line and an
    earlier document than this one does.
    """
    lines = (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.explode(_line_keys(F.col(host), F.col("text"))).alias("l"))
        .select("doc_id", "l.line", "l.n")
    )
    common = (
        lines.groupBy("line").agg(F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first"))
        .where(F.col("n_docs") > limit).select("line", "first")
    )
    return lines.join(common, "line", "left").select(
        "doc_id", "line", "n", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("removed"))


def judge_documents(docs: DataFrame, host: str = "source", limit: int = 10, least_left: float = 0.3) -> DataFrame:
    """Statistics of every document with `base_failed`, the share of its lines left, and `kept`."""
    left = (
        frequent_lines(docs, host, limit).groupBy("doc_id")
        .agg(F.sum("n").alias("all"), F.sum(F.when(F.col("removed"), 0).otherwise(F.col("n"))).alias("left"))
        .select("doc_id", (F.col("left") / F.col("all")).alias("line_share_left"))
        .where("line_share_left < 1")
    )
    judged = text_statistics(docs).withColumn("base_failed", base_failed()).join(left, "doc_id", "left")
    share = F.coalesce("line_share_left", F.lit(1.0))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (share >= least_left)).alias("kept"), share.alias("line_share_left"))


def keep_good_documents(docs: DataFrame, **limits) -> DataFrame:
    """The rows of `docs` that pass, unchanged and with all their columns."""
    rejected = judge_documents(docs, **limits).where("not kept").select("doc_id").distinct()
    by = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
    return docs.alias("d").join(rejected.alias("r"), by, "left_anti")


def clean_documents(docs: DataFrame, host: str = "source", limit: int = 10, least_left: float = 0.3) -> DataFrame:
    """The rows of `docs` that pass, their text without the lines that `frequent_lines` marks as removed."""
    kept = keep_good_documents(docs, host=host, limit=limit, least_left=least_left)
    removed = frequent_lines(docs, host, limit).where("removed").groupBy(F.col("doc_id").alias("_found_in")).agg(
        F.collect_set("line").alias("_removed"))
    joined = kept.join(removed, F.col("doc_id") == F.col("_found_in"), "left")
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_removed", F.xxhash64(F.col(host), F.trim(_plain(line)))))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.withColumn("text", text).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return judge_documents(read_table(spark, folder, "documents"))
