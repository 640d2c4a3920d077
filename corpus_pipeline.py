"""From raw documents to packed training sequences, one stage after another.

Each stage gets what the one before it kept.  Its result is written as Parquet and read again, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.line_dedup import remove_repeated_lines
from fxlake.llm.packing import pack_documents
from fxlake.llm.quality_rules import clean_documents
from fxlake.llm.shingle_join import keep_first_copies
from fxlake.llm.substring_dedup import remove_repeats
from fxlake.sources.tables import read_table
from fxlake.sources.workspace import materialise


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes the host's boilerplate lines, and drops documents that are too short, repeat themselves or have little else."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that an earlier line equals but for one word."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_first_copies(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of 50 words or more that an earlier document holds."""
    left = remove_repeats(docs, report="_passages").where("_passages.n_removed = 0 or _passages.n_removed < _passages.n_words")
    return left.select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of the documents into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("passage dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage over the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
