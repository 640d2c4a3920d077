"""Best-fit decreasing packing of tokenised documents into windows of a fixed length.

A document longer than the window is first cut into full windows; what is left of each
document is packed longest first, each into the open window with the least room that
still holds it.

That order depends only on how many pieces there are of each length, at most one number for
each length up to the window.  So the driver packs this histogram, whole runs of equal
pieces at a time, and gets runs of places.  Spark numbers the pieces of each length and looks
their places up.  No task ever holds all pieces, and a length that a third of
them share is numbered in many tasks.

Defined results: a null or empty text is one piece with the end token alone; rows with the same
doc_id are packed separately; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.llm.byte_bpe import shared_encoder
from fxlake.sources.tables import read_table
from fxlake.sources.workspace import materialise

WINDOW = 2048
END_TOKEN = 1
SLOTS = 64
"""Tasks that number the pieces of one length."""


class OpenWindows:
    """Runs of open windows by the room left in them, under a segment tree of the rooms in use."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.runs = defaultdict(list)

    def _mark(self, room: int, used: bool) -> None:
        at = self.leaves + room
        self.used[at] = used
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        if not self.runs[room]:
            self._mark(room, False)
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of an open window that is `length` or more."""
        at = self.leaves + length
        if not self.used[at]:
            while at > 1 and (at % 2 or not self.used[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.used[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_decreasing(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int, int]]:
    """Places of `counts[length]` pieces of each length.

    Gives runs (length, rank, n, per, sequence, offset): the pieces of that length numbered from
    `rank` on, n of them, lie `per` to a window from `sequence` on, the first at `offset`.
    """
    windows, places, opened = OpenWindows(window), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = windows.tightest(length)
            if room is None:
                room, first, count = window, opened, -(-left // (window // length))
                opened += count
            else:
                first, count = windows.take(room)
            per = room // length
            n = min(left, per * count)
            places.append((length, rank, n, per, first, window - room))
            full, rest = divmod(n, per)
            windows.add(room - per * length, first, full)
            windows.add(room - rest * length, first + full, rest > 0)
            taken = full + (rest > 0)
            windows.add(room, first + taken, count - taken)
            rank, left = rank + n, left - n
    return places


def tokenised_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """One row for each piece of each document: full windows, then what is left."""
    get = shared_encoder(docs.sparkSession, vocabulary)
    end = np.array([END_TOKEN], np.uint32).tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """The pieces of all documents with the sequence and the offset where each lies."""
    spark = docs.sparkSession
    pieces = materialise(tokenised_pieces(docs, vocabulary, window), "token-pieces").withColumn(
        "slot", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(SLOTS)).cast("int"))
    sizes = pieces.groupBy("length", "slot").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "slot", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # at most `window` lengths, whatever the number of documents
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        best_fit_decreasing(counts, window),
        "length long, first_rank long, n long, per long, first_sequence long, first_offset long")
    order = Window.partitionBy("length", "slot").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.join(F.broadcast(sizes.drop("n")), ["length", "slot"]).withColumn(
        "rank", F.col("before") + F.row_number().over(order) - 1)
    inside = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(places), "length").where((inside >= 0) & (inside < F.col("n")))
        .select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens",
            (F.col("first_sequence") + F.floor(inside / F.col("per"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + inside % F.col("per") * F.col("length")).cast("long").alias("offset"))
    )


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into training sequences."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents", "doc_id", "text"), vocabulary)
