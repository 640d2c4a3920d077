"""Near-duplicate documents: n-gram Jaccard join over an R-tree of count vectors.

A document's shingles are hashed into groups, and the number in each group is a coordinate of a
point.  Two documents share at most the sum of the lesser coordinates, so an R-tree, whose
nodes know the greatest coordinates below them, finds the few pairs that can be similar
enough; these are then compared shingle by shingle.

No tree over the whole corpus can rule out enough: unrelated texts of one length are all about
equally far apart.  So trees are built within blocks of documents that agree in one of 32
keys, each of three least hashes.  Two documents at the limit of similarity 0.75 miss each other in
every block with a chance under one in ten million.

Equal sets are one document first.  Every document is then compared with the first of the block it
shares most keys with; what these links connect needs no more comparing, and only
blocks that hold several components are searched.  So a large group of copies costs one
comparison for each member, not one for each pair.

Defined results: a text without words is linked with nothing; a text shorter than a shingle is one
shingle; rows with the same doc_id are one document with the shingles of the first of them by hash;
rows without a doc_id stand alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.components import connected_components
from fxlake.llm.words import mix, run_hashes, words_of
from fxlake.sources.tables import read_table
from fxlake.sources.workspace import materialise

SHINGLE_WORDS = 5
PERCENT = 75
GROUPS = 256
KEYS, LEAST_HASHES = 32, 3
LEAF = 32
PART_ROWS = 2000
"""Rows of a block that one tree holds; larger blocks are searched part against part."""


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of every text."""
    for words in words_of(texts, lower=True):
        starts, hashes = words.windows(SHINGLE_WORDS)
        edges = np.searchsorted(starts, words.offsets)
        for row in range(words.rows):
            a, b = words.offsets[row], words.offsets[row + 1]
            if 0 < b - a < SHINGLE_WORDS:
                yield words.first + row, run_hashes(words.hashes, np.array([a]), np.array([b]))
            else:
                yield words.first + row, np.unique(hashes[edges[row] : edges[row + 1]])


def _least_hash_keys(shingles: np.ndarray) -> np.ndarray:
    """The block keys of a set: each from the least values of three hash functions."""
    seeds = mix(np.arange(1, KEYS * LEAST_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(len(seeds), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        values = shingles[at : at + 4096, None] * seeds
        least = np.minimum(least, (values ^ (values >> np.uint64(32))).min(axis=0))
    three = mix(least).reshape(KEYS, LEAST_HASHES)
    return mix(three[:, 0] + np.uint64(3) * three[:, 1] + np.uint64(5) * three[:, 2] + np.arange(KEYS, dtype=np.uint64))


def describe_documents(docs: DataFrame) -> DataFrame:
    """doc_id, size and hash of the shingle set, block keys, and the count vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, sets, keys, counts = [], [], [], [], []
            for row, shingles in shingle_sets(batch["text"]):
                rows.append(row)
                sizes.append(len(shingles))
                some = len(shingles) > 0
                sets.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if some else None)
                keys.append(_least_hash_keys(shingles).view(np.int64) if some else None)
                groups = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=GROUPS)
                counts.append(groups.astype("<u2" if len(shingles) < 65536 else "<u4").tobytes() if some else None)
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
                ["doc_id", "n_shingles", "shingle_set", "keys", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, shingle_set long, keys array<long>, counts binary")


class CountTree:
    """A packed R-tree of count vectors: leaves of similar points under their greatest coordinates."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points.argmax(axis=1), sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        starts = np.arange(0, len(points), LEAF)
        self.corners = np.maximum.reduceat(self.points, starts, axis=0)
        self.least = self.sizes[starts]

    def similar(self, point: np.ndarray, size: int) -> np.ndarray:
        """Points that may share enough: 100 * shared >= PERCENT * (size + other - shared)."""
        def may(points, sizes):
            return (100 + PERCENT) * np.minimum(points, point).sum(axis=1) >= PERCENT * (size + sizes)

        leaves = np.flatnonzero(may(self.corners, self.least))
        inside = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        inside = inside[inside < len(self.points)]
        return self.order[inside[may(self.points[inside], self.sizes[inside])]]


def _vectors(counts) -> np.ndarray:
    return np.stack([np.frombuffer(c, "<u2" if len(c) == 2 * GROUPS else "<u4").astype(np.int32) for c in counts])


def _search_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of different components in each block that may be similar enough."""
    found = []
    for _, block in rows.groupby("key", sort=False):
        points, sizes = _vectors(block["counts"]), block["n_shingles"].to_numpy()
        docs, groups, part = (block[c].to_numpy() for c in ("doc_id", "component", "part"))
        ask, stored = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
        tree = CountTree(points[stored], sizes[stored])
        for i in ask:
            near = stored[tree.similar(points[i], sizes[i])]
            near = near[groups[near] != groups[i]]
            found.append(np.stack([np.full(len(near), docs[i]), docs[near]], axis=1))
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    return pd.DataFrame({"a": pairs.max(axis=1), "b": pairs.min(axis=1)}).drop_duplicates()


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[at] == x).sum())
                keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_x = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    return with_x.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b").select(
        "a", "b", "x", "y").mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    component_id is the least doc_id that links of similarity 0.75 or more reach.
    """
    described = materialise(describe_documents(docs), "shingle-counts")
    known = described.where("doc_id is not null and shingle_set is not null")
    owners = known.groupBy("doc_id").agg(F.min("shingle_set").alias("shingle_set"))
    # tables reduced by a key are written before the join on it: Spark can then split a key with very many rows
    first = materialise(owners.groupBy("shingle_set").agg(F.min("doc_id").alias("doc_id")), "first-of-sets")
    distinct = known.join(first, ["doc_id", "shingle_set"], "left_semi")
    members = distinct.select("doc_id", F.explode("keys").alias("key"))
    blocks = members.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    shared = materialise(members.join(materialise(blocks.select("key", "head"), "blocks"), "key"), "shared-blocks")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"]))
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array([r for r, _ in found], pa.int64())),
                 pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for _, s in found], pa.int64()),
                 pa.array([s.tobytes() for _, s in found], pa.binary())], ["doc_id", "shingle_set", "shingles"])

    wanted = shared.select("doc_id").distinct()
    sets = materialise(
        docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
        .mapInArrow(sets_of, "doc_id long, shingle_set long, shingles binary")
        .join(first, ["doc_id", "shingle_set"], "left_semi").dropDuplicates(["doc_id"]), "shingle-sets")

    heads = shared.where("doc_id > head").groupBy("doc_id", "head").count().groupBy("doc_id").agg(
        F.max_by("head", F.struct("count", -F.col("head"))).alias("head"))
    links = materialise(_verified(heads.select(F.col("doc_id").alias("a"), F.col("head").alias("b")), sets), "links-to-heads")
    component = connected_components(links)

    labelled = shared.select("doc_id", "key").join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "key", F.coalesce("component", "doc_id").alias("component"))
    mixed = labelled.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("a"), F.max("component").alias("b")).where(
        "a < b").select("key", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    rows = materialise(labelled.join(materialise(mixed, "mixed-keys"), "key"), "mixed-blocks")
    tasks = max(1, rows.count() // PART_ROWS)
    # a large block meets itself part by part; many small ones go together
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    spread = rows.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "doc_id", "key", "component", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
        F.when(F.col("parts") == 1, F.pmod("key", F.lit(tasks))).otherwise(F.col("key")).alias("task"))
    pairs = spread.join(distinct.select("doc_id", "n_shingles", "counts").dropDuplicates(["doc_id"]), "doc_id").groupBy(
        "task", "i", "j").applyInPandas(_search_blocks, "a long, b long").distinct()
    more = _verified(pairs, sets)

    reached = connected_components(links.unionByName(more)).withColumnRenamed("node", "first")
    of_set = first.withColumnRenamed("doc_id", "first").join(reached, "first", "left").select(
        "shingle_set", F.coalesce("component", "first").alias("component"))
    classes = owners.join(of_set, "shingle_set").select("doc_id", "component")
    return described.select("doc_id", "n_shingles").join(classes, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """`docs` without the documents that resemble an earlier one of their group."""
    later = similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents(read_table(spark, folder, "documents", "doc_id", "text"))
