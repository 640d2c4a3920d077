"""Groups of nearly equal vectors, by Euclidean hashing with exact checks.

Vectors of length 1 with a cosine of 0.95 are at most 0.32 apart.  A hash of one is the cell of its projection on a
random line, and a table joins 12 such hashes into a bucket.  In 32 tables, two vectors at the limit miss each other
everywhere with a chance under one in a thousand, and nearer ones hardly ever.

Equal vectors count as one with a number of copies.  Only narrow rows go to the buckets at first: a signature of 256 bits
shows which members may have a near one there, and only those bring their vectors.  Each pair counts in the first
table where it shares a bucket.  A bucket reports a number of near vectors and one link for each member, never its
pairs, and a large bucket is searched part against part.

Defined results: vectors that are null, zero, of another length than most, or hold null or non-finite components link
with nothing; rows with the same vec_id are one vector, the first of them by hash; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.components import connected_components
from fxlake.llm.nearest_vectors import usable_vectors
from fxlake.llm.words import mix
from fxlake.sources.tables import read_table
from fxlake.sources.workspace import materialise

LEAST_COSINE = 0.95
TABLES, PROJECTIONS = 32, 12
CELL = 2.0
"""Width of a cell on a line; vectors of length 1 lie within -1 and 1 times the line's length."""

SIGNATURE_BITS, MOST_DIFFERING = 256, 64
"""At the least cosine, 26 bits of a signature differ on average; 64 are eight standard deviations more."""

PART_ROWS = 2000
"""Rows of a bucket that are compared at once."""


def _buckets(unit: np.ndarray) -> np.ndarray:
    """The bucket of each vector in each table."""
    chance = np.random.default_rng(1)
    lines = chance.normal(size=(unit.shape[1], TABLES * PROJECTIONS))
    cells = np.floor(unit @ lines / CELL + chance.uniform(size=TABLES * PROJECTIONS)).astype(np.int64).view(np.uint64)
    key = np.broadcast_to(mix(np.arange(1, TABLES + 1, dtype=np.uint64)), (len(unit), TABLES))
    for at in range(PROJECTIONS):
        key = mix(key + cells[:, at * TABLES : (at + 1) * TABLES])
    return key.view(np.int64)


def _signatures(unit: np.ndarray) -> np.ndarray:
    """On which side of random planes each vector lies, as four numbers of 64 bits."""
    planes = np.random.default_rng(2).normal(size=(unit.shape[1], SIGNATURE_BITS))
    return np.packbits(unit @ planes > 0, axis=1).view(np.uint64)


def _unit(vectors) -> np.ndarray:
    x = np.stack(vectors) if len(vectors) else np.zeros((0, 1))
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _places(vectors: DataFrame) -> DataFrame:
    """(node, table, bucket, signature) of every vector in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch["vector"].to_numpy(zero_copy_only=False))
                signs = pa.array([s.tobytes() for s in _signatures(unit)], pa.binary())
                owner = pa.array(np.repeat(np.arange(batch.num_rows), TABLES))
                table = np.tile(np.arange(TABLES, dtype=np.int32), batch.num_rows)
                yield pa.record_batch(
                    [batch["node"].take(owner), table, _buckets(unit).ravel(), signs.take(owner)], ["node", "table", "bucket", "signature"])

    return vectors.mapInArrow(run, "node long, table int, bucket long, signature binary")


def _in_parts(rows: DataFrame, tasks: int) -> DataFrame:
    """`rows` with the columns task, i and j: a large bucket meets itself part by part, many small ones go together."""
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return rows.join(sizes, "bucket").withColumn("part", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns({
            "i": F.least("part", "other"), "j": F.greatest("part", "other"),
            "task": F.when(F.col("parts") == 1, F.pmod("bucket", F.lit(tasks))).otherwise(F.col("bucket"))}).drop("other", "parts")


def _may_be_near(rows: pd.DataFrame) -> pd.DataFrame:
    """(node, table, bucket) of the rows with another one in their bucket whose signature is alike."""
    rows = rows.sort_values("bucket", kind="stable")
    bucket, part = rows["bucket"].to_numpy(), rows["part"].to_numpy()
    across = rows["i"].iloc[0] != rows["j"].iloc[0]
    signs = np.frombuffer(b"".join(rows["signature"]), np.uint64).reshape(len(rows), -1)
    near, at, step = np.zeros(len(rows), bool), np.arange(len(rows)), 0
    while len(at):
        # each row meets the one so many steps on, as long as that is in its bucket
        step += 1
        at = at[at + step < len(rows)]
        at = at[bucket[at] == bucket[at + step]]
        one = at[part[at] != part[at + step]] if across else at
        alike = one[np.bitwise_count(signs[one] ^ signs[one + step]).sum(axis=1) <= MOST_DIFFERING]
        near[alike] = near[alike + step] = True
    return rows.loc[near, ["node", "table", "bucket"]]


def _compare(least: float):
    """Compares the members of each bucket: (node, other, n) with the number of near vectors and one link."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"node": [], "other": [], "n": []}, dtype=np.int64)]
        across = rows["i"].iloc[0] != rows["j"].iloc[0]
        for _, block in rows.groupby("bucket", sort=False):
            nodes, copies, part = (block[c].to_numpy() for c in ("node", "copies", "part"))
            unit = _unit(block["vector"].to_numpy())
            near = unit @ unit.T >= least
            np.fill_diagonal(near, False)
            if across:
                near &= part[:, None] != part
            a, b = np.nonzero(near)
            if not len(a):
                continue
            keys = _buckets(unit)
            new = np.ones(len(a), bool)
            for earlier in range(block["table"].iloc[0]):
                new &= keys[a, earlier] != keys[b, earlier]
            a, b = a[new], b[new]
            n = np.bincount(a, copies[b], len(nodes)).astype(np.int64)
            # the least member that each one reaches within the bucket
            reached, before = nodes.copy(), None
            while before is None or (before != reached).any():
                before = reached.copy()
                np.minimum.at(reached, a, before[b])
            some = n > 0
            out.append(pd.DataFrame({"node": nodes[some], "other": reached[some], "n": n[some]}))
        return pd.concat(out)

    return run


def group_vectors(rows: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) of every row: vectors with a cosine of `least` or more, and the least one that links reach."""
    usable = usable_vectors(rows).withColumn("wording", F.struct(F.xxhash64("vector").alias("a"), F.hash("vector").alias("b")))
    owners = materialise(usable.groupBy("vec_id").agg(F.min("wording").alias("wording")), "vector-hashes")
    distinct = materialise(owners.groupBy("wording").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    vectors = materialise(
        usable.withColumnRenamed("vec_id", "node").join(distinct, ["node", "wording"]).dropDuplicates(["node"])
        .select("node", "copies", "vector"), "unit-vectors")
    places = materialise(_places(vectors), "vector-buckets")
    tasks = max(1, places.count() // (20 * PART_ROWS))
    alike = _in_parts(places, tasks).groupBy("task", "i", "j").applyInPandas(_may_be_near, "node long, table int, bucket long")
    members = materialise(alike.distinct(), "near-members")
    tasks = max(1, members.count() // PART_ROWS)
    found = materialise(
        _in_parts(members, tasks).join(vectors, "node").groupBy("task", "i", "j")
        .applyInPandas(_compare(least), "node long, other long, n long"), "vector-links")
    reached = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    classes = materialise(
        distinct.join(found.groupBy("node").agg(F.sum("n").alias("near")), "node", "left").join(reached, "node", "left")
        .select("wording", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")),
        "vector-classes")
    known = owners.join(classes, "wording").drop("wording")
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal vectors that each one belongs to; the first of each group is kept."""
    return group_vectors(read_table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
