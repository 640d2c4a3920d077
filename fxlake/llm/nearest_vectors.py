"""Approximate nearest neighbours by cosine, along several shifted Hilbert curves.

Vectors are turned, shifted and projected to a few dimensions in several ways, and a Hilbert curve
orders each projection.  Near vectors are mostly near on some curve.  Every curve is cut into
ranges with the same number of rows; a query is compared with the rows some ranges to each side of its
own, and the best of all curves are merged.  Scores are exact cosines of the original vectors.

How many curves and how wide a window a table needs depends on how its vectors cluster, so both are
measured: a hundred of the queries are compared with every row, and the cheapest choice that finds
`SHARE` of their true neighbours is taken.  Vectors in clusters need a few narrow windows, vectors
without any structure need most of the table.  The ranges are a share of the table, at least `LEAST_ROWS`
rows each.  Neighbouring ranges that a window spans are searched together, and many rows in slices,
each a task of its own.

Defined results: vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part; equal scores go to the smaller vec_id; rows with the same
vec_id count as one candidate with its best score; too few candidates give fewer ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.llm.hilbert import hilbert_keys
from fxlake.sources.tables import read_table
from fxlake.sources.workspace import materialise

CURVES = 20
RANGES = 400
SAMPLE, SHARE = 100, 0.97
DIMENSIONS, BITS = 8, 6
SLICE_ROWS = 20_000
LEAST_ROWS = 200
"""Rows that a range holds at least."""


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared."""
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common.n if common else 0))


def _lists(values: np.ndarray) -> pa.Array:
    """A list column with the rows of a matrix."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def curve_places(vectors: DataFrame, curves: int = CURVES) -> DataFrame:
    """(vec_id, vector, places): every vector with its place on each curve."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, places = _unit(_matrix(batch["vector"], batch.num_rows)), []
            for curve in range(curves):
                chance = np.random.default_rng(curve)
                flat = x @ chance.normal(size=(x.shape[1], DIMENSIONS)) + chance.uniform(-0.5, 0.5, DIMENSIONS)
                cells = np.clip((flat + 4) / 8, 0, 1 - 1e-9) * (1 << BITS)
                places.append(hilbert_keys(cells.astype(np.int64), BITS).view(np.int64))
            yield pa.record_batch([batch["vec_id"], batch["vector"], _lists(np.stack(places, axis=1))], ["vec_id", "vector", "places"])

    return vectors.mapInArrow(run, "vec_id long, vector array<double>, places array<long>")


def curve_ranges(placed: DataFrame, ranges: int) -> DataFrame:
    """(vec_id, vector, ranges): the range of each curve that a vector lies in, from 0.

    Rows with equal places share a range, whatever their number.
    """
    inner = [i / ranges for i in range(1, ranges)] or [1.0]
    found = placed.select(F.posexplode("places").alias("curve", "place")).groupBy("curve").agg(
        F.percentile_approx("place", inner, 10_000).alias("cuts")).orderBy("curve").collect()
    cuts = [np.unique(np.array(r.cuts, np.int64)) for r in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = _matrix(batch["places"], batch.num_rows)
                own = np.stack([np.searchsorted(c, places[:, i]) for i, c in enumerate(cuts)], axis=1)
                yield pa.record_batch([batch["vec_id"], batch["vector"], _lists(own.astype(np.int32))], ["vec_id", "vector", "ranges"])

    return placed.mapInArrow(run, "vec_id long, vector array<double>, ranges array<int>")


def choose_windows(ranged: DataFrame, queries, k: int, ranges: int) -> tuple[int, int]:
    """The number of curves, and of ranges to each side, that find `SHARE` of the true neighbours most cheaply.

    Measured on at most `SAMPLE` queries, each compared with every row.
    """
    asked = ranged.where(queries).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()
    if not asked:
        return 1, 1
    ids, own = np.array([r.vec_id for r in asked]), np.array([r.ranges for r in asked])
    unit = _unit(np.array([r.vector for r in asked]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = unit @ _unit(_matrix(batch["vector"], batch.num_rows)).T
            near[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            best = np.argsort(-near, axis=1)[:, :k]
            query = np.repeat(np.arange(len(ids)), best.shape[1])
            gaps = np.abs(_matrix(batch["ranges"], batch.num_rows)[best.ravel()] - own[query])
            yield pa.record_batch(
                [pa.array(query), pa.array(near[query, best.ravel()]), _lists(gaps.astype(np.int32))], ["query", "score", "gaps"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    pairs = ranged.mapInArrow(run, "query long, score double, gaps array<int>").where("score >= -2").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("gaps").collect()
    if not pairs:
        return 1, 1
    nearest = np.minimum.accumulate(np.array([r.gaps for r in pairs]), axis=1)
    widths = np.maximum(1, np.quantile(nearest, SHARE, axis=0, method="higher")).astype(int)
    curves = np.arange(1, len(widths) + 1)
    best = int(np.argmin(curves * np.minimum(2 * widths + 1, ranges)))
    return best + 1, int(widths[best])


def _best(k: int):
    """Searches one slice: the k nearest stored rows of each query in it."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        ids, x = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        stored, out = np.flatnonzero(~asks), []
        for at in range(0, int(asks.sum()), 256):
            queries = np.flatnonzero(asks)[at : at + 256]
            near = unit[queries] @ unit[stored].T
            near[ids[queries][:, None] == ids[stored]] = -np.inf
            n = min(k, len(stored))
            if not n:
                break
            limit = np.partition(near, len(stored) - n, axis=1)[:, len(stored) - n]
            for row, q in enumerate(queries):
                # a little slack, as only the exact scores below decide between equals
                found = stored[(near[row] >= limit[row] - 1e-9) & (near[row] > -np.inf)]
                score = (x[found] * x[q]).sum(axis=1) / (np.sqrt((x[found] ** 2).sum(axis=1)) * np.sqrt((x[q] ** 2).sum()))
                best = np.lexsort((ids[found], -score))[:k]
                out.append(pd.DataFrame({"query_id": ids[q], "vec_id": ids[found][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def nearest_vectors(rows: DataFrame, queries, k: int = 5, curves: int = CURVES, ranges: int = RANGES) -> DataFrame:
    """The k nearest vectors found for each row where the condition `queries` on vec_id holds."""
    placed = materialise(curve_places(usable_vectors(rows), curves), "curve-places")
    ranges = max(1, min(ranges, placed.count() // LEAST_ROWS))
    ranged = curve_ranges(placed, ranges)
    curves, width = choose_windows(ranged, queries, k, ranges)
    # a window spans a few blocks of neighbouring ranges
    block = F.lit((width + 1) // 2)
    spots = ranged.select("vec_id", "vector", F.posexplode(F.slice("ranges", 1, curves)).alias("curve", "range"))
    blocks = spots.withColumn("block", F.floor(F.col("range") / block).cast("int"))
    slices = blocks.groupBy("curve", "block").agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("slices"))
    stored = blocks.join(F.broadcast(slices), ["curve", "block"]).select(
        "curve", "block", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int").alias("slice"), "vec_id", "vector",
        F.lit(False).alias("asks"))
    spanned = F.sequence(*(F.floor((F.col("range") + d) / block).cast("int") for d in (-width, width)))
    asking = spots.where(queries).withColumn("block", F.explode(spanned)).join(F.broadcast(slices), ["curve", "block"]).select(
        "curve", "block", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "vec_id", "vector",
        F.lit(True).alias("asks"))
    found = stored.unionByName(asking).groupBy("curve", "block", "slice").applyInPandas(
        _best(k), "query_id long, vec_id long, score double")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
