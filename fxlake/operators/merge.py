"""Keyed merges: last-writer-wins reduction and upserts on Parquet tables.

Parquet has no primary key or MERGE, so an upsert is an anti-join of the
target against the batch plus the batch itself.  Reductions use ``max_by``
on an ordering struct, which aggregates partially on the map side: a hot key
sends one partial row per task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake import schemas


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the ``values`` of the row greatest by ``order``.

    Ordering compares the ``order`` columns left to right, NULL lowest.
    """
    pick = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*key).agg(pick.alias("_v")).select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def dedupe_staging(staging: DataFrame) -> DataFrame:
    """Staging as a keyed table holds it: per key the most recently loaded row.

    Rows with a NULL key part are dropped; ties on ``load_ts`` go to the
    greater rate, a NULL rate counting lowest.  Rows are shuffled by pair, so
    that the pair's series can be computed on the result without another shuffle.
    """
    keyed = staging.where(" and ".join(f"{k} is not null" for k in schemas.KEY))
    latest = latest_by(keyed.repartition(*schemas.PAIR), [*schemas.PAIR, "fx_date"], ["load_ts", "rate"], ["rate", "load_ts"])
    return latest.select(*schemas.KEY, "rate", "load_ts")


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str] = schemas.KEY) -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch``, plus all of ``batch``.

    ``batch`` must hold one row per key.  Keys compare exactly.
    """
    kept = target.join(batch.select(*key), list(key), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def mart_orphans(mart: DataFrame, staging: DataFrame) -> DataFrame:
    """Mart rows whose exact key matches no staging row."""
    return mart.join(staging.select(*schemas.KEY), list(schemas.KEY), "left_anti").select(
        *schemas.KEY, "rate"
    )


def stale_mart_rows(mart: DataFrame, current: DataFrame) -> DataFrame:
    """Mart rows whose rate differs from the current staging rate of the key."""
    m = mart.select(*schemas.KEY, F.col("rate").alias("mart_rate"))
    s = current.select(*schemas.KEY, F.col("rate").alias("staging_rate"))
    same = F.coalesce(F.col("mart_rate") == F.col("staging_rate"), F.lit(False))
    return m.join(s, list(schemas.KEY)).where(~same)


def revision_history(versions: DataFrame) -> DataFrame:
    """Keys whose rate changed between accepted landings.

    ``versions`` holds one row per (landing, key) with ``rate``,
    ``file_mtime`` and ``payload_id``; landings are ordered by the last two.
    """
    order = F.struct("file_mtime", "payload_id")
    return (
        versions.groupBy(*schemas.KEY)
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count_distinct("rate").alias("n_rates"),
            F.min_by("rate", order).alias("first_rate"),
            F.max_by("rate", order).alias("last_rate"),
        )
        .where("n_rates >= 2")
    )


def rate_versions(landed: DataFrame) -> DataFrame:
    """The values of each key in the order in which they arrived, equal ones in a row as one version.

    ``landed`` is as for :func:`revision_history`.  ``valid_to`` is the start of the next version, NULL for the last;
    ``n_landings`` counts the landings that gave the version.  All steps share one shuffle by key.
    """
    arrival = Window.partitionBy(*schemas.KEY).orderBy("file_mtime", "payload_id")
    number, total = F.row_number().over(arrival), F.count("*").over(Window.partitionBy(*schemas.KEY))
    first = ~F.col("rate").eqNullSafe(F.lag("rate").over(arrival)) | (F.col("_number") == 1)
    starts = landed.withColumn("_number", number).withColumn("_total", total).withColumn("_first", first).where("_first")
    return starts.select(
        *schemas.KEY, "rate", "payload_id", F.col("file_mtime").alias("valid_from"),
        F.lead("file_mtime").over(arrival).alias("valid_to"),
        (F.coalesce(F.lead("_number").over(arrival), F.col("_total") + 1) - F.col("_number")).alias("n_landings"))


def upsert_mart(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge recomputed mart rows into a published mart.

    Every ``source`` key takes the source's rate and changes
    (``refreshed`` = true); target keys missing from the source keep their
    values (``refreshed`` = false).
    """
    cols = [*schemas.KEY, "rate", "change_1d", "change_7d"]
    src = source.select(*cols, F.lit(True).alias("refreshed"))
    kept = target.join(source.select(*schemas.KEY), list(schemas.KEY), "left_anti").select(
        *cols, F.lit(False).alias("refreshed")
    )
    return kept.unionByName(src)
