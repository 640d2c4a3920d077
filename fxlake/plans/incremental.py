"""The incremental (keyed) pipeline: raw documents into staging, mart and gate.

Loading a set of landings runs, in this order and before any table is
touched by a rejected document:

1. parse and validate every document and check it whole (conversion, null
   rates, unique keys);
2. append rejected documents, with their reason and text, to the quarantine;
3. append accepted documents to the raw log with consecutive ids in load
   order (modification time, then landing id) -- the log goes first, so a
   crash after it can be repaired by replaying the log;
4. reduce the accepted observations to the last loaded value per key and
   upsert it into staging, rewriting only the dates it touches; a document
   that was loaded before keeps its first place in the load order, so loading
   an old run date again never undoes a later one;
5. recompute the 1- and 7-row changes of the pairs whose rates changed,
   from their first changed date on, and upsert them into the mart,
   rewriting only the dates they fall on (``full_refresh`` recomputes all
   of staging instead);
6. run the five quality checks on the written tables and fail the run
   unless each observes zero.

Loading many documents at once gives the same staging as loading them one
by one in load order: the last loaded document wins per key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.functions import documents as D
from fxlake.lake import Lake
from fxlake.operators import documents as O
from fxlake.operators import merge, quality, series
from fxlake.operators.sequence import sequence_ids
from fxlake.sinks import layers
from fxlake.sinks.mart import merge_into_mart

STAGING_COLUMNS = ("fx_date", "base", "symbol", "rate", "load_ts", "payload_id", "place")
MART_COLUMNS = ("fx_date", "base", "symbol", "rate", "change_1d", "change_7d", "load_ts")


def judged_documents(landings: DataFrame) -> DataFrame:
    """Parsed landings with ``reason``: NULL when the load accepts the document."""
    docs = O.parse_documents(landings)
    return docs.withColumn("reason", O.rejection_reason(docs))


def accepted_rows(judged: DataFrame) -> DataFrame:
    """Typed observations of accepted documents, with their load order."""
    ok = judged.withColumn("status", F.when(F.col("reason").isNull(), F.col("status")))
    return O.conform_rates(ok, "file_mtime").select(
        "fx_date", "base", "symbol", "rate", "payload_id", "file_mtime"
    )


def last_loaded(rows: DataFrame) -> DataFrame:
    """Per key the rate and ``payload_id`` of the last loaded document."""
    return merge.latest_by(rows, schemas.KEY, ["file_mtime", "payload_id"], ["rate", "payload_id"])


def mart_from_staging(staging: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Mart rows for every staging row: the rate and its 1- and 7-row changes."""
    changes = series.rate_changes(staging.select(*schemas.KEY, "rate"))
    return changes.select(*schemas.KEY, "rate", "change_1d", "change_7d", F.lit(load_ts).alias("load_ts"))


@dataclass
class LoadReport:
    """What one load did: per touched key the action, and the gate rows."""

    written: DataFrame
    gate: DataFrame
    accepted: int
    rejected: int


class IncrementalLoader:
    """Loads landings into one lake; every load stamps a single load time."""

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        enforce_gate: bool = True,
        refresh_mart: bool = True,
        full_refresh: bool = False,
        lookback_days: int = 31,
    ):
        self.spark = spark
        self.lake = lake
        self.enforce_gate = enforce_gate
        self.refresh_mart = refresh_mart
        self.full_refresh = full_refresh
        self.lookback_days = lookback_days
        D.enable_duplicate_keys(spark)

    def staging(self) -> DataFrame:
        return layers.read_or_empty(self.spark, self.lake.staging, schemas.STAGING_KEYED)

    def mart(self) -> DataFrame:
        return layers.read_or_empty(self.spark, self.lake.mart, schemas.MART)

    def raw_log(self) -> DataFrame:
        return layers.read_or_empty(self.spark, self.lake.raw_log, schemas.RAW_LOG)

    def has_started(self, batch_id: int) -> bool:
        """Whether the load of a stream batch has started before."""
        path = self.lake.table("started_batches")
        return layers.exists(self.spark, path) and not self.spark.read.parquet(path).where(F.col("batch_id") == batch_id).isEmpty()

    def load(
        self, landings: DataFrame, load_ts: dt.datetime, batch_id: int | None = None, override: bool = False
    ) -> LoadReport:
        """Load ``landings`` (payload_id, file_path, payload, file_mtime) in load order.

        With ``batch_id`` (a stream micro-batch) the raw log and quarantine
        rows of the batch go to their own ``batch_id`` partition, which a
        replay of the batch overwrites, so each landing is logged exactly
        once whatever step a failed attempt reached.  A replayed batch also
        refreshes the mart for all of its keys, since its first attempt may
        have written staging but not the mart.

        A document that was loaded before keeps its place in the load order.  With ``override`` it takes a new
        place at the end, so that its values win, as in a repair.
        """
        with self.lake.temporary(self.spark, "load") as scratch:
            return self._load(landings, load_ts, batch_id, override, scratch)

    def _load(
        self, landings: DataFrame, load_ts: dt.datetime, batch_id: int | None, override: bool, scratch: str
    ) -> LoadReport:
        spark, lake = self.spark, self.lake
        replayed = batch_id is not None and self.has_started(batch_id)
        if batch_id is not None and not replayed:
            spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(
                lake.table("started_batches")
            )
        judged_path = f"{scratch}/judged"
        judged = judged_documents(
            landings.select("payload_id", "file_path", "payload", "file_mtime")
        )
        judged.write.parquet(judged_path)
        docs = spark.read.parquet(judged_path)
        rows = accepted_rows(docs)

        rejected = docs.where(F.col("reason").isNotNull()).select(
            "payload_id", "file_path", "reason", "payload", F.lit(load_ts).alias("load_ts"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        self._write_batch(rejected, lake.quarantine, batch_id)
        self._append_raw_log(docs.where(F.col("reason").isNull()), load_ts, batch_id, scratch)

        placed = rows.join(self._places(docs, override), "payload_id", "left")
        batch = merge.latest_by(
            placed, schemas.KEY, ["place", "file_mtime", "payload_id"], ["rate", "payload_id", "place"]
        ).withColumn("load_ts", F.lit(load_ts))
        written = self._upsert_staging(batch, scratch)
        if self.refresh_mart:
            if not layers.exists(spark, lake.mart):
                self.rebuild_mart(load_ts)
            elif self.full_refresh:
                merge_into_mart(spark, mart_from_staging(self.staging(), load_ts), lake, load_ts)
            else:
                touched = written.withColumn("changed", F.lit(True)) if replayed else written
                self._refresh_mart(touched, load_ts, scratch)
        gate = quality.quality_gate(self.staging(), self.mart())
        if self.enforce_gate:
            quality.enforce_gate(gate)
        counts = docs.agg(
            F.count_if(F.col("reason").isNull()).alias("a"), F.count_if(F.col("reason").isNotNull()).alias("r")
        ).first()
        return LoadReport(written, gate, int(counts["a"]), int(counts["r"]))

    def _places(self, docs: DataFrame, newest: bool) -> DataFrame:
        """Place of each of ``docs`` in the load order: its first id in the raw log, or its newest one."""
        ids = self.raw_log().select("payload_id", "id").join(docs.select("payload_id"), "payload_id", "left_semi")
        return ids.groupBy("payload_id").agg((F.max if newest else F.min)("id").alias("place"))

    def rebuild_mart(self, load_ts: dt.datetime) -> None:
        """Replace the mart by the changes of all of staging, in one pass."""
        mart = mart_from_staging(self.staging(), load_ts)
        layers.replace(mart.select(*MART_COLUMNS), self.lake.mart, partition_by=["fx_date"], sort_by=["base", "symbol"])

    def _write_batch(self, df: DataFrame, path: str, batch_id: int | None) -> None:
        """Append rows, into a ``batch_id`` partition that a replay replaces."""
        writer = df.write.partitionBy("batch_id")
        if batch_id is None:
            writer.mode("append").parquet(path)
        else:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)

    def _append_raw_log(self, accepted: DataFrame, load_ts: dt.datetime, batch_id: int | None, scratch: str) -> None:
        earlier = self.raw_log()
        if batch_id is not None:
            earlier = earlier.where(F.col("batch_id").isNull() | (F.col("batch_id") != F.lit(batch_id)))
        last_id = earlier.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
        keys = accepted.select("file_mtime", "payload_id")
        ids = sequence_ids(self.spark, keys, ["file_mtime", "payload_id"], f"{scratch}/log_ids", int(last_id))
        log = accepted.join(ids.select("payload_id", "id"), "payload_id").select(
            "id", "file_path", F.col("payload").alias("raw_payload"), "payload_id", F.lit(load_ts).alias("load_ts"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        self._write_batch(log, self.lake.raw_log, batch_id)

    def _upsert_staging(self, batch: DataFrame, scratch: str) -> DataFrame:
        """Upsert ``batch`` (one row per key) and return the report of written keys.

        Keys that staging holds from a later document are left as they are.
        """
        spark, lake = self.spark, self.lake
        batch_path = f"{scratch}/batch"
        batch.write.parquet(batch_path)
        batch = spark.read.parquet(batch_path)
        dates = [r["fx_date"] for r in batch.select("fx_date").distinct().collect()]
        before = self.staging().where(F.col("fx_date").isin(dates))
        later = (
            before.select(*schemas.KEY, F.col("place").alias("held")).join(batch.select(*schemas.KEY, "place"), list(schemas.KEY))
            .where(F.col("held") > F.col("place"))
            .select(*schemas.KEY)
        )
        batch = batch.join(later, list(schemas.KEY), "left_anti")
        report = (
            batch.alias("b")
            .join(before.alias("t"), list(schemas.KEY), "left")
            .select(
                *schemas.KEY,
                F.col("b.rate").alias("rate"),
                F.when(F.col("t.load_ts").isNull(), "insert").otherwise("update").alias("action"),
                (F.col("t.load_ts").isNotNull() & ~F.col("b.rate").eqNullSafe(F.col("t.rate"))).alias("changed"),
                F.col("t.rate").alias("previous_rate"),
            )
        )
        report_path = lake.scratch("written")
        report.write.parquet(report_path)
        if dates:
            merged = merge.upsert(before, batch.select(*STAGING_COLUMNS))
            layers.replace_partitions(
                spark, merged, lake.staging, f"{scratch}/staging", ["fx_date"], ["base", "symbol"]
            )
        return spark.read.parquet(report_path)

    def _refresh_mart(self, written: DataFrame, load_ts: dt.datetime, scratch: str) -> None:
        """Recompute only the mart rows a load can change, exactly.

        A key that was inserted or changed its rate alters its own changes
        and those of the next 7 rows of its pair, so each touched pair is
        recomputed from its earliest changed date on.  The lags of those rows
        reach back at most 7 rows: a pair with at least 7 rows in the
        ``lookback_days`` before that date is read from the recent date
        partitions only (partition pruning); a sparser pair is read whole.
        Gives the same mart as a full recompute when the mart was in step
        with staging before the load.
        """
        spark, lake = self.spark, self.lake
        changed = written.where((F.col("action") == "insert") | F.col("changed"))
        starts = changed.groupBy(*schemas.PAIR).agg(F.min("fx_date").alias("_from"))
        starts_path = f"{scratch}/starts"
        starts.write.parquet(starts_path)
        starts = spark.read.parquet(starts_path)
        first = starts.agg(F.min("_from")).first()[0]
        if first is None:
            return
        low = first - dt.timedelta(days=self.lookback_days)
        staging = self.staging().select(*schemas.KEY, "rate")
        recent = staging.where(F.col("fx_date") >= F.lit(low)).join(starts, list(schemas.PAIR))
        covered = (
            recent.where(F.col("fx_date") < F.col("_from"))
            .groupBy(*schemas.PAIR).agg(F.count(F.lit(1)).alias("_prior"))
            .where(F.col("_prior") >= 7)
            .select(*schemas.PAIR)
        )
        near = recent.join(covered, list(schemas.PAIR), "left_semi")
        sparse = starts.join(covered, list(schemas.PAIR), "left_anti")
        whole = staging.join(sparse, list(schemas.PAIR))
        rows = near.unionByName(whole)
        fresh = mart_from_staging(rows, load_ts).join(starts, list(schemas.PAIR)).where(
            F.col("fx_date") >= F.col("_from")
        ).select(*MART_COLUMNS)
        fresh_path = f"{scratch}/mart_rows"
        fresh.write.parquet(fresh_path)
        fresh = spark.read.parquet(fresh_path)
        dates = [r["fx_date"] for r in fresh.select("fx_date").distinct().collect()]
        if not dates:
            return
        kept = self.mart().where(F.col("fx_date").isin(dates))
        merged = merge.upsert(kept, fresh)
        layers.replace_partitions(spark, merged, lake.mart, f"{scratch}/mart", ["fx_date"], ["base", "symbol"])
