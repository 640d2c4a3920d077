"""End-to-end jobs over the landed tables, each writing its own fresh lake.

Every function takes a session and the folder holding the input tables and
returns what the job wrote, read back from its files.  Jobs write under the
session's shared checkpoint folder (``spark.checkpoint.dir``), so every
executor sees the same files and a lost executor only recomputes from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.clock import load_time
from fxlake import schemas
from fxlake.functions import documents as D
from fxlake.lake import Lake
from fxlake.operators import documents as O
from fxlake.operators import series
from fxlake.plans import documents as docs_plan
from fxlake.plans import snapshot as snap
from fxlake.plans import staging as staging_plan
from fxlake.plans.incremental import IncrementalLoader, accepted_rows, judged_documents, last_loaded
from fxlake.sinks import layers
from fxlake.sinks.raw_zone import land_raw as land_raw_zone
from fxlake.sources.ndjson import read_lines, run_date_of
from fxlake.sources.raw_zone import NoRawFile
from fxlake.sources.raw_zone import latest_raw_file as pick_latest
from fxlake.sources.raw_zone import scan_raw as scan_zone
from fxlake.sources.tables import read_table


def _rates_landings(spark: SparkSession, folder: str) -> DataFrame:
    return O.latest_landings(O.rates_files(docs_plan.landings(spark, folder)))


def _replay(spark: SparkSession, folder: str, lake: Lake) -> IncrementalLoader:
    loader = IncrementalLoader(spark, lake)
    loader.load(_rates_landings(spark, folder), load_time())
    return loader


def _with_changes(loader: IncrementalLoader) -> DataFrame:
    mart = loader.mart().select(*schemas.KEY, "change_1d", "change_7d")
    return loader.staging().join(mart, list(schemas.KEY), "left").select(
        *schemas.KEY, "rate", "change_1d", "change_7d", "payload_id"
    )


def incremental_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every rates document into an empty lake; staging keys with their changes."""
    return _with_changes(_replay(spark, folder, Lake.fresh(spark, "replay")))


def append_raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log a replay writes: one row per accepted document in load order."""
    loader = _replay(spark, folder, Lake.fresh(spark, "raw-log"))
    return loader.raw_log().select("id", "file_path", "raw_payload", "payload_id")


def incremental_daily_run(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Load one run date into the staging of all earlier run dates; report written keys."""
    run_date = run_date or docs_plan.default_run_date(spark, folder)
    loader = IncrementalLoader(spark, Lake.fresh(spark, "daily-run"))
    rates = _rates_landings(spark, folder)
    loader.load(rates.where(F.col("run_date") < F.lit(run_date)), load_time())
    report = loader.load(rates.where(F.col("run_date") == F.lit(run_date)), load_time())
    return report.written.drop("previous_rate")


def rerun_idempotence(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Layer row counts before and after loading an already loaded run date again."""
    run_date = run_date or docs_plan.default_run_date(spark, folder)
    loader = _replay(spark, folder, Lake.fresh(spark, "rerun"))

    def counts():
        return {
            "raw_log": loader.raw_log().count(),
            "staging": loader.staging().count(),
            "mart": loader.mart().count(),
        }

    before = counts()
    loader.load(_rates_landings(spark, folder).where(F.col("run_date") == F.lit(run_date)), load_time())
    after = counts()
    rows = [(layer, before[layer], after[layer]) for layer in ("raw_log", "staging", "mart")]
    return spark.createDataFrame(rows, "layer string, rows_before bigint, rows_after bigint")


def _staging_loader(spark: SparkSession, folder: str, label: str) -> IncrementalLoader:
    """A loader of staging alone, which starts with the rows of the staging table."""
    lake = Lake.fresh(spark, label)
    target = staging_plan.dedupe_staging(spark, folder)
    layers.replace(target, lake.staging, partition_by=["fx_date"], sort_by=["base", "symbol"])
    return IncrementalLoader(spark, lake, enforce_gate=False, refresh_mart=False)


def raw_file_landing(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The latest landing of a path, by default of the newest rates file; :class:`NoRawFile` if there is none."""
    landings = docs_plan.landings(spark, folder)
    path = path or pick_latest(O.rates_files(landings)).first()["file_path"]
    landing = O.latest_landings(landings.where(F.col("file_path") == path))
    if landing.isEmpty():
        raise NoRawFile(f"no file has landed at {path}")
    return landing


def load_raw_file(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load one raw rates file, the newest by default, over what staging holds; the keys it wrote.

    The file's values win even where a later run has loaded others.  A rejected document writes nothing but its
    row in the quarantine.  A path that never landed raises :class:`NoRawFile`.
    """
    landing = raw_file_landing(spark, folder, path)
    report = _staging_loader(spark, folder, "raw-file").load(landing, load_time(), override=True)
    return report.written.select(*schemas.KEY, "rate", "previous_rate", "action")


def upsert_staging(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Merge one run's accepted documents into keyed staging; ``touched`` marks batch keys."""
    run_date = run_date or docs_plan.default_run_date(spark, folder)
    loader = _staging_loader(spark, folder, "upsert-staging")
    report = loader.load(_rates_landings(spark, folder).where(F.col("run_date") == F.lit(run_date)), load_time())
    touched = report.written.select(*schemas.KEY, F.lit(True).alias("touched"))
    return (
        loader.staging()
        .join(touched, list(schemas.KEY), "left")
        .select(*schemas.KEY, "rate", F.coalesce("touched", F.lit(False)).alias("touched"))
    )


def snapshot_daily_run(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The snapshot job for one run date; the rebuilt mart."""
    run_date = run_date or docs_plan.default_run_date(spark, folder)
    result = snap.snapshot_run(spark, docs_plan.landings(spark, folder), run_date, Lake.fresh(spark, "snapshot"))
    return result.mart


def compare_incremental_snapshot(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Keys of one snapshot whose values differ from the incremental replay's."""
    run_date = run_date or docs_plan.default_run_date(spark, folder)
    landings = docs_plan.landings(spark, folder)
    snap_rows = snap.snapshot_mart(snap.snapshot_staging(snap.snapshot_documents(landings, run_date)))
    rows = accepted_rows(judged_documents(O.latest_landings(O.rates_files(landings))))
    incr = series.rate_changes(last_loaded(rows))
    s = snap_rows.select(
        *schemas.KEY,
        F.col("rate").alias("snap_rate"),
        F.col("change_1d").alias("snap_change_1d"),
        F.col("change_7d").alias("snap_change_7d"),
    )
    i = incr.select(
        *schemas.KEY,
        F.col("rate").alias("incr_rate"),
        F.col("change_1d").alias("incr_change_1d"),
        F.col("change_7d").alias("incr_change_7d"),
    )
    joined = s.join(i, list(schemas.KEY), "left")
    same = F.lit(True)
    for c in ("rate", "change_1d", "change_7d"):
        same = same & F.col(f"snap_{c}").cast(schemas.CHANGE).eqNullSafe(F.col(f"incr_{c}").cast(schemas.CHANGE))
    return joined.where(~same).select(
        *schemas.KEY, "snap_rate", "incr_rate", "snap_change_1d", "incr_change_1d", "snap_change_7d", "incr_change_7d"
    )


def _ndjson_table(spark: SparkSession, folder: str) -> DataFrame:
    D.enable_duplicate_keys(spark)
    return read_table(spark, folder, schemas.NDJSON, "file_path", "line_no", "line")


def _default_processed_date(ndjson: DataFrame) -> dt.date:
    return ndjson.agg(F.max(run_date_of(F.col("file_path")))).first()[0]


def read_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Every processed file read against the staging schema; bad files left out."""
    return read_lines(_ndjson_table(spark, folder)).rows.select(
        "file_path", "line_no", *schemas.STAGING.fieldNames()
    )


def ndjson_failed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Processed files that fail to load, with their number of unreadable lines."""
    return read_lines(_ndjson_table(spark, folder)).failed_files


def replace_staging(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Truncate-and-load staging from one run date's processed files."""
    ndjson = _ndjson_table(spark, folder)
    run_date = run_date or _default_processed_date(ndjson)
    lake = Lake.fresh(spark, "replace-staging")
    rows = read_lines(snap.processed_lines(ndjson, run_date)).rows
    layers.replace(rows.select(*schemas.STAGING.fieldNames()), lake.staging)
    return spark.read.parquet(lake.staging).select(*schemas.STAGING.fieldNames())


def load_processed_zone(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Load one run date of the processed zone, replace staging and rebuild the mart."""
    ndjson = _ndjson_table(spark, folder)
    run_date = run_date or _default_processed_date(ndjson)
    result = snap.load_processed(spark, snap.processed_lines(ndjson, run_date), Lake.fresh(spark, "processed"))
    return result.mart


def _export(spark: SparkSession, folder: str) -> DataFrame:
    docs = O.parse_documents(_rates_landings(spark, folder))
    lake = Lake.fresh(spark, "export")
    return snap.export_flat(spark, docs, lake.processed_zone, load_time())


def export_flat_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every raw document to its own NDJSON file; rows with per-file counts."""
    # a document is small, so its lines can be counted where they meet, without reading them twice
    n_rows = F.count(F.lit(1)).over(Window.partitionBy("source_path"))
    return _export(spark, folder).select("source_path", "fx_date", "base", "symbol", "rate", n_rows.alias("n_rows"))


def write_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened documents written as NDJSON by run date, read back line by line."""
    D.enable_duplicate_keys(spark)
    rows = _export(spark, folder)
    return rows.select("source_path", "fx_date", "base", "symbol", "rate", "rate_field_present")


def land_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Land every landing in order into a fresh raw zone; the zone as read back."""
    lake = Lake.fresh(spark, "land-raw")
    landings = docs_plan.landings(spark, folder)
    latest = O.latest_landings(landings)
    land_raw_zone(latest, lake.raw_zone)
    zone = scan_zone(spark, lake.raw_zone, name=None).drop("file_mtime")
    ids = latest.select("file_path", "payload_id")
    return zone.join(ids, "file_path", "left").select("file_path", "payload_id", "run_date", "base", "payload")


def scan_raw(spark: SparkSession, zone: str) -> DataFrame:
    """Rates documents of a raw zone folder, each whole file one row."""
    return scan_zone(spark, zone)


def latest_raw_file(spark: SparkSession, folder: str) -> DataFrame:
    """The newest rates file of the raw zone by modification time."""
    return pick_latest(_rates_landings(spark, folder).select("file_path", "payload_id", "file_mtime"))


def quarantine_rejected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected rates landing, reason and original text, to a quarantine table."""
    lake = Lake.fresh(spark, "quarantine-docs")
    docs_plan.rejected_documents(spark, folder).write.parquet(lake.quarantine)
    return spark.read.parquet(lake.quarantine).select("payload_id", "file_path", "reason", "payload")


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.quarantine_bad_rows(spark, folder)


def ndjson_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.ndjson_roundtrip(spark, folder)


def replace_mart(spark: SparkSession, folder: str) -> DataFrame:
    return staging_plan.replace_mart(spark, folder).select(*schemas.KEY, "rate", "change_1d", "change_7d")


def sql_transform_run(
    spark: SparkSession, folder: str, sql_text: str | None = None, lake: Lake | None = None
) -> DataFrame:
    """Apply a SQL transform (default: the shipped mart SQL) and publish the merged mart."""
    from fxlake.plans import transform

    lake = lake or Lake.fresh(spark, "sql-transform")
    merged = transform.apply_sql(
        spark, sql_text or transform.builtin_mart_sql(), staging_plan.staging(spark, folder), staging_plan.mart(spark, folder)
    )
    out = merged.withColumn("load_ts", F.lit(load_time()))
    layers.replace(out, lake.mart, partition_by=["fx_date"], sort_by=["base", "symbol"])
    return spark.read.parquet(lake.mart).select(*schemas.KEY, "rate", "change_1d", "change_7d", "refreshed")


def fetch_and_land(spark: SparkSession, requests: DataFrame, transport, lake: Lake, concurrency: int = 8) -> DataFrame:
    """Fetch every request, land the responses in the raw zone, and scan them back."""
    from fxlake.sources import rates_service

    responses_path = lake.table("responses")
    rates_service.fetch_rates(requests, transport, concurrency).write.mode("append").parquet(responses_path)
    responses = spark.read.parquet(responses_path)
    land_raw_zone(O.latest_landings(rates_service.landings_from_responses(responses)), lake.raw_zone)
    return scan_zone(spark, lake.raw_zone)
