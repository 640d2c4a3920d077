"""The snapshot pipeline and the processed-zone load.

Snapshot: the documents of one run date are landed raw, flattened to NDJSON
under the run date, loaded back against the fixed schema, staging is
replaced by them alone, and the mart is rebuilt from that window only --
changes ignore all earlier history.  Values keep nine fractional digits.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.clock import load_time
from fxlake import schemas
from fxlake.functions import documents as D
from fxlake.lake import Lake
from fxlake.operators import documents as O
from fxlake.operators import series
from fxlake.sinks import layers
from fxlake.sinks.ndjson import json_line, write_lines
from fxlake.sinks.raw_zone import land_raw
from fxlake.functions.ndjson import is_blank, parse_line, typed_fields
from fxlake.sources.ndjson import read_files, read_lines, run_date_of

SNAP_SCALE = 9
FOLDERS = ("run_date", "base", "chunk")
PATH_PREFIX = "raw/fx"


def flat_lines(docs: DataFrame, load_ts: dt.datetime, scale: int = 18, strict: bool = False) -> DataFrame:
    """NDJSON lines of parsed documents, one folder per source document.

    Documents with status ok give one line per observation; with ``strict``
    a document with any date or rate that does not convert gives none.  A
    no_rows document gives one empty line, so its file exists and is empty of
    observations.  ``rate`` is the exact decimal of the rate text, null when
    it is null or not a number.
    """
    folders = [O.path_segment(F.col("file_path"), name).alias(name) for name in FOLDERS]
    loads = (F.col("status") == "ok") & (F.col("converts") if strict else F.lit(True))
    # both kinds of line come from one pass: a document without a day gives one row with no symbol
    days = docs.select(*folders, "status", "doc_base", F.explode_outer(F.when(loads, F.col("days"))).alias("fx_date_text", "_day"))
    flat = days.select("*", F.explode_outer("_day").alias("symbol", "rate_text")).where("symbol is not null or status = 'no_rows'")
    line = json_line(
        F.col("fx_date_text").alias("fx_date"),
        F.col("doc_base").alias("base"),
        F.col("symbol"),
        D.exact_decimal(F.col("rate_text"), scale).alias("rate"),
        F.lit(load_ts).alias("load_ts"),
    )
    return flat.select(*FOLDERS, F.when(F.col("symbol").isNull(), "").otherwise(line).alias("value"))


def source_path(processed_file) -> object:
    """The raw document path a processed file was flattened from."""
    folder = F.regexp_extract(processed_file, r"(run_date=[^/]*/base=[^/]*/chunk=[^/]*)/[^/]*$", 1)
    return F.concat(F.lit(f"{PATH_PREFIX}/"), folder, F.lit(f"/{schemas.RATES_FILE}"))


def export_flat(spark: SparkSession, docs: DataFrame, zone: str, load_ts: dt.datetime, scale: int = 18, strict: bool = False) -> DataFrame:
    """Write documents as NDJSON under ``zone`` and read the lines back.

    With ``strict`` the lines are loaded like any processed file (typed
    date, failing files left out); otherwise every non-empty line is
    returned with its date text as written and ``rate_field_present``.
    """
    write_lines(flat_lines(docs, load_ts, scale, strict), zone, FOLDERS)
    lines = read_files(spark, zone).select(
        source_path(F.col("file")).alias("source_path"), F.lit(0).alias("line_no"), "line"
    )
    if strict:
        return read_lines(lines, scale, path="source_path").rows
    fields = typed_fields(F.col("_doc"), scale)
    return lines.where(~is_blank(F.col("line"))).withColumn("_doc", parse_line(F.col("line"))).select(
        "source_path",
        fields["fx_date_text"].alias("fx_date"),
        *[fields[f].alias(f) for f in ("base", "symbol", "rate", "load_ts", "rate_field_present")],
    )


@dataclass
class SnapshotResult:
    mart: DataFrame
    staging_rows: int
    mart_rows: int


def snapshot_documents(landings: DataFrame, run_date: dt.date) -> DataFrame:
    """Parsed latest landings of the rates documents of one run date."""
    files = O.rates_files(landings.where(F.col("run_date") == F.lit(run_date)))
    return O.parse_documents(O.latest_landings(files))


def snapshot_mart(staging: DataFrame) -> DataFrame:
    """Mart of a snapshot staging: changes within these rows only."""
    return series.rate_changes(staging, change_type=schemas.SNAP_CHANGE).select(
        *schemas.KEY, "rate", "change_1d", "change_7d"
    )


def snapshot_staging(docs: DataFrame) -> DataFrame:
    """Typed rows of a snapshot without writing (documents that convert, null rates kept)."""
    rows = O.conform_rates(docs, scale=SNAP_SCALE)
    return rows.select(*schemas.KEY, "rate")


def snapshot_run(spark: SparkSession, landings: DataFrame, run_date: dt.date, lake: Lake, load_ts: dt.datetime | None = None) -> SnapshotResult:
    """Land, flatten, load and publish one run date; returns the mart as written."""
    D.enable_duplicate_keys(spark)
    load_ts = load_ts or load_time()
    files = O.rates_files(landings.where(F.col("run_date") == F.lit(run_date)))
    latest = O.latest_landings(files)
    land_raw(latest, lake.raw_zone)
    docs = O.parse_documents(latest)
    loaded = export_flat(spark, docs, lake.processed_zone, load_ts, SNAP_SCALE, strict=True)
    staging = loaded.select(*schemas.KEY, "rate", "load_ts")
    layers.replace(staging, lake.staging)
    staging = spark.read.parquet(lake.staging)
    built = snapshot_mart(staging).withColumn("load_ts", F.lit(load_ts))
    layers.replace(built, lake.mart, partition_by=["fx_date"], sort_by=["base", "symbol"])
    mart = spark.read.parquet(lake.mart)
    counts = staging.agg(F.count(F.lit(1))).first()[0], mart.agg(F.count(F.lit(1))).first()[0]
    return SnapshotResult(mart.select(*schemas.KEY, "rate", "change_1d", "change_7d"), int(counts[0]), int(counts[1]))


@dataclass
class ProcessedLoad:
    mart: DataFrame
    failed_files: DataFrame
    staging_rows: int
    mart_rows: int


def processed_lines(ndjson: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Lines of the processed zone, of one run date when given."""
    if run_date is None:
        return ndjson
    return ndjson.where(run_date_of(F.col("file_path")) == F.lit(run_date))


def load_processed(spark: SparkSession, lines: DataFrame, lake: Lake, scale: int = SNAP_SCALE, load_ts: dt.datetime | None = None) -> ProcessedLoad:
    """Replace staging with the readable files of ``lines`` and rebuild the mart."""
    load_ts = load_ts or load_time()
    loaded = read_lines(lines, scale)
    staging = loaded.rows.select(F.col("file_path").alias("source_path"), *schemas.KEY, "rate", "load_ts")
    layers.replace(staging, lake.staging)
    staging = spark.read.parquet(lake.staging)
    changes = series.rate_changes(
        staging, change_type=schemas.SNAP_CHANGE if scale == SNAP_SCALE else schemas.CHANGE
    )
    built = changes.select("source_path", *schemas.KEY, "rate", "change_1d", "change_7d", F.lit(load_ts).alias("load_ts"))
    layers.replace(built, lake.mart, partition_by=["fx_date"], sort_by=["base", "symbol"])
    mart = spark.read.parquet(lake.mart)
    n_staging = staging.agg(F.count(F.lit(1))).first()[0]
    n_mart = mart.agg(F.count(F.lit(1))).first()[0]
    out = mart.select("source_path", *schemas.KEY, "rate", "change_1d", "change_7d")
    return ProcessedLoad(out, loaded.failed_files, int(n_staging), int(n_mart))
