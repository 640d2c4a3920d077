"""Queries over the staging table and the published mart.

Staging may hold repeated keys, null cells and dirty text; the keyed view
(``dedupe_staging``) is what a keyed staging table would hold.  All grouping
is by the exact key text, and every aggregate combines partially on the map
side before its shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.clock import load_time
from fxlake.lake import Lake
from fxlake.operators import merge, quality, series
from fxlake.sinks import layers
from fxlake.sinks.mart import merge_into_mart
from fxlake.sinks.ndjson import TIMESTAMP_FORMAT, write_ndjson
from fxlake.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, schemas.STAGING_TABLE, *schemas.STAGING.fieldNames())


def mart(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, schemas.MART_TABLE, *schemas.MART.fieldNames())


def dedupe_staging(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key: the latest load, ties to the greater rate."""
    return merge.dedupe_staging(staging(spark, folder))


def rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and its signed 1- and 7-observation move for every pair and day."""
    return series.rate_changes(dedupe_staging(spark, folder)).select(
        *schemas.KEY, "rate", "change_1d", "change_7d"
    )


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last date, observations and null rates of each pair's series."""
    return series.series_coverage(dedupe_staging(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays missing inside each pair's keyed series, each told holiday or lost."""
    return series.series_gaps(dedupe_staging(spark, folder))


def latest_rate_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The current rates board: each pair's last observation with its changes."""
    return series.latest_per_pair(rate_changes(spark, folder))


def trailing_window(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Staging rows dated in ``[as_of - days, as_of]``; the filter reaches the scan."""
    return series.trailing_window(staging(spark, folder), as_of, days)


def window_snapshot_changes(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 14
) -> DataFrame:
    """Changes counted only inside the look-back window, as the snapshot job sees them."""
    window = series.trailing_window(staging(spark, folder), as_of, days)
    keyed = merge.dedupe_staging(window)
    return series.rate_changes(keyed).select(*schemas.KEY, "rate", "change_1d", "change_7d")


def mart_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Published mart rows whose key no longer exists in staging."""
    return merge.mart_orphans(mart(spark, folder), staging(spark, folder))


def stale_mart_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows whose rate differs from the current keyed staging rate."""
    return merge.stale_mart_rows(mart(spark, folder), dedupe_staging(spark, folder))


def mart_change_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows whose stored changes disagree with the mart's own rates."""
    return series.change_inconsistencies(mart(spark, folder))


def upsert_mart(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Changes recomputed over keyed staging, merged into the mart of ``lake``; the mart as it then stands.

    Only the dates whose values change are written.  A lake without a mart starts with the published one, and
    every date of it is written once, already merged.
    """
    lake = lake or Lake.fresh(spark, "upsert-mart")
    source = series.rate_changes(dedupe_staging(spark, folder))
    if layers.exists(spark, lake.mart):
        return merge_into_mart(spark, source, lake, load_time())
    fresh = source.withColumn("load_ts", F.lit(load_time())).withColumn("refreshed", F.lit(True))
    merged = merge.upsert(mart(spark, folder).withColumn("refreshed", F.lit(False)), fresh)
    layers.replace(merged, lake.mart, partition_by=["fx_date"], sort_by=["base", "symbol"])
    return spark.read.schema(merged.schema).parquet(lake.mart).select(
        *schemas.KEY, "rate", "change_1d", "change_7d", "refreshed")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(staging(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(staging(spark, folder))


def check_rate_positive(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_rate_positive(staging(spark, folder))


def check_symbol_format(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_symbol_format(staging(spark, folder))


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_duplicate_keys(staging(spark, folder))


def check_rowcount_parity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_rowcount_parity(staging(spark, folder), mart(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The five checks as (rule, observed, passed); reports, does not raise."""
    return quality.quality_gate(staging(spark, folder), mart(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_report(staging(spark, folder))


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows held by the raw, processed, staging and mart layers."""
    layers_ = [
        ("raw", schemas.PAYLOADS),
        ("processed", schemas.NDJSON),
        ("staging", schemas.STAGING_TABLE),
        ("mart", schemas.MART_TABLE),
    ]
    counts = [
        read_table(spark, folder, table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("layer"), "row_count"
        )
        for name, table in layers_
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def quarantine_bad_rows(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Write clean rows and quarantined rows with their first failing rule.

    Returns the quarantined rows as read back from the written table.
    """
    lake = lake or Lake.fresh(spark, "quarantine-rows")
    tagged = quality.tag_first_failure(staging(spark, folder))
    scratch = lake.scratch("tagged")
    tagged.write.parquet(scratch)
    tagged = spark.read.parquet(scratch)
    tagged.where(F.col("rule").isNull()).drop("rule").write.mode("overwrite").parquet(lake.clean)
    tagged.where(F.col("rule").isNotNull()).write.mode("overwrite").parquet(lake.quarantine)
    return spark.read.parquet(lake.quarantine).select(*schemas.STAGING.fieldNames(), "rule")


def ndjson_roundtrip(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Staging written as NDJSON and read back with the staging schema."""
    lake = lake or Lake.fresh(spark, "ndjson-roundtrip")
    write_ndjson(staging(spark, folder), lake.processed_zone)
    return (
        spark.read.schema(schemas.STAGING)
        .option("mode", "FAILFAST")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(lake.processed_zone)
    )


def replace_mart(spark: SparkSession, folder: str, lake: Lake | None = None, load_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild the whole mart from staging as it stands, partitioned by date.

    Returns the mart read back from its files.
    """
    lake = lake or Lake.fresh(spark, "replace-mart")
    load_ts = load_ts or load_time()
    built = series.rate_changes(staging(spark, folder)).select(
        *schemas.KEY, "rate", "change_1d", "change_7d", F.lit(load_ts).alias("load_ts")
    )
    layers.replace(built, lake.mart, partition_by=["fx_date"], sort_by=["base", "symbol"])
    return layers.read_or_empty(spark, lake.mart, schemas.MART)
