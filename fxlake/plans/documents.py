"""Queries over landed raw documents (the ``fx_payloads`` table).

Every query here parses each document once into a Variant and works with
column expressions on it; the only shuffles are the groupings the questions
ask for (per path, per key, per run date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.functions import documents as D
from fxlake.operators import documents as O
from fxlake.operators import merge
from fxlake.plans.incremental import accepted_rows, judged_documents
from fxlake.sources.tables import read_table

LANDING_COLUMNS = ("payload_id", "file_path", "run_date", "base", "payload", "file_mtime")


def landings(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing of the raw zone, stray files and reruns included."""
    D.enable_duplicate_keys(spark)
    return read_table(spark, folder, schemas.PAYLOADS, *LANDING_COLUMNS)


def raw_zone_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rates documents as the raw zone holds them: each path's latest landing."""
    return O.latest_landings(O.rates_files(landings(spark, folder)))


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Validation status of every landing: bad_json, bad_base, bad_rates, no_rows or ok."""
    return O.validate_payloads(landings(spark, folder))


def flatten_rates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per observation (day member) of every valid document, values as text."""
    docs = O.parse_documents(landings(spark, folder).select("payload_id", "payload"))
    return O.flatten_rates(docs).select("payload_id", "fx_date_text", "base", "symbol", "rate_text")


def conform_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations of valid documents whose every value converts."""
    docs = O.parse_documents(landings(spark, folder).select("payload_id", "payload"))
    return O.conform_rates(docs).select("payload_id", "fx_date", "base", "symbol", "rate")


def conform_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Valid documents holding a date or rate that does not convert."""
    docs = O.parse_documents(landings(spark, folder).select("payload_id", "file_path", "payload"))
    return O.conform_failures(docs)


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each valid document whole: conform, null or duplicate_key."""
    docs = O.parse_documents(landings(spark, folder).select("payload_id", "payload"))
    return O.enforce_constraints(docs)


def payload_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files and UTF-8 bytes per run date and validation status."""
    docs = O.parse_documents(landings(spark, folder).select("payload_id", "run_date", "payload"))
    return docs.groupBy("run_date", "status").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.octet_length("payload")).cast("bigint").alias("n_bytes"),
    )


def document_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Observations, non-empty days and null rates of every valid document."""
    docs = O.parse_documents(landings(spark, folder).select("payload_id", "payload"))
    return O.document_row_counts(docs)


def rejected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every rates landing the incremental load rejects, with reason and text."""
    judged = judged_documents(O.rates_files(landings(spark, folder)))
    return judged.where(F.col("reason").isNotNull()).select("payload_id", "file_path", "reason", "payload")


def accepted_landing_rows(spark: SparkSession, folder: str, latest_only: bool) -> DataFrame:
    """Typed observations of accepted rates landings with their load order."""
    files = O.rates_files(landings(spark, folder))
    if latest_only:
        files = O.latest_landings(files)
    return accepted_rows(judged_documents(files))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key the rate of the last loaded accepted document, and that document."""
    rows = accepted_landing_rows(spark, folder, latest_only=True)
    return merge.latest_by(rows, schemas.KEY, ["file_mtime", "payload_id"], ["rate", "payload_id"])


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose rate was revised between accepted landings, first and last value."""
    rows = accepted_landing_rows(spark, folder, latest_only=False)
    return merge.revision_history(rows)


def utc_date(time: Column) -> Column:
    """The date of a time in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def landing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Days between run date and landing (UTC), and the landing's rank for its path."""
    files = O.rates_files(landings(spark, folder)).select("payload_id", "file_path", "run_date", "file_mtime")
    landed_on = utc_date(F.col("file_mtime"))
    w = Window.partitionBy("file_path").orderBy("file_mtime", "payload_id")
    return files.select(
        "payload_id",
        "file_path",
        "run_date",
        F.datediff(landed_on, "run_date").cast("int").alias("delay_days"),
        F.row_number().over(w).cast("int").alias("landing_no"),
    )


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One request per distinct (run date, base, range, symbols), smallest id kept."""
    req = read_table(spark, folder, schemas.REQUESTS)
    group = ["run_date", "base", "start_date", "end_date", "symbols"]
    return req.groupBy(*group).agg(
        F.min("request_id").alias("request_id"), F.count(F.lit(1)).alias("n_submitted")
    ).select("request_id", *group, "n_submitted")


def default_run_date(spark: SparkSession, folder: str) -> dt.date:
    """Greatest run date of the landings (one scalar)."""
    return landings(spark, folder).agg(F.max("run_date")).first()[0]
