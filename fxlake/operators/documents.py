"""Validate, flatten and type raw rate documents.

Input is a DataFrame with one row per landed file (``payload_id``,
``file_path``, ``payload``, ``file_mtime``, ...).  Every function here is
narrow except :func:`latest_landings`, which shuffles once by file path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.functions import documents as D


def file_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.element_at(F.split(path, "/"), -1)


def path_segment(path: Column, name: str) -> Column:
    """Value of a ``name=value`` folder in a path, NULL when absent."""
    return F.nullif(F.regexp_extract(path, rf"(?:^|/){name}=([^/]*)/", 1), F.lit(""))


def parse_documents(landings: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed view of each document.

    Adds ``doc_base`` (the document's own base), ``status`` (first failing
    validation rule or 'ok'), ``days`` (map day -> map symbol -> rate text,
    NULL for a day that is no object), ``converts`` (every observation has a
    real date and a decimal-or-null rate), ``has_null_rate`` and
    ``dates_unique`` (no two day keys give the same date).
    """
    doc = landings.withColumn("_doc", D.parse(F.col(payload)))
    doc = doc.withColumn("_rates", D.rates_map(F.col("_doc")))
    doc = doc.withColumn("days", D.day_texts(F.col("_doc")))
    days = F.col("days")
    non_empty = F.filter(F.map_entries(days), lambda e: F.coalesce(F.size(e["value"]) > 0, F.lit(False)))
    dates = F.transform(non_empty, lambda e: D.strict_date(e["key"]))
    return (
        doc.withColumn("doc_base", F.try_variant_get(F.col("_doc"), "$.base", "string"))
        .withColumn("status", D.status(F.col("_doc"), F.col("_rates"), days))
        .withColumn("converts", D.all_values_convert(days))
        .withColumn("has_null_rate", D.has_null_rate(days))
        .withColumn("dates_unique", F.size(F.array_distinct(dates)) == F.size(dates))
        .drop("_doc", "_rates")
    )


def validate_payloads(landings: DataFrame) -> DataFrame:
    """``(payload_id, status)`` for every landed file, stray files included."""
    return parse_documents(landings.select("payload_id", "payload")).select("payload_id", "status")


def rates_files(landings: DataFrame) -> DataFrame:
    """Landings whose file name is the rates document name."""
    return landings.where(file_name(F.col("file_path")) == schemas.RATES_FILE)


def latest_landings(landings: DataFrame) -> DataFrame:
    """Each path's latest landing: greatest ``file_mtime``, then ``payload_id``.

    The winner is picked on the narrow columns alone (partial aggregation,
    one row per path and task), and the wide payloads are then kept by a
    semi-join, so document texts are never sorted.
    """
    winners = landings.groupBy("file_path").agg(
        F.max_by("payload_id", F.struct("file_mtime", "payload_id")).alias("payload_id")
    )
    return landings.join(winners.select("payload_id"), "payload_id", "left_semi")


def landing_order() -> list[Column]:
    """Load order of landings: modification time, then landing id."""
    return [F.col("file_mtime"), F.col("payload_id")]


def rejection_reason(docs: DataFrame) -> Column:
    """Why the incremental load rejects a parsed document, NULL if accepted.

    A status other than 'ok' comes first; then 'conform' (a date or rate that
    does not convert), 'null' (a null rate) and 'duplicate_key'.
    """
    return (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(~F.col("converts"), "conform")
        .when(F.col("has_null_rate"), "null")
        .when(~F.col("dates_unique"), "duplicate_key")
    )


def enforce_constraints(docs: DataFrame) -> DataFrame:
    """``(payload_id, accepted, reason)`` for every document with status 'ok'.

    Each document is checked alone and before anything is written: reason is
    'conform', 'null' or 'duplicate_key', or NULL when it is accepted.
    """
    return (
        docs.where(F.col("status") == "ok")
        .withColumn("reason", rejection_reason(docs))
        .select("payload_id", F.col("reason").isNull().alias("accepted"), "reason")
    )


def accepted_documents(docs: DataFrame) -> DataFrame:
    """Parsed documents that the incremental load accepts whole."""
    return docs.where(rejection_reason(docs).isNull())


def flatten_rates(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per observation of each document with status 'ok'.

    Columns: the ``keep`` columns, ``payload_id``, ``fx_date_text``, ``base``
    (the document's own), ``symbol`` and ``rate_text``.  A day that is no
    object is skipped; other days of the document stay.

    The status test sits inside the exploded expression rather than in a
    filter: a filter would be pushed below the parse and evaluate it once
    per reference, while the projection parses each document once.
    """
    days = docs.select(
        *keep, "payload_id", F.col("doc_base").alias("base"),
        F.explode(F.when(F.col("status") == "ok", F.col("days"))).alias("fx_date_text", "_day"),
    )
    return days.select(
        *keep, "payload_id", "fx_date_text", "base",
        F.explode("_day").alias("symbol", "rate_text"),
    )


def conform_rates(docs: DataFrame, *keep: str, scale: int = 18) -> DataFrame:
    """Typed observations of documents whose values all convert.

    ``fx_date`` is a real date and ``rate`` an exact decimal with ``scale``
    fractional digits; a null rate stays null.  A document with any value
    that does not convert yields no row at all (see :func:`conform_failures`).
    """
    ok = docs.withColumn("status", F.when(F.col("converts"), F.col("status")))
    flat = flatten_rates(ok, *keep)
    return flat.select(
        *keep, "payload_id",
        D.strict_date(F.col("fx_date_text")).alias("fx_date"),
        "base", "symbol",
        D.exact_decimal(F.col("rate_text"), scale).alias("rate"),
    )


def conform_failures(docs: DataFrame) -> DataFrame:
    """Documents with status 'ok' that hold a value which does not convert."""
    return docs.where((F.col("status") == "ok") & ~F.col("converts")).select("payload_id", "file_path")


def document_row_counts(docs: DataFrame) -> DataFrame:
    """Observations, non-empty days and null rates per document with status 'ok'."""
    non_empty = F.filter(F.map_values("days"), lambda d: F.coalesce(F.size(d) > 0, F.lit(False)))
    return docs.where(F.col("status") == "ok").select(
        "payload_id",
        F.aggregate(non_empty, F.lit(0).cast("bigint"), lambda acc, d: acc + F.size(d)).alias("n_rows"),
        F.size(non_empty).cast("bigint").alias("n_days"),
        F.aggregate(
            non_empty, F.lit(0).cast("bigint"),
            lambda acc, d: acc + F.size(F.filter(F.map_values(d), lambda t: t.isNull())),
        ).alias("n_null_rates"),
    )
