"""Newline-delimited JSON files of flat observations.

Spark's JSON writer drops null fields and cuts timestamps to milliseconds by
default; both are overridden so that every field and microsecond survives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.sinks.layers import write_partitioned

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT}


def write_ndjson(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write one JSON object per row, each line ending in a newline."""
    writer = (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def json_line(*fields: Column) -> Column:
    """One JSON object of ``fields`` with nulls written and microsecond times."""
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def write_lines(lines: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write the ``value`` text column, one file per partition folder.

    Rows are shuffled by the folder columns so each folder (one source
    document) is written by one task as one file; every line, the last one
    included, ends in a newline.
    """
    write_partitioned(lines, path, partition_by, fmt="text", only_present=True)
