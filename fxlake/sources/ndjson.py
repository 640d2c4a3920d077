"""Read processed-zone NDJSON against the fixed five-column staging schema.

Each file is one load: a file with any unreadable line contributes no rows
and is reported instead.  The verdict per file is an aggregate of one flag
per line, so a large file is combined on the map side, and the failed files
are removed with an anti-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions import ndjson as N
from fxlake.sources.workspace import materialise

FIELDS = ("fx_date", "base", "symbol", "rate", "load_ts")


@dataclass
class NdjsonLoad:
    rows: DataFrame
    failed_files: DataFrame


def read_lines(lines: DataFrame, scale: int = 18, path: str = "file_path") -> NdjsonLoad:
    """Type ``line`` of each row; ``lines`` holds ``path``, ``line_no`` and ``line``.

    Blank lines are skipped.  ``rows`` keeps ``path``, ``line_no`` and the five
    fields of files that load; ``failed_files`` lists the others with their
    number of bad lines.
    """
    kept = lines.where(~N.is_blank(F.col("line"))).withColumn("_doc", N.parse_line(F.col("line")))
    fields = N.typed_fields(F.col("_doc"), scale)
    typed = kept.select(
        path, "line_no", *[fields[f].alias(f) for f in FIELDS], fields["bad"].alias("_bad"),
        fields["rate_field_present"].alias("rate_field_present"),
    )
    # written once, so that the failed files and the rows share one parse
    typed = materialise(typed, "typed-lines")
    failed = typed.groupBy(path).agg(F.count_if("_bad").alias("bad_lines")).where("bad_lines > 0")
    rows = typed.join(failed.select(path), path, "left_anti").drop("_bad")
    return NdjsonLoad(rows, failed)


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every file under ``root`` as ``file``, ``line`` (recursive listing)."""
    return spark.read.option("recursiveFileLookup", "true").text(root).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def run_date_of(path) -> object:
    """Run date from a ``run_date=YYYY-MM-DD`` path segment."""
    return F.to_date(F.regexp_extract(path, r"run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
