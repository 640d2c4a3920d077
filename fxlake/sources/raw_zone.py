"""Read the raw zone: whole files as documents, with path and modification time.

Two layouts are read the same way: plain object files
(``.../run_date=D/base=B/chunk=NNN/fx_rates.json``) and the folders that
:func:`fxlake.sinks.raw_zone.land_raw` writes (``.../file=fx_rates.json/part-*``).
The logical path of a document is rebuilt from either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.operators.documents import file_name, path_segment


def _logical_path(physical, root: str):
    rel = F.regexp_replace(physical, r"^.*?/(run_date=)", "$1")
    folder = F.regexp_extract(rel, r"^(.*)/file=([^/]*)/[^/]*$", 1)
    name = F.regexp_extract(rel, r"^(.*)/file=([^/]*)/[^/]*$", 2)
    return F.when(name != "", F.concat(F.lit(f"{root.rstrip('/')}/"), folder, F.lit("/"), name)).otherwise(
        F.concat(F.lit(f"{root.rstrip('/')}/"), rel)
    )


def scan_raw(spark: SparkSession, zone: str, prefix: str = "raw/fx", name: str | None = schemas.RATES_FILE) -> DataFrame:
    """One row per rates file: ``file_path, run_date, base, payload, file_mtime``.

    Files are listed recursively and read whole (``wholetext``), so a
    pretty-printed document stays one row.  ``file_path`` is reported under
    ``prefix``; files whose name is not ``name`` (notes, markers) are skipped,
    unless ``name`` is None.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(zone, wholetext=True)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_physical"),
            F.col("_metadata.file_modification_time").alias("file_mtime"),
        )
    )
    path = _logical_path(F.col("_physical"), prefix)
    written_by_sink = F.col("_physical").contains("/file=")
    payload = F.when(written_by_sink, F.regexp_replace("value", r"\n\z", "")).otherwise(F.col("value"))
    docs = raw.select(path.alias("file_path"), payload.alias("payload"), "file_mtime")
    if name is not None:
        docs = docs.where(file_name(F.col("file_path")) == name)
    return docs.select(
        "file_path",
        F.to_date(path_segment(F.col("file_path"), "run_date")).alias("run_date"),
        path_segment(F.col("file_path"), "base").alias("base"),
        "payload",
        "file_mtime",
    )


class NoRawFile(RuntimeError):
    """Raised when the raw zone holds no rates file."""


def latest_raw_file(files: DataFrame) -> DataFrame:
    """The file with the greatest ``file_mtime``, ties to the greatest path.

    A top-1 aggregate (no sort of the listing).  Raises :class:`NoRawFile`
    when ``files`` is empty; only the one winning row reaches the driver.
    """
    cols = [c for c in ("file_path", "payload_id", "file_mtime") if c in files.columns]
    top = files.agg(F.max_by(F.struct(*cols), F.struct("file_mtime", "file_path")).alias("t")).select("t.*")
    if top.where(F.col("file_path").isNotNull()).limit(1).count() == 0:
        raise NoRawFile("the raw zone holds no rates file")
    return top
