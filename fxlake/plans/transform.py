"""Run a user-supplied SQL file over the layer tables and publish the result.

The layer tables are registered as temporary views (``stg_fx_rates``,
``mart_fx_daily`` and, when given, ``raw_fx``), the file's single query runs
in Spark SQL with named parameters, and its rows are merged into the mart:
keys in the result take its values, other mart rows stay.  The query must
return the mart's key, ``rate``, ``change_1d`` and ``change_7d``.
"""

from __future__ import annotations

from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fxlake import schemas
from fxlake.operators import merge

MART_COLUMNS = (*schemas.KEY, "rate", "change_1d", "change_7d")


class MissingSqlFile(FileNotFoundError):
    """Raised when the SQL file to apply does not exist."""


def read_sql(path: str | Path) -> str:
    p = Path(path)
    if not p.is_file():
        raise MissingSqlFile(str(p))
    return p.read_text(encoding="utf-8")


def builtin_mart_sql() -> str:
    """The shipped transform: 1- and 7-row changes of every staging row."""
    return (resources.files("fxlake.plans") / "transforms" / "mart_changes.sql").read_text(encoding="utf-8")


def apply_sql(
    spark: SparkSession,
    sql_text: str,
    staging: DataFrame,
    mart: DataFrame,
    raw_log: DataFrame | None = None,
    args: dict | None = None,
) -> DataFrame:
    """The mart after merging the result of ``sql_text`` over the layer views."""
    staging.createOrReplaceTempView("stg_fx_rates")
    mart.createOrReplaceTempView("mart_fx_daily")
    if raw_log is not None:
        raw_log.createOrReplaceTempView("raw_fx")
    result = spark.sql(sql_text, args=args or {})
    missing = [c for c in MART_COLUMNS if c not in result.columns]
    if missing:
        raise ValueError(f"the transform must return {list(MART_COLUMNS)}; missing {missing}")
    typed = result.select(
        *schemas.KEY,
        result["rate"].cast(schemas.RATE).alias("rate"),
        result["change_1d"].cast(schemas.CHANGE).alias("change_1d"),
        result["change_7d"].cast(schemas.CHANGE).alias("change_7d"),
    )
    return merge.upsert_mart(mart, typed)
