"""Data-quality rules over staging and the mart.

Each check yields one row ``(observed, passed)``; ``passed`` is true only
when ``observed`` equals 0, so a NULL observation (the null-cell total of an
empty table) fails.  :func:`quality_gate` evaluates all five with one scan of
each table plus one grouping for duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake import schemas

NULL_COLUMNS = ("fx_date", "base", "symbol", "rate")
RULES = ("not_null", "rate_positive", "symbol_format", "duplicate_keys", "rowcount_parity")


def bad_symbol(symbol: Column) -> Column:
    """True for a symbol that is not exactly three ASCII capitals.

    ``\\A`` and ``\\z`` anchor the whole string, so a trailing newline fails
    (``$`` would accept it).  NULL stays NULL.
    """
    return ~symbol.rlike(r"\A[A-Z]{3}\z")


def _null_sums() -> list[Column]:
    return [F.sum(F.col(c).isNull().cast("bigint")).alias(f"null_{c}") for c in NULL_COLUMNS]


def null_profile(staging: DataFrame) -> DataFrame:
    """Rows lacking each of date, base, symbol and rate; NULLs on no rows."""
    return staging.agg(*_null_sums())


def _verdict(observed: Column) -> list[Column]:
    return [observed.cast("bigint").alias("observed"), F.coalesce(observed == 0, F.lit(False)).alias("passed")]


def check_not_null(staging: DataFrame) -> DataFrame:
    """Null cells (not rows) over the four key and rate columns."""
    p = null_profile(staging)
    return p.select(*_verdict(sum((F.col(f"null_{c}") for c in NULL_COLUMNS[1:]), F.col("null_fx_date"))))


def check_rate_positive(staging: DataFrame) -> DataFrame:
    """Rows whose rate is zero or negative; NULL rates are not counted."""
    return staging.agg(F.count_if(F.col("rate") <= 0).alias("o")).select(*_verdict(F.col("o")))


def check_symbol_format(staging: DataFrame) -> DataFrame:
    """Rows whose non-null symbol is not three capitals A-Z."""
    return staging.agg(F.count_if(bad_symbol(F.col("symbol"))).alias("o")).select(*_verdict(F.col("o")))


def _duplicate_key_count(staging: DataFrame) -> DataFrame:
    return (
        staging.groupBy(*schemas.KEY).count().where("count > 1")
        .agg(F.count(F.lit(1)).alias("o"))
    )


def check_duplicate_keys(staging: DataFrame) -> DataFrame:
    """Keys (NULL grouping with NULL) that occur in more than one row."""
    return _duplicate_key_count(staging).select(*_verdict(F.col("o")))


def check_rowcount_parity(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Staging rows minus mart rows, signed."""
    sides = staging.select(F.lit(1).alias("side")).unionByName(mart.select(F.lit(-1).alias("side")))
    return sides.agg(F.coalesce(F.sum("side"), F.lit(0)).alias("o")).select(*_verdict(F.col("o")))


def quality_gate(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """The five checks as rows ``(rule, observed, passed)``.

    Staging and mart rows go through one aggregate: staging rows carry the
    per-row rule indicators and +1, mart rows carry NULL indicators and -1.
    """
    s = staging.select(
        *[F.col(c).isNull().cast("bigint").alias(f"n_{c}") for c in NULL_COLUMNS],
        (F.col("rate") <= 0).alias("nonpositive"),
        bad_symbol(F.col("symbol")).alias("badsym"),
        F.lit(1).alias("side"),
    )
    m = mart.select(F.lit(-1).alias("side"))
    both = s.unionByName(m, allowMissingColumns=True)
    stats = both.agg(
        sum((F.sum(f"n_{c}") for c in NULL_COLUMNS[1:]), F.sum("n_fx_date")).alias("not_null"),
        F.count_if("nonpositive").cast("bigint").alias("rate_positive"),
        F.count_if("badsym").cast("bigint").alias("symbol_format"),
        F.coalesce(F.sum("side"), F.lit(0)).cast("bigint").alias("rowcount_parity"),
    )
    four = stats.unpivot([], ["not_null", "rate_positive", "symbol_format", "rowcount_parity"], "rule", "observed")
    dup = _duplicate_key_count(staging).select(F.lit("duplicate_keys").alias("rule"), F.col("o").cast("bigint").alias("observed"))
    rows = four.unionByName(dup)
    return rows.select("rule", "observed", F.coalesce(F.col("observed") == 0, F.lit(False)).alias("passed"))


class QualityGateFailed(RuntimeError):
    """Raised by :func:`enforce_gate` when a check does not observe zero."""


def enforce_gate(gate: DataFrame) -> DataFrame:
    """Fail the run unless every check passed; returns the gate rows.

    Collects the five result rows only, never table data.
    """
    rows = gate.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise QualityGateFailed(
            "quality gate failed: " + ", ".join(f"{r['rule']}={r['observed']}" for r in failed)
        )
    return gate


def duplicate_key_report(staging: DataFrame) -> DataFrame:
    """Keys in more than one row, with row and distinct-rate counts and load span."""
    return (
        staging.groupBy(*schemas.KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("rate").alias("n_rates"),
            F.min("load_ts").alias("first_load_ts"),
            F.max("load_ts").alias("last_load_ts"),
        )
        .where("n_rows > 1")
    )


def tag_first_failure(staging: DataFrame) -> DataFrame:
    """Add ``rule``: the first rule a staging row breaks, NULL when clean.

    Duplicate keys are found by counting per key with partial aggregation and
    joining the counts back, so a hot key is combined on the map side rather
    than buffered whole in one window task; AQE splits a skewed join side.
    """
    counts = staging.groupBy(*schemas.KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    keyed = [F.col(k).isNotNull() for k in schemas.KEY]
    dup_keys = counts.where(keyed[0] & keyed[1] & keyed[2]).select(*schemas.KEY, F.lit(True).alias("_dup"))
    tagged = staging.join(dup_keys, list(schemas.KEY), "left")
    rule = (
        F.when(F.col("fx_date").isNull() | F.col("base").isNull() | F.col("symbol").isNull(), "null_key")
        .when(F.col("rate").isNull(), "null_rate")
        .when(F.col("rate") <= 0, "rate_not_positive")
        .when(bad_symbol(F.col("symbol")), "symbol_format")
        .when(F.col("_dup"), "duplicate_key")
    )
    return tagged.withColumn("rule", rule).drop("_dup")
