"""Per-pair time-series operators: changes, trailing window, boards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fxlake import schemas


def rate_changes(
    df: DataFrame,
    lags: Sequence[int] = (1, 7),
    change_type: DataType = schemas.CHANGE,
    names: Sequence[str] | None = None,
    rate: str = "rate",
) -> DataFrame:
    """Add ``change_<n>d`` = rate minus the rate ``n`` rows earlier in its pair.

    Rows, not calendar days: gaps are skipped and never filled, and the first
    ``n`` rows of a series get NULL.  Series are ``(base, symbol)`` compared
    exactly (NULL groups with NULL), ordered by ``fx_date`` with NULL first.
    All lags share one window, so the plan has one shuffle and one sort.
    """
    w = Window.partitionBy(*schemas.PAIR).orderBy(F.col("fx_date").asc_nulls_first())
    names = names or [f"change_{n}d" for n in lags]
    out = df
    for n, name in zip(lags, names):
        out = out.withColumn(name, (F.col(rate) - F.lag(rate, n).over(w)).cast(change_type))
    return out


def trailing_window(df: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """Rows with ``as_of - days <= fx_date <= as_of``; a pushed-down filter."""
    start = as_of - dt.timedelta(days=days)
    return df.where(F.col("fx_date").between(F.lit(start), F.lit(as_of)))


def latest_per_pair(changes: DataFrame) -> DataFrame:
    """Each pair's row with the greatest ``fx_date`` (the current rates board).

    ``max_by`` aggregates partially before the shuffle, so a pair with a
    long series sends one row per map task, not its whole history.
    """
    last = F.max_by(F.struct("fx_date", "rate", "change_1d", "change_7d"), F.col("fx_date"))
    return (
        changes.where(F.col("fx_date").isNotNull())
        .groupBy(*schemas.PAIR).agg(last.alias("_last"))
        .select(*schemas.PAIR, "_last.fx_date", "_last.rate", "_last.change_1d", "_last.change_7d")
    )


def series_coverage(rows: DataFrame) -> DataFrame:
    """First and last date, observations and null rates per pair."""
    return rows.groupBy(*schemas.PAIR).agg(
        F.min("fx_date").alias("first_date"),
        F.max("fx_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("rate").isNull()).alias("n_null_rates"),
    )


def change_inconsistencies(mart: DataFrame) -> DataFrame:
    """Mart rows whose stored changes differ from its own rates, null-safe."""
    expected = rate_changes(mart, names=["expected_1d", "expected_7d"])
    agrees = F.col("change_1d").eqNullSafe(F.col("expected_1d")) & F.col("change_7d").eqNullSafe(
        F.col("expected_7d")
    )
    return expected.where(~agrees).select(
        *schemas.KEY, "change_1d", "expected_1d", "change_7d", "expected_7d"
    )


def series_gaps(rows: DataFrame) -> DataFrame:
    """Weekdays missing inside each pair's series, each told holiday or lost.

    A pair's calendar is every Monday to Friday from its first to its last
    date; the calendar days it has no row for are its gaps.  The calendar is
    generated from one span row per pair and matched to the rows on the full
    key, so a pair with a long series is spread over many tasks instead of
    one.  A gap is a ``holiday`` when no pair whose span covers that date has
    a row for it (nothing was published that day), and ``lost`` when other
    pairs have one.  The per-date tallies hold one row per calendar day.
    """
    observed = rows.select(*schemas.KEY).where(
        " and ".join(f"{k} is not null" for k in schemas.KEY)
    ).withColumn("_seen", F.lit(True))
    spans = observed.groupBy(*schemas.PAIR).agg(
        F.min("fx_date").alias("_first"), F.max("fx_date").alias("_last")
    )
    calendar = spans.select(
        *schemas.PAIR, F.explode(F.sequence("_first", "_last")).alias("fx_date")
    ).where(~F.dayofweek("fx_date").isin(1, 7))
    marked = calendar.join(observed, list(schemas.KEY), "left").withColumn(
        "_missing", F.col("_seen").isNull()
    )
    per_date = marked.groupBy("fx_date").agg(
        F.count_if("_missing").alias("pairs_missing"),
        F.count(F.lit(1)).alias("pairs_spanning"),
    )
    gaps = marked.where("_missing").select(*schemas.KEY)
    return gaps.join(per_date, "fx_date").select(
        *schemas.PAIR,
        "fx_date",
        F.date_format("fx_date", "EEE").alias("weekday"),
        "pairs_missing",
        "pairs_spanning",
        F.when(F.col("pairs_missing") == F.col("pairs_spanning"), "holiday")
        .otherwise("lost")
        .alias("gap_kind"),
    )
