"""What reports and conversions need of a keyed rate table: one row per (fx_date, base, symbol), every rate above 0.

The rows of a pair are ordered by date in windows over the pair.  A pair has at most one row a day, which bounds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fxlake import schemas


def _series() -> WindowSpec:
    return Window.partitionBy(*schemas.PAIR).orderBy("fx_date")


def calendar_rates(rates: DataFrame) -> DataFrame:
    """A rate for every calendar day of each pair: the last one published, and its date as `rate_date`.

    Gaps of any length inside a pair's series are filled; nothing is carried past its last date.
    """
    until = F.coalesce(F.date_sub(F.lead("fx_date").over(_series()), 1), F.col("fx_date"))
    return rates.withColumn("_until", until).select(
        F.explode(F.sequence("fx_date", "_until")).alias("day"), *schemas.PAIR, "rate", "fx_date").select(
        F.col("day").alias("fx_date"), *schemas.PAIR, "rate", F.col("fx_date").alias("rate_date"))


def rebase_rates(rates: DataFrame, source: str, new: str) -> DataFrame:
    """The rates of base `source` in terms of the currency `new`, on the dates on which `source` quotes `new`.

    Every symbol's rate is divided by that of `new`; `source` itself has rate 1.  The other side of the
    join has one row per date.
    """
    quoted = rates.where((F.col("base") == source) & (F.col("symbol") != source)).select("fx_date", "symbol", F.col("rate").cast("double").alias("rate"))
    unit = quoted.where(F.col("symbol") == new).select("fx_date", F.col("rate").alias("_unit"))
    other = quoted.where(F.col("symbol") != new).join(unit, "fx_date")
    own = unit.select("fx_date", F.lit(source).alias("symbol"), F.lit(1.0).alias("rate"), "_unit")
    return other.unionByName(own).select("fx_date", F.lit(new).alias("base"), "symbol", (F.col("rate") / F.col("_unit")).alias("rate"))


def monthly_rates(rates: DataFrame) -> DataFrame:
    """Number, mean, least, greatest and last rate of each pair and month; only published days count."""
    return rates.groupBy(F.trunc("fx_date", "month").alias("month"), *schemas.PAIR).agg(
        F.count("*").alias("n_rates"),
        (F.sum("rate").cast("double") / F.count("*")).alias("avg_rate"),
        F.min("rate").alias("low_rate"), F.max("rate").alias("high_rate"),
        F.max_by("rate", "fx_date").alias("close_rate"), F.max("fx_date").alias("close_date"))


def suspect_rates(rates: DataFrame, times: float = 10) -> DataFrame:
    """Rates that moved more than `times` the pair's median move from the row before, such as slipped decimals.

    A move is the size of the logarithm of the quotient, so a jump up counts like the jump back down.
    """
    previous = F.lag("rate").over(_series())
    moves = rates.withColumn("previous_rate", previous).withColumn(
        "move", F.abs(F.log(F.col("rate").cast("double") / F.col("previous_rate").cast("double"))))
    typical = F.median("move").over(Window.partitionBy(*schemas.PAIR))
    return moves.withColumn("typical_move", typical).where(F.col("move") > times * F.col("typical_move")).select(
        *schemas.KEY, "rate", "previous_rate", "move", "typical_move")


def convert_amounts(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """`amounts` (currency, invoice_date, amount, ...) with `converted`, in the one base of `rates`.

    An amount is divided by the last rate of its currency published by its date.  Rates are looked up once for each
    currency and date that occur, so however many amounts share them, no task holds more than a currency's dates.
    Amounts without such a rate keep their row.
    """
    wanted = amounts.select(F.col("currency").alias("symbol"), F.col("invoice_date").alias("fx_date")).dropna().distinct()
    dated = rates.select("symbol", "fx_date", F.struct("fx_date", "rate").alias("quote"))
    timeline = dated.unionByName(wanted, allowMissingColumns=True)
    # on one day the published rate comes first
    until = Window.partitionBy("symbol").orderBy("fx_date", F.col("quote").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = timeline.withColumn("last", F.last("quote", ignorenulls=True).over(until)).where("quote is null").select(
        F.col("symbol").alias("currency"), F.col("fx_date").alias("invoice_date"), F.col("last.fx_date").alias("rate_date"), "last.rate")
    return amounts.join(found, ["currency", "invoice_date"], "left").withColumn(
        "converted", F.col("amount") / F.col("rate").cast("double"))
