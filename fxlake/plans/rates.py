"""Reports on the keyed staging table: calendars, months, other base currencies, and rates to look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.operators import rates
from fxlake.plans.staging import dedupe_staging


def usable_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed staging rows whose rate is above 0."""
    return dedupe_staging(spark, folder).where("rate > 0")


def calendar_rates(spark: SparkSession, folder: str) -> DataFrame:
    """A rate for every pair and calendar day, the last one published."""
    return rates.calendar_rates(usable_rates(spark, folder))


def rebase_rates(spark: SparkSession, folder: str, source: str = "EUR", new: str = "USD") -> DataFrame:
    """Daily rates of a currency that was not fetched as base, from those of `source`."""
    return rates.rebase_rates(usable_rates(spark, folder), source, new)


def monthly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, least, greatest and closing rate of every pair and month."""
    return rates.monthly_rates(usable_rates(spark, folder))


def suspect_rates(spark: SparkSession, folder: str, times: float = 10) -> DataFrame:
    """Rates that jump far beyond their pair's usual daily move."""
    return rates.suspect_rates(usable_rates(spark, folder), times)
