"""The published mart after a merge, and the loader's clean-up and checks."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from fxlake import schemas
from fxlake.lake import Lake
from fxlake.operators import quality
from fxlake.plans import staging
from fxlake.plans.incremental import IncrementalLoader
from fxlake.sinks import layers
from fxlake.sources.raw_zone import NoRawFile, latest_raw_file
from tests.compare import assert_same, spark_rows

OLD, NEW = dt.datetime(2025, 1, 10), dt.datetime(2025, 2, 10)
DAYS = [dt.date(2025, 1, d) for d in (6, 7, 8)]


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def row(day, symbol, rate):
    return day, "EUR", symbol, Decimal(rate), None, None


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_upsert_mart_returns_what_it_wrote(spark, folders, name):
    lake = Lake.fresh(spark, "upsert-mart-test")
    got = staging.upsert_mart(spark, folders[name], lake).drop("refreshed")
    written = layers.read_or_empty(spark, lake.mart, schemas.MART).select(*got.columns)
    assert_same(spark_rows(got), spark_rows(written))


def _landing(payload):
    return (1, "raw/fx/run_date=2025-01-08/base=EUR/chunk=000/fx_rates.json", payload, OLD)


COLUMNS = "payload_id long, file_path string, payload string, file_mtime timestamp"


def test_load_leaves_only_its_report_behind(spark):
    lake = Lake.fresh(spark, "clean-load")
    rates = '{"base": "EUR", "rates": {"2025-01-07": {"USD": 1.1}, "2025-01-08": {"USD": 1.2}}}'  # made up
    report = IncrementalLoader(spark, lake).load(spark.createDataFrame([_landing(rates)], COLUMNS), NEW)
    assert (report.accepted, report.rejected, report.written.count()) == (1, 0, 2)
    assert [name.split("-")[0] for name in os.listdir(lake.table("_scratch"))] == ["written"]


def test_gate_fails_a_load_of_bad_rates(spark):
    rates = '{"base": "EUR", "rates": {"2025-01-07": {"USD": -1.1}}}'  # made up
    loader = IncrementalLoader(spark, Lake.fresh(spark, "bad-load"))
    with pytest.raises(quality.QualityGateFailed, match="rate_positive"):
        loader.load(spark.createDataFrame([_landing(rates)], COLUMNS), NEW)


def test_gate_fails_on_empty_tables(spark):
    with pytest.raises(quality.QualityGateFailed, match="not_null"):
        quality.enforce_gate(quality.quality_gate(spark.createDataFrame([], schemas.STAGING), spark.createDataFrame([], schemas.MART)))


def test_newest_file_of_an_empty_zone(spark):
    with pytest.raises(NoRawFile):
        latest_raw_file(spark.createDataFrame([], "file_path string, payload_id long, file_mtime timestamp"))
