"""Property tests: round trips, order independence of batching, telescoping changes.

All generated rows and documents are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.lake import Lake
from fxlake.plans import staging as staging_plan
from fxlake.plans.incremental import IncrementalLoader
from fxlake.sinks.ndjson import TIMESTAMP_FORMAT, write_ndjson
from tests import brute
from tests.compare import assert_same, norm, spark_rows

SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=6))
rates = st.one_of(st.none(), st.decimals(min_value=Decimal("-1e6"), max_value=Decimal("1e6"), places=18, allow_nan=False))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2030, 12, 31)))
stamps = st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1))
staging_rows = st.lists(st.tuples(dates, texts, texts, rates, stamps), min_size=1, max_size=40)


@SETTINGS
@given(rows=staging_rows)
def test_ndjson_round_trip_keeps_every_value(spark, rows):
    df = spark.createDataFrame(rows, schemas.STAGING)
    path = Lake.fresh(spark, "prop-ndjson").processed_zone
    write_ndjson(df, path)
    back = spark.read.schema(schemas.STAGING).option("mode", "FAILFAST").option(
        "timestampFormat", TIMESTAMP_FORMAT
    ).json(path)
    assert_same(spark_rows(back), [tuple(norm(v) for v in r) for r in rows])


symbols = st.sampled_from(["USD", "JPY", "GBP", "usd"])
days = st.dates(min_value=dt.date(2025, 1, 1), max_value=dt.date(2025, 1, 20)).map(lambda d: d.isoformat())
values = st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("999"), places=4, allow_nan=False)
documents = st.lists(
    st.tuples(st.sampled_from(["EUR", "USD"]), st.dictionaries(days, st.dictionaries(symbols, values, min_size=1), min_size=1)),
    min_size=1,
    max_size=6,
)


def _landings(spark, docs):
    rows = []
    for i, (base, rates_) in enumerate(docs):
        payload = json.dumps({"base": base, "rates": {d: {s: str(v) for s, v in m.items()} for d, m in rates_.items()}})
        rows.append((i + 1, f"raw/fx/run_date=2025-01-21/base={base}/chunk={i:03d}/fx_rates.json", payload,
                     dt.datetime(2025, 1, 21) + dt.timedelta(minutes=i)))
    return rows


@SETTINGS
@given(docs=documents, split=st.integers(min_value=0, max_value=6))
def test_loading_in_batches_equals_one_by_one(spark, docs, split):
    rows = _landings(spark, docs)
    df = spark.createDataFrame(rows, "payload_id bigint, file_path string, payload string, file_mtime timestamp")
    loader = IncrementalLoader(spark, Lake.fresh(spark, "prop-batches"), enforce_gate=False)
    loader.load(df.where(F.col("payload_id") <= split), dt.datetime(2026, 1, 1))
    loader.load(df.where(F.col("payload_id") > split), dt.datetime(2026, 1, 2))
    loader.load(df.where(F.col("payload_id") > split), dt.datetime(2026, 1, 3))
    staged = brute.load_in_order([
        {"payload_id": p, "file_path": f, "payload": t, "file_mtime": m} for p, f, t, m in rows
    ])
    expected = [(*k, norm(v[0].quantize(Decimal(1).scaleb(-18))), v[1]) for k, v in staged.items()]
    got = spark_rows(loader.staging().select("fx_date", "base", "symbol", "rate", "payload_id"))
    assert_same(got, expected)


def test_one_day_changes_telescope_to_last_minus_first(spark, folders):
    changes = staging_plan.rate_changes(spark, folders["sf0.01"])
    series = changes.groupBy("base", "symbol").agg(
        F.sum("change_1d").alias("total"),
        F.max_by("rate", "fx_date").alias("last"),
        F.min_by("rate", "fx_date").alias("first"),
        F.count_if(F.col("rate").isNull()).alias("nulls"),
    ).where("nulls = 0 and total is not null")
    bad = series.where(F.col("total") != F.col("last") - F.col("first"))
    assert series.count() > 0 and bad.count() == 0
