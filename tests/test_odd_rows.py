"""Edge cases on small rows built here; every document and line is made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.functions import documents as D
from fxlake.operators import documents as O
from fxlake.operators import quality, series
from fxlake.sources.ndjson import read_lines

PAYLOADS = [
    (1, '{"base": "EUR", "rates": {"2025-01-0'),
    (2, ""),
    (3, "not json at all"),
    (4, "[1, 2]"),
    (5, '{"base": 0, "rates": {"2025-01-02": {"USD": 1}}}'),
    (6, '{"base": "", "rates": {"2025-01-02": {"USD": 1}}}'),
    (7, '{"base": "EUR"}'),
    (8, '{"base": "EUR", "rates": [1]}'),
    (9, '{"base": "EUR", "rates": {}}'),
    (10, '{"base": "EUR", "rates": {"2025-01-02": 5}}'),
    (11, '{"base": "EUR", "rates": {"2025-01-02": {}}}'),
    (12, '{"base": "EUR", "rates": {"2025-01-02": {"USD": 1.1, "USD": 1.2}, "2025-01-03": 7}}'),
    (13, '{"base": "eur", "rates": {"2025-01-02": {"JPY": 5.9e-05, "GBP": "0.85", "CHF": null}}}'),
    (14, '{"base": "EUR", "rates": {"2025-11-31": {"USD": 1.0}}}'),
    (15, '{"base": "EUR", "rates": {"2025-01-02": {"USD": "n/a"}}}'),
    (16, '{"base": "EUR", "rates": {"2025-01-02": {"USD": true}}}'),
]


def _docs(spark):
    D.enable_duplicate_keys(spark)
    df = spark.createDataFrame(PAYLOADS, "payload_id bigint, payload string")
    return O.parse_documents(df)


def test_statuses(spark):
    D.enable_duplicate_keys(spark)
    got = dict(O.validate_payloads(spark.createDataFrame(PAYLOADS, "payload_id bigint, payload string")).collect())
    assert [got[i] for i in range(1, 17)] == (
        ["bad_json"] * 3 + ["bad_base"] * 3 + ["bad_rates"] * 3 + ["no_rows"] * 2 + ["ok"] * 5
    )


def test_flatten_skips_non_object_days_and_keeps_last_repeat(spark):
    rows = {(r.payload_id, r.fx_date_text, r.symbol): r.rate_text for r in O.flatten_rates(_docs(spark)).collect()}
    assert rows[(12, "2025-01-02", "USD")] == "1.2"
    assert not any(k[0] == 12 and k[1] == "2025-01-03" for k in rows)
    assert Decimal(rows[(13, "2025-01-02", "JPY")]) == Decimal("0.000059")
    assert rows[(13, "2025-01-02", "GBP")] == "0.85"
    assert rows[(13, "2025-01-02", "CHF")] is None


def test_conform_rejects_whole_documents(spark):
    docs = _docs(spark)
    conformed = {r.payload_id for r in O.conform_rates(docs).collect()}
    assert conformed == {12, 13}
    failed = {r.payload_id for r in docs.where("status = 'ok' and not converts").collect()}
    assert failed == {14, 15, 16}
    reasons = dict(O.enforce_constraints(docs).select("payload_id", "reason").collect())
    assert reasons == {12: None, 13: "null", 14: "conform", 15: "conform", 16: "conform"}


def test_ndjson_reader_fails_files_whole(spark):
    lines = [
        ("good", 1, '{"fx_date": "2025-01-02", "base": "EUR", "symbol": "USD", "rate": 1.5, "load_ts": "2025-01-02T03:04:05.123456+00:00"}'),
        ("good", 2, '{"fx_date": "2025-01-03", "base": "EUR", "symbol": "USD", "rate": "1.25", "load_ts": "2025-01-03T03:04:05+00:00", "extra": 1}'),
        ("good", 3, '{"fx_date": "2025-01-06", "base": "EUR", "symbol": "USD\\n", "rate": null}'),
        ("good", 4, ""),
        ("bad_rate", 1, '{"fx_date": "2025-01-02", "base": "EUR", "symbol": "USD", "rate": "n/a"}'),
        ("bad_date", 1, '{"fx_date": "2025-02-30", "base": "EUR", "symbol": "USD", "rate": 1}'),
        ("not_object", 1, "[1]"),
        ("no_offset", 1, '{"fx_date": "2025-01-02", "load_ts": "2025-01-02T03:04:05"}'),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    load = read_lines(df)
    rows = sorted(load.rows.collect(), key=lambda r: r.line_no)
    assert [r.file_path for r in rows] == ["good"] * 3
    assert rows[0].load_ts == dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    assert rows[1].rate == Decimal("1.25")
    assert rows[2].symbol == "USD\n" and rows[2].rate is None and rows[2].load_ts is None
    assert {r.file_path for r in load.failed_files.collect()} == {"bad_rate", "bad_date", "not_object", "no_offset"}


def test_changes_are_exact_and_count_rows_not_days(spark):
    rows = [
        (dt.date(2025, 1, 2), "EUR", "USD", Decimal("1")),
        (dt.date(2025, 1, 3), "EUR", "USD", Decimal("1.000000004")),
        (dt.date(2025, 1, 6), "EUR", "USD", Decimal("1.5")),
        (dt.date(2025, 1, 2), "EUR", "usd", Decimal("2")),
    ]
    df = spark.createDataFrame(rows, "fx_date date, base string, symbol string, rate decimal(37,18)")
    out = {(r.fx_date, r.symbol): r.change_1d for r in series.rate_changes(df).collect()}
    assert out[(dt.date(2025, 1, 3), "USD")] == Decimal("0.000000004")
    assert out[(dt.date(2025, 1, 6), "USD")] == Decimal("0.499999996")
    assert out[(dt.date(2025, 1, 2), "usd")] is None


def test_symbol_rule_rejects_trailing_newline_and_non_ascii(spark):
    symbols = [("USD",), ("USD\n",), ("usd",), ("US",), ("ÄBC",), (None,)]
    df = spark.createDataFrame(symbols, "symbol string").withColumn("rate", F.lit(1))
    assert quality.check_symbol_format(df.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STAGING.fields if f.name != "symbol"], "symbol")).first().observed == 4


def test_series_gaps_tell_holidays_from_lost_rows(spark):
    # Two made-up pairs: Wed 2025-01-01 is absent from both (holiday), Fri 2025-01-03
    # is absent from USD only (lost); the weekend between is never a gap.  JPY ends
    # early, so later USD gaps are tallied over the pairs whose span covers them.
    d = dt.date
    rows = [
        (d(2024, 12, 31), "EUR", "USD", Decimal("1.1")),
        (d(2025, 1, 2), "EUR", "USD", None),
        (d(2025, 1, 7), "EUR", "USD", Decimal("1.2")),
        (d(2024, 12, 31), "EUR", "JPY", Decimal("160")),
        (d(2025, 1, 2), "EUR", "JPY", Decimal("161")),
        (d(2025, 1, 3), "EUR", "JPY", Decimal("162")),
        (None, "EUR", "JPY", Decimal("1")),
        (d(2025, 1, 6), None, "JPY", Decimal("1")),
    ]
    df = spark.createDataFrame(rows, "fx_date date, base string, symbol string, rate decimal(37,18)")
    got = {(r.symbol, r.fx_date): (r.weekday, r.pairs_missing, r.pairs_spanning, r.gap_kind)
           for r in series.series_gaps(df).collect()}
    assert got == {
        ("USD", d(2025, 1, 1)): ("Wed", 2, 2, "holiday"),
        ("JPY", d(2025, 1, 1)): ("Wed", 2, 2, "holiday"),
        ("USD", d(2025, 1, 3)): ("Fri", 1, 2, "lost"),
        ("USD", d(2025, 1, 6)): ("Mon", 1, 1, "holiday"),
    }
