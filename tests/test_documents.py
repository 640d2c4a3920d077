"""Document queries against the one-document-at-a-time model in tests/brute.py."""

from collections import Counter

import pytest

from fxlake.plans import documents, jobs
from tests import brute
from tests.compare import assert_same, spark_rows

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module")
def tables(folders):
    return {name: brute.read(folders[name], "fx_payloads") for name in FOLDERS}


@pytest.mark.parametrize("name", FOLDERS)
def test_validate_payloads(spark, folders, tables, name):
    expected = [(r["payload_id"], brute.judge(r["payload"])[0]) for r in tables[name]]
    assert_same(spark_rows(documents.validate_payloads(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_flatten_rates_values(spark, folders, tables, name):
    expected = []
    for r in tables[name]:
        st, doc = brute.judge(r["payload"])
        if st == "ok":
            for day, base, symbol, text in brute.flatten(doc):
                expected.append((r["payload_id"], day, base, symbol, brute.to_decimal(text)))
    got = [
        (p, d, b, s, brute.to_decimal(t))
        for p, d, b, s, t in spark_rows(documents.flatten_rates(spark, folders[name]))
    ]
    assert_same(got, expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_conform_rates(spark, folders, tables, name):
    expected = []
    for r in tables[name]:
        st, doc = brute.judge(r["payload"])
        rows = brute.conform(doc) if st == "ok" else None
        for date, base, symbol, rate in rows or []:
            expected.append((r["payload_id"], date, base, symbol, rate))
    assert_same(spark_rows(documents.conform_rates(spark, folders[name])), [tuple(_n(v) for v in e) for e in expected])


def _n(v):
    from tests.compare import norm

    return norm(v)


@pytest.mark.parametrize("name", FOLDERS)
def test_latest_per_key_equals_sequential_loading(spark, folders, tables, name):
    staged = brute.load_in_order(brute.latest_landings(brute.rates_files(tables[name])))
    expected = [(*k, _n(rate), pid) for k, (rate, pid) in staged.items()]
    assert_same(spark_rows(documents.latest_per_key(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_incremental_replay(spark, folders, tables, name):
    staged = brute.load_in_order(brute.latest_landings(brute.rates_files(tables[name])))
    ch = brute.changes({k: v[0] for k, v in staged.items()})
    expected = [(*k, _n(rate), _n(c1), _n(c7), staged[k][1]) for k, (rate, c1, c7) in ch.items()]
    assert_same(spark_rows(jobs.incremental_replay(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_incremental_daily_run(spark, folders, tables, name):
    rates = brute.latest_landings(brute.rates_files(tables[name]))
    day = max(r["run_date"] for r in tables[name])
    before = brute.load_in_order([r for r in rates if r["run_date"] < day])
    snapshot = dict(before)
    after = brute.load_in_order([r for r in rates if r["run_date"] == day], dict(before))
    written = set()
    for r in rates:
        if r["run_date"] == day and brute.accepted(r) is not None:
            written |= {row[:3] for row in brute.accepted(r)}
    expected = []
    for k in written:
        rate = after[k][0]
        if k in snapshot:
            expected.append((*k, _n(rate), "update", snapshot[k][0] != rate))
        else:
            expected.append((*k, _n(rate), "insert", False))
    assert_same(spark_rows(jobs.incremental_daily_run(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_enforce_constraints_and_quarantine(spark, folders, tables, name):
    expected = []
    for r in tables[name]:
        st, doc = brute.judge(r["payload"])
        if st != "ok":
            continue
        rows = brute.conform(doc)
        reason = "conform" if rows is None else ("null" if any(x[3] is None for x in rows) else None)
        expected.append((r["payload_id"], reason is None, reason))
    assert_same(spark_rows(documents.enforce_constraints(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_document_row_counts(spark, folders, tables, name):
    expected = []
    for r in tables[name]:
        st, doc = brute.judge(r["payload"])
        if st == "ok":
            flat = brute.flatten(doc)
            days = {d for d, *_ in flat}
            expected.append((r["payload_id"], len(flat), len(days), sum(t is None for *_, t in flat)))
    assert_same(spark_rows(documents.document_row_counts(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_payload_status_summary(spark, folders, tables, name):
    counts = Counter()
    sizes = Counter()
    for r in tables[name]:
        key = (r["run_date"], brute.judge(r["payload"])[0])
        counts[key] += 1
        sizes[key] += len(r["payload"].encode("utf-8"))
    expected = [(*k, counts[k], sizes[k]) for k in counts]
    assert_same(spark_rows(documents.payload_status_summary(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_revision_history(spark, folders, tables, name):
    versions = {}
    for r in sorted(brute.rates_files(tables[name]), key=lambda r: (r["file_mtime"], r["payload_id"])):
        rows = brute.accepted(r)
        for date, base, symbol, rate in rows or []:
            versions.setdefault((date, base, symbol), []).append(rate)
    expected = [
        (*k, len(v), len(set(v)), _n(v[0]), _n(v[-1])) for k, v in versions.items() if len(set(v)) >= 2
    ]
    assert_same(spark_rows(documents.revision_history(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_append_raw_log_ids_follow_load_order(spark, folders, tables, name):
    rates = brute.latest_landings(brute.rates_files(tables[name]))
    ok = sorted((r for r in rates if brute.accepted(r) is not None), key=lambda r: (r["file_mtime"], r["payload_id"]))
    expected = [(i + 1, r["file_path"], r["payload"], r["payload_id"]) for i, r in enumerate(ok)]
    assert_same(spark_rows(jobs.append_raw_log(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_incremental_mart_refresh_equals_full_recompute(spark, folders, name):
    from fxlake.lake import Lake
    from fxlake.operators import series
    from fxlake.plans.incremental import IncrementalLoader
    import datetime as dt
    from pyspark.sql import functions as F

    loader = IncrementalLoader(spark, Lake.fresh(spark, "refresh-test"))
    rates = jobs._rates_landings(spark, folders[name])
    dates = sorted(r[0] for r in rates.select("run_date").distinct().collect())
    cut = dates[len(dates) // 2]
    loader.load(rates.where(F.col("run_date") < F.lit(cut)), dt.datetime(2026, 1, 1))
    for day in dates[len(dates) // 2:][:3]:
        loader.load(rates.where(F.col("run_date") == F.lit(day)), dt.datetime(2026, 1, 2))
    expected = series.rate_changes(loader.staging().select("fx_date", "base", "symbol", "rate"))
    cols = ["fx_date", "base", "symbol", "rate", "change_1d", "change_7d"]
    assert_same(spark_rows(loader.mart().select(*cols)), spark_rows(expected.select(*cols)))


@pytest.mark.parametrize("name", FOLDERS)
def test_conform_failures(spark, folders, tables, name):
    expected = []
    for r in tables[name]:
        st, doc = brute.judge(r["payload"])
        if st == "ok" and brute.conform(doc) is None:
            expected.append((r["payload_id"], r["file_path"]))
    assert_same(spark_rows(documents.conform_failures(spark, folders[name])), expected)


def test_replayed_stream_batch_logs_each_landing_once(spark, folders, tables):
    import datetime as dt
    from fxlake.lake import Lake
    from fxlake.plans.incremental import IncrementalLoader

    rates = jobs._rates_landings(spark, folders["odd"])
    loader = IncrementalLoader(spark, Lake.fresh(spark, "replayed-batch"), enforce_gate=False)
    loader.load(rates, dt.datetime(2026, 1, 1), batch_id=0)
    loader.load(rates, dt.datetime(2026, 1, 2), batch_id=0)
    log = spark_rows(loader.raw_log().select("id", "payload_id"))
    ok = [r for r in brute.latest_landings(brute.rates_files(tables["odd"])) if brute.accepted(r) is not None]
    assert sorted(i for i, _ in log) == list(range(1, len(ok) + 1))
    assert len({p for _, p in log}) == len(ok)
