"""End-to-end jobs against the plain-Python model in tests/brute.py."""

import re

import pytest
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.clock import load_time
from fxlake.lake import Lake
from fxlake.plans import jobs, staging
from fxlake.plans.incremental import IncrementalLoader
from fxlake.plans.transform import MissingSqlFile, read_sql
from tests import brute
from tests.compare import assert_same, norm, spark_rows

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module")
def payloads(folders):
    return {name: brute.read(folders[name], "fx_payloads") for name in FOLDERS}


@pytest.fixture(scope="module")
def ndjson(folders):
    return {name: brute.read(folders[name], "fx_ndjson") for name in FOLDERS}


def _max_run_date(rows):
    return max(r["run_date"] for r in rows)


@pytest.mark.parametrize("name", FOLDERS)
def test_read_ndjson(spark, folders, ndjson, name):
    expected = [
        (r["file_path"], r["line_no"], r["fx_date"], r["base"], r["symbol"], norm(r["rate"]), r["load_ts"])
        for r in brute.read_files(ndjson[name])
    ]
    assert_same(spark_rows(jobs.read_ndjson(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_replace_staging_holds_one_run_date(spark, folders, ndjson, name):
    day = max(re.search(r"run_date=([0-9-]{10})", r["file_path"]).group(1) for r in ndjson[name])
    rows = [r for r in ndjson[name] if f"run_date={day}/" in r["file_path"]]
    expected = [
        (r["fx_date"], r["base"], r["symbol"], norm(r["rate"]), r["load_ts"]) for r in brute.read_files(rows)
    ]
    assert_same(spark_rows(jobs.replace_staging(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_snapshot_daily_run(spark, folders, payloads, name):
    day = _max_run_date(payloads[name])
    docs = brute.latest_landings(brute.rates_files([r for r in payloads[name] if r["run_date"] == day]))
    rows = {}
    for r in docs:
        st, doc = brute.judge(r["payload"])
        typed = brute.conform(doc, 9) if st == "ok" else None
        for date, base, symbol, rate in typed or []:
            rows[(date, base, symbol)] = rate
    ch = brute.changes(rows)
    expected = [(*k, norm(r), norm(c1), norm(c7)) for k, (r, c1, c7) in ch.items()]
    assert_same(spark_rows(jobs.snapshot_daily_run(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_export_flat_ndjson(spark, folders, payloads, name):
    expected = []
    for r in brute.latest_landings(brute.rates_files(payloads[name])):
        st, doc = brute.judge(r["payload"])
        if st != "ok":
            continue
        flat = brute.flatten(doc)
        for day, base, symbol, text in flat:
            expected.append((r["file_path"], day, base, symbol, norm(brute.to_decimal(text)), len(flat)))
    assert_same(spark_rows(jobs.export_flat_ndjson(spark, folders[name])), expected)


@pytest.mark.parametrize("name", ["odd"])
def test_write_ndjson_keeps_every_field(spark, folders, name):
    got = spark_rows(jobs.write_ndjson(spark, folders[name]))
    assert got and all(row[-1] is True for row in got)


@pytest.mark.parametrize("name", FOLDERS)
def test_land_raw_keeps_latest_landing_text(spark, folders, payloads, name):
    expected = [
        (r["file_path"], r["payload_id"], r["run_date"], r["base"], r["payload"])
        for r in brute.latest_landings(payloads[name])
    ]
    assert_same(spark_rows(jobs.land_raw(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_latest_raw_file(spark, folders, payloads, name):
    latest = brute.latest_landings(brute.rates_files(payloads[name]))
    top = max(latest, key=lambda r: (r["file_mtime"], r["file_path"]))
    assert_same(spark_rows(jobs.latest_raw_file(spark, folders[name])), [(top["file_path"], top["payload_id"], norm(top["file_mtime"]))])


@pytest.mark.parametrize("name", FOLDERS)
def test_quarantine_rejected_documents(spark, folders, payloads, name):
    expected = []
    for r in brute.rates_files(payloads[name]):
        st, doc = brute.judge(r["payload"])
        if st != "ok":
            reason = st
        else:
            rows = brute.conform(doc)
            reason = "conform" if rows is None else ("null" if any(x[3] is None for x in rows) else None)
        if reason is not None:
            expected.append((r["payload_id"], r["file_path"], reason, r["payload"]))
    assert_same(spark_rows(jobs.quarantine_rejected_documents(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_upsert_staging(spark, folders, payloads, name):
    target = {}
    for r in sorted(
        (r for r in brute.read(folders[name], "fx_staging") if r["fx_date"] and r["base"] is not None and r["symbol"] is not None),
        key=lambda r: (r["load_ts"], r["rate"] is not None, r["rate"] or 0),
    ):
        target[(r["fx_date"], r["base"], r["symbol"])] = r["rate"]
    day = _max_run_date(payloads[name])
    batch = brute.load_in_order(brute.latest_landings(brute.rates_files([r for r in payloads[name] if r["run_date"] == day])))
    merged = {k: (v, False) for k, v in target.items()}
    merged.update({k: (v[0], True) for k, v in batch.items()})
    expected = [(*k, norm(v), t) for k, (v, t) in merged.items()]
    assert_same(spark_rows(jobs.upsert_staging(spark, folders[name])), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_rerun_idempotence(spark, folders, payloads, name):
    rates = brute.latest_landings(brute.rates_files(payloads[name]))
    ok = [r for r in rates if brute.accepted(r) is not None]
    day = _max_run_date(payloads[name])
    keys = len(brute.load_in_order(rates))
    expected = [
        ("raw_log", len(ok), len(ok) + sum(r["run_date"] == day for r in ok)),
        ("staging", keys, keys),
        ("mart", keys, keys),
    ]
    assert_same(spark_rows(jobs.rerun_idempotence(spark, folders[name])), expected)


def test_loading_an_old_run_date_again_keeps_later_rates(spark, folders):
    rates = jobs._rates_landings(spark, folders["sf0.001"])
    loader = IncrementalLoader(spark, Lake.fresh(spark, "old-date"))
    loader.load(rates, load_time())
    columns = [*schemas.KEY, "rate", "payload_id"]
    before = spark_rows(loader.staging().select(*columns)), spark_rows(loader.mart().drop("load_ts"))
    days = sorted(r[0] for r in rates.select("run_date").distinct().collect())
    loader.load(rates.where(F.col("run_date") == F.lit(days[len(days) // 2])), load_time())
    assert_same(spark_rows(loader.staging().select(*columns)), before[0])
    assert_same(spark_rows(loader.mart().drop("load_ts")), before[1])


def test_transform_needs_its_sql_file(tmp_path):
    with pytest.raises(MissingSqlFile):
        read_sql(tmp_path / "none.sql")


@pytest.mark.parametrize("name", FOLDERS)
def test_compare_incremental_snapshot(spark, folders, payloads, name):
    day = _max_run_date(payloads[name])
    docs = brute.latest_landings(brute.rates_files([r for r in payloads[name] if r["run_date"] == day]))
    snap_rows = {}
    for r in docs:
        st, doc = brute.judge(r["payload"])
        for date, base, symbol, rate in (brute.conform(doc, 9) if st == "ok" else None) or []:
            snap_rows[(date, base, symbol)] = rate
    snap = brute.changes(snap_rows)
    staged = brute.load_in_order(brute.latest_landings(brute.rates_files(payloads[name])))
    incr = brute.changes({k: v[0] for k, v in staged.items()})
    expected = []
    for k, s in snap.items():
        i = incr.get(k, (None, None, None))
        if any(a != b for a, b in zip(s, i)):
            expected.append((*k, norm(s[0]), norm(i[0]), norm(s[1]), norm(i[1]), norm(s[2]), norm(i[2])))
    assert_same(spark_rows(jobs.compare_incremental_snapshot(spark, folders[name])), expected)


@pytest.mark.parametrize("name", ["odd"])
def test_sql_transform_run_equals_upsert_mart(spark, folders, name):
    assert_same(spark_rows(jobs.sql_transform_run(spark, folders[name])), spark_rows(staging.upsert_mart(spark, folders[name])))


@pytest.mark.parametrize("name", FOLDERS)
def test_ndjson_failed_files(spark, folders, ndjson, name):
    loaded = {r["file_path"] for r in brute.read_files(ndjson[name])}
    has_lines = {r["file_path"] for r in ndjson[name] if r["line"].strip()}
    got = {r[0] for r in spark_rows(jobs.ndjson_failed_files(spark, folders[name]))}
    assert got == has_lines - loaded
