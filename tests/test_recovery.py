"""Jobs over the files of both zones, against the plain-Python model in tests/brute.py."""

import datetime as dt
from itertools import groupby

import pytest

from fxlake.plans import jobs
from fxlake.sources.raw_zone import NoRawFile
from tests import brute
from tests.compare import assert_same, norm, spark_rows

FOLDERS = ["odd", "sf0.001"]


def loaded_files(folder):
    """(zone, path, rows, bytes) of each file that loads, in load order, rows as (key, rate)."""
    lines = sorted(brute.read(folder, "fx_ndjson"), key=lambda r: (r["file_path"], r["line_no"]))
    for path, group in groupby(lines, key=lambda r: r["file_path"]):
        group = list(group)
        typed = [brute.read_line(r["line"]) for r in group if r["line"].strip()]
        if all(t is not None and None not in (t["fx_date"], t["base"], t["symbol"], t["rate"]) for t in typed):
            yield "processed", path, [((t["fx_date"], t["base"], t["symbol"]), t["rate"]) for t in typed], sum(len(r["line"].encode()) + 1 for r in group)
    landings = brute.latest_landings(brute.rates_files(brute.read(folder, "fx_payloads")))
    for r in sorted(landings, key=lambda r: (r["file_mtime"], r["payload_id"])):
        rows = brute.accepted(r)
        if rows is not None:
            yield "raw", r["file_path"], [(tuple(x[:3]), x[3]) for x in rows], len(r["payload"].encode())


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, folders):
    folder = f"{folders['odd'].removesuffix('odd')}{request.param}"
    files = list(loaded_files(folder))
    current = {key: (rate, zone, path) for zone, path, rows, _ in files for key, rate in rows}
    return folder, files, current


def test_load_one_raw_file(spark, case):
    folder, _, _ = case
    held = {tuple(r[:3]): norm(r[3]) for r in jobs.staging_plan.dedupe_staging(spark, folder).collect()}
    landings = brute.latest_landings(brute.rates_files(brute.read(folder, "fx_payloads")))
    loads = [r for r in landings if brute.accepted(r)]
    for landing, path in ((max(landings, key=lambda r: (r["file_mtime"], r["file_path"])), None), (min(loads, key=lambda r: r["run_date"]),) * 2):
        expected = [(*k, norm(rate), held.get(tuple(k)), "update" if tuple(k) in held else "insert") for *k, rate in brute.accepted(landing) or []]
        assert_same(spark_rows(jobs.load_raw_file(spark, folder, path and path["file_path"])), expected)
    with pytest.raises(NoRawFile):
        jobs.load_raw_file(spark, folder, "raw/fx/none/fx_rates.json")
