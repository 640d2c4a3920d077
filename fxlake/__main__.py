"""Command line: run one pipeline job over a folder of input tables.

    spark-submit -m fxlake replay   --tables DIR --lake DIR
    spark-submit -m fxlake daily    --tables DIR --lake DIR [--run-date D]
    spark-submit -m fxlake snapshot --tables DIR --lake DIR [--run-date D]
    spark-submit -m fxlake transform --tables DIR --lake DIR [--sql FILE]
    spark-submit -m fxlake gate     --tables DIR
    spark-submit -m fxlake fetch    --lake DIR --url TEMPLATE --bases EUR,USD [--run-date D]
    spark-submit -m fxlake load-file --tables DIR --lake DIR [--path FILE]

``--tables`` holds ``fx_payloads`` (for the transform and the gate,
``fx_staging`` and ``fx_mart``); ``--lake`` is the folder the job writes its
layer tables to; ``--sql`` is the query that the transform applies.  ``fetch`` asks the service at ``--url``, in
which {start}, {end} and {base} are filled in, for the last days of each base, and fails at its end if a base gave no
answer.  ``load-file`` loads one landed file again, the newest by default, over what later runs have loaded.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fxlake.clock import load_time
from fxlake.lake import Lake
from fxlake.operators import documents as O
from fxlake.operators import quality
from fxlake.plans import documents as docs_plan
from fxlake.plans import jobs
from fxlake.plans import snapshot as snap
from fxlake.plans.daily import fetch_to_mart
from fxlake.plans import staging as staging_plan
from fxlake.plans.incremental import IncrementalLoader
from fxlake.plans.transform import read_sql
from fxlake.sources.rates_service import http_transport


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fxlake")
    parser.add_argument("job", choices=["replay", "daily", "snapshot", "transform", "gate", "fetch", "load-file"])
    parser.add_argument("--tables")
    parser.add_argument("--lake")
    parser.add_argument("--run-date", type=dt.date.fromisoformat)
    parser.add_argument("--sql")
    parser.add_argument("--url")
    parser.add_argument("--bases")
    parser.add_argument("--path")
    args = parser.parse_args(argv)
    needed = ("url", "bases", "lake") if args.job == "fetch" else ("tables",)
    if missing := [f"--{name}" for name in needed if not getattr(args, name)]:
        parser.error(f"this job needs {', '.join(missing)}")
    spark = SparkSession.builder.appName(f"fxlake-{args.job}").getOrCreate()

    if args.job == "gate":
        gate = staging_plan.quality_gate(spark, args.tables)
        gate.show()
        quality.enforce_gate(gate)
        return 0

    if not args.lake:
        parser.error("--lake is required for this job")
    lake = Lake(args.lake)
    if args.job == "fetch":
        run_date = args.run_date or load_time().date()
        run = fetch_to_mart(spark, lake, args.bases.split(","), run_date, http_transport(args.url))
        run.outcomes.show()
        run.raise_on_failure()
        return 0
    if args.job == "load-file":
        landing = jobs.raw_file_landing(spark, args.tables, args.path)
        IncrementalLoader(spark, lake).load(landing, load_time(), override=True).written.groupBy("action").count().show()
        return 0
    if args.job == "transform":
        sql_text = read_sql(args.sql) if args.sql else None
        jobs.sql_transform_run(spark, args.tables, sql_text, lake).groupBy("refreshed").count().show()
        return 0

    landings = docs_plan.landings(spark, args.tables)
    run_date = args.run_date or docs_plan.default_run_date(spark, args.tables)
    if args.job == "snapshot":
        result = snap.snapshot_run(spark, landings, run_date, lake)
        print(f"staging rows: {result.staging_rows}, mart rows: {result.mart_rows}")
        return 0

    rates = O.latest_landings(O.rates_files(landings))
    if args.job == "daily":
        rates = rates.where(F.col("run_date") == F.lit(run_date))
    report = IncrementalLoader(spark, lake).load(rates, load_time())
    print(f"accepted documents: {report.accepted}, rejected: {report.rejected}")
    report.gate.show()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
