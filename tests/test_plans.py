"""Physical plans: shuffles, pushdown and where Python runs."""

import re

from fxlake.plans import documents, staging


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_changes_shares_one_window(spark, folders):
    plan = plan_text(staging.rate_changes(spark, folders["sf0.001"]))
    assert plan.count("Window [") == 1
    # the dedupe and the window share one shuffle by pair
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_trailing_window_filter_reaches_the_scan(spark, folders):
    plan = plan_text(staging.trailing_window(spark, folders["sf0.001"]))
    assert "PushedFilters: [IsNotNull(fx_date), GreaterThanOrEqual(fx_date" in plan


def test_scans_read_only_needed_columns(spark, folders):
    plan = plan_text(staging.null_profile(spark, folders["sf0.001"]))
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "load_ts" not in read_schema


def test_document_queries_parse_once_and_run_no_python(spark, folders):
    for df in (documents.conform_rates(spark, folders["sf0.001"]), documents.latest_per_key(spark, folders["sf0.001"])):
        plan = plan_text(df)
        assert plan.count("parseJson") == 1
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_last_writer_aggregates_partially_before_shuffle(spark, folders):
    plan = plan_text(documents.latest_per_key(spark, folders["sf0.001"]))
    assert "partial_max_by" in plan


def test_series_gaps_split_long_series_over_the_full_key(spark, folders):
    plan = plan_text(staging.series_gaps(spark, folders["sf0.001"]))
    # no per-pair window: the calendar meets the rows on (fx_date, base, symbol)
    assert "Window [" not in plan
    assert "Generate explode(sequence(" in plan
    assert "PythonUDF" not in plan
