"""Complete JSON values, column types, load times and large dates."""

import datetime as dt
import glob

import pandas as pd
from pyspark.sql import functions as F

from fxlake.clock import load_time
from fxlake.functions import documents as D
from fxlake.functions.ndjson import parse_line
from fxlake.plans import jobs
from fxlake.sinks import layers


def test_text_after_a_complete_value_is_not_json(spark):
    # made-up texts, damaged on purpose
    good = ['{"a": 1}', ' {"a": [1, 2]}\n', "[]", "null", '"x"', "1"]
    bad = ['{"a": 1} junk', '{"a": 1}{"a": 1}', '{"a": 1}]', '{"a": 1}, 2', '{"a": 1', "", "1, 2", '{},"end of document"', '{}],[']
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    for parse in (D.parse, parse_line):
        got = [r[0] for r in rows.select(parse(F.col("text")).isNotNull()).collect()]
        assert got == [True] * len(good) + [False] * len(bad)


def test_snapshot_rates_keep_their_whole_digits(spark, folders):
    for query in (jobs.snapshot_daily_run, jobs.load_processed_zone):
        assert dict(query(spark, folders["sf0.001"]).dtypes)["rate"] == "decimal(37,9)"


def test_load_time_is_the_same_instant_in_every_time_zone(spark):
    now = load_time()
    assert spark.range(1).select(F.unix_micros(F.lit(now))).first()[0] == round(now.timestamp() * 1e6)


def test_large_date_is_written_as_several_sorted_files(spark, tmp_path):
    rows = spark.range(200_000).select(
        F.lit(dt.date(2025, 1, 1)).alias("fx_date"), F.sha2(F.col("id").cast("string"), 256).alias("base"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        layers.replace(rows.repartition(8), str(tmp_path / "t"), ["fx_date"], ["base"])
    finally:
        spark.conf.set(size, before)
    files = glob.glob(str(tmp_path / "t/fx_date=2025-01-01/*.parquet"))
    assert len(files) > 1
    assert all(pd.read_parquet(f)["base"].is_monotonic_increasing for f in files)
