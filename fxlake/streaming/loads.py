"""Streaming loads over arriving landings, processed files and staging rows.

Sources are folders of Parquet files that grow as data lands; each new file
is read once, in modification-time order, and the file checkpoint records
which were processed.  No watermark is set: a late landing is a revision to
apply, never an event to drop.

Every sink is a ``foreachBatch`` function that is safe to run twice for the
same batch id, because Structured Streaming may replay the last micro-batch
after a failure: appends skip batch ids already recorded, and upserts give
the same tables when repeated.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.clock import load_time
from fxlake import schemas
from fxlake.functions import documents as D
from fxlake.lake import Lake
from fxlake.operators import documents as O
from fxlake.operators import merge, quality
from fxlake.plans.incremental import IncrementalLoader
from fxlake.sinks import layers
from fxlake.sources.ndjson import read_lines

LANDINGS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("base", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
])

NDJSON_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def arriving(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _run(stream: DataFrame, sink, checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(sink)
        .start()
    )
    query.awaitTermination()


class LandingStreamLoad:
    """Incremental load of arriving landings, one micro-batch at a time."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake
        self.loader = IncrementalLoader(spark, lake, enforce_gate=False)
        D.enable_duplicate_keys(spark)

    @property
    def checkpoint(self) -> str:
        return self.lake.table("_checkpoints/landings")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Load the rates files of one micro-batch; every landing is a document."""
        rates = O.rates_files(batch)
        self.loader.load(rates, load_time(), batch_id=batch_id)

    def run(self, landing_folder: str, files_per_batch: int = 1) -> None:
        """Process every file landed so far, then stop (resumable)."""
        _run(arriving(self.spark, landing_folder, LANDINGS, files_per_batch), self.process, self.checkpoint)

    def result(self) -> DataFrame:
        """Staging keys with their mart changes and winning landing."""
        mart = self.loader.mart().select(*schemas.KEY, "change_1d", "change_7d")
        return self.loader.staging().join(mart, list(schemas.KEY), "left").select(
            *schemas.KEY, "rate", "change_1d", "change_7d", "payload_id"
        )

    def raw_log(self) -> DataFrame:
        return self.loader.raw_log()


def payload_status_counts(spark: SparkSession, landing_folder: str, lake: Lake, files_per_batch: int = 1) -> DataFrame:
    """Running counts of landings per validation status, kept in the state store."""
    D.enable_duplicate_keys(spark)
    counts = O.validate_payloads(arriving(spark, landing_folder, LANDINGS, files_per_batch)).groupBy(
        "status"
    ).agg(F.count(F.lit(1)).alias("n_files"))
    target = lake.table("status_counts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    _run(counts, sink, lake.table("_checkpoints/status"), mode="complete")
    return spark.read.parquet(target)


class NdjsonStreamLoad:
    """Append arriving processed files to staging, each file whole."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append the files of one micro-batch; a replay replaces its own partition."""
        loaded = read_lines(batch)
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        for df, path in (
            (loaded.rows.select("file_path", "line_no", *schemas.STAGING.fieldNames(), tag), self.lake.staging),
            (loaded.failed_files.select("*", tag), self.lake.quarantine),
        ):
            df.write.partitionBy("batch_id").mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(path)

    def run(self, folder: str, files_per_batch: int = 1) -> None:
        _run(arriving(self.spark, folder, NDJSON_LINES, files_per_batch), self.process,
             self.lake.table("_checkpoints/ndjson"))

    def staging(self) -> DataFrame:
        schema = T.StructType(
            [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType())]
            + schemas.STAGING.fields
            + [T.StructField("batch_id", T.LongType())]
        )
        return layers.read_or_empty(self.spark, self.lake.staging, schema).drop("batch_id")

    def failed_files(self) -> DataFrame:
        return self.spark.read.parquet(self.lake.quarantine).drop("batch_id")


def quality_counts(spark: SparkSession, folder: str, lake: Lake, files_per_batch: int = 1) -> DataFrame:
    """Staging quality counts kept current while staging rows stream in.

    The state store keeps one aggregate per exact key (nulls grouping
    together) across micro-batches.  Each batch writes its updated keys to its
    own partition, which a replay replaces, so no batch touches what earlier
    ones wrote.  The four checks are totals over the newest row of each key.
    """
    stream = arriving(spark, folder, schemas.STAGING, files_per_batch)
    per_key = stream.groupBy(*schemas.KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(
            sum((F.col(c).isNull().cast("bigint") for c in ("base", "symbol", "rate")), F.col("fx_date").isNull().cast("bigint"))
        ).alias("null_cells"),
        F.count_if(F.col("rate") <= 0).alias("nonpositive"),
        F.count_if(quality.bad_symbol(F.col("symbol"))).alias("bad_symbols"),
    )
    target = lake.table("key_counts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.partitionBy("batch_id").mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)

    _run(per_key, sink, lake.table("_checkpoints/quality"), mode="update")
    counts = ["n_rows", "null_cells", "nonpositive", "bad_symbols"]
    keyed = merge.latest_by(spark.read.parquet(target), schemas.KEY, ["batch_id"], counts)
    totals = keyed.agg(
        F.sum("null_cells").cast("bigint").alias("not_null"),
        F.coalesce(F.sum("nonpositive"), F.lit(0)).cast("bigint").alias("rate_positive"),
        F.coalesce(F.sum("bad_symbols"), F.lit(0)).cast("bigint").alias("symbol_format"),
        F.count_if(F.col("n_rows") > 1).cast("bigint").alias("duplicate_keys"),
    )
    rows = totals.unpivot([], ["not_null", "rate_positive", "symbol_format", "duplicate_keys"], "rule", "observed")
    return rows.select("rule", "observed", F.coalesce(F.col("observed") == 0, F.lit(False)).alias("passed"))
