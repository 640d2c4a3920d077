"""Parquet layer tables: append, full replace and partition-scoped replace.

Parquet tables have no transactions, so a partition-scoped replace first
materializes the new partitions under a scratch folder and only then
overwrites exactly those partitions of the table (dynamic partition
overwrite).  Reading and overwriting the same files in one plan is never done.

Partitioned Parquet writes are rebalanced by the partition columns: small
folders share a task, and a large one is split over several tasks and files,
each sorted.  Text files are written one to a folder.  Dynamic overwrite, which commits folder by folder,
is used only when the table already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema``."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def append(df: DataFrame, path: str) -> None:
    """Append rows; earlier files are never rewritten."""
    df.write.mode("append").parquet(path)


def _by_folder(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str], one_file: bool) -> DataFrame:
    if one_file:
        out = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    else:
        out = df.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    return out


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
    only_present: bool = False,
) -> None:
    """Write ``df`` into one folder per value of ``partition_by``.

    With ``only_present`` and an existing table, only the folders present in
    ``df`` are replaced; otherwise the whole table is.
    """
    writer = _by_folder(df, partition_by, sort_by, fmt == "text").write.mode("overwrite").partitionBy(*partition_by)
    if only_present and exists(df.sparkSession, path):
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.format(fmt).save(path)


def replace(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Replace the whole table (static overwrite).

    With ``partition_by``, the files of each partition folder are sorted by
    ``sort_by``.
    """
    if partition_by:
        write_partitioned(df, path, partition_by, sort_by)
        return
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    scratch: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite only the partitions present in ``df``.

    ``df`` may read the table at ``path``; it is then written to ``scratch``
    first, which cuts that lineage, and the table is overwritten from the
    copy.  A table that does not exist yet is written directly.
    """
    if exists(spark, path):
        df.write.mode("overwrite").parquet(scratch)
        df = spark.read.parquet(scratch)
    write_partitioned(df, path, partition_by, sort_by, only_present=True)
