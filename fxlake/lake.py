"""Folder layout of the layer tables one pipeline writes and reads.

A lake is a root folder on any Hadoop file system: the raw zone, the
processed NDJSON zone, the append-only raw log, keyed staging, the published
mart and the quarantine of rejected documents and rows live under it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from fxlake.sources.workspace import new_run_dir


@dataclass(frozen=True)
class Lake:
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Lake":
        """An empty lake in a new folder under the session's shared folder."""
        return cls(new_run_dir(spark, label))

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw_zone(self) -> str:
        return self.table("raw_zone")

    @property
    def processed_zone(self) -> str:
        return self.table("processed_zone")

    @property
    def raw_log(self) -> str:
        return self.table("raw_log")

    @property
    def staging(self) -> str:
        return self.table("staging")

    @property
    def mart(self) -> str:
        return self.table("mart")

    @property
    def quarantine(self) -> str:
        return self.table("quarantine")

    @property
    def clean(self) -> str:
        return self.table("clean")

    def scratch(self, label: str) -> str:
        """A new folder for intermediate results of one step."""
        return self.table(f"_scratch/{label}-{uuid.uuid4().hex[:10]}")

    @contextmanager
    def temporary(self, spark: SparkSession, label: str) -> Iterator[str]:
        """A new folder for intermediate results, removed with all it holds at the end of the block."""
        made = self.scratch(label)
        try:
            yield made
        finally:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
