"""Parquet tables that grow batch by batch, where each batch counts once.

A batch is a release, or a micro-batch of a stream.  Its rows go to partitions of
their own, named after the batch and the run that wrote them.  A run's rows count
once the small table ``finished`` names it, so a run that stopped half-way leaves
nothing behind that readers see, and its batch is simply written again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run() -> str:
    return f"run-{uuid.uuid4().hex}"


class BatchTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def finished(self) -> dict[int, str]:
        """The run that completed each batch."""
        try:
            rows = self.spark.read.schema("batch long, run string").parquet(f"{self.folder}/finished").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["batch"]: r["run"] for r in sorted(rows)}

    def rows(self, table: str, runs: list[str] | None = None) -> DataFrame:
        """Rows of finished runs (or of the given ones), each with its ``batch``."""
        runs = list(self.finished().values()) if runs is None else runs
        return self.spark.read.parquet(f"{self.folder}/{table}").where(F.col("run").isin(runs)).drop("run")

    def append(self, table: str, rows: DataFrame, batch: int, run: str) -> None:
        """Write a partition of its own, which gives a table its columns even when there are no rows."""
        rows.write.parquet(f"{self.folder}/{table}/batch={batch}/run={run}")

    def finish(self, batch: int, run: str) -> None:
        done = self.spark.createDataFrame([(batch, run)], "batch long, run string")
        done.coalesce(1).write.mode("append").parquet(f"{self.folder}/finished")
