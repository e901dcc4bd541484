"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from carelake.session import checkpoint_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several jobs read, and read it back.

    It is computed once, and a lost executor does not bring its lineage back.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
