"""Distributed, deterministic numbering of keys.

Surrogate keys must be dense enough not to collide (a 64-bit hash of
billions of claims will), stable across reruns, and increasing with the
release that first brought a key.  ``monotonically_increasing_id`` and
``zipWithIndex`` depend on partitioning, so neither is stable.

Here each key falls into a hash bucket; the number of keys per
(group, bucket) is a small aggregate whose running total gives every
bucket an offset, and a row number inside the bucket completes the key.
The result is a pure function of the key set: rerunning gives the same
numbers, and keys of a new, higher group never shift existing ones.  The
largest window partition is one bucket of one group, so raise ``buckets``
with the data (about two million keys per bucket is comfortable).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_keys(
    keys: DataFrame,
    group_col: str,
    key_cols: list[str],
    out_col: str = "pk",
    buckets: int = 4096,
    start: int = 1,
) -> DataFrame:
    """Give each row of ``keys`` (distinct on ``key_cols``) a dense bigint.

    Rows are numbered in (group, bucket, key) order starting at ``start``, so
    a lower ``group_col`` always gets lower numbers.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("int")
    with_bucket = keys.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per (group, bucket): bounded by groups x buckets, not by the data.
    running = Window.orderBy(group_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group_col,
        "_bucket",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
    )
    in_bucket = Window.partitionBy(group_col, "_bucket").orderBy(*key_cols)
    numbered = with_bucket.withColumn("_rn", F.row_number().over(in_bucket))
    return (
        numbered.join(offsets, [group_col, "_bucket"])
        .withColumn(out_col, (F.col("_offset") + F.col("_rn") + F.lit(start - 1)).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )
