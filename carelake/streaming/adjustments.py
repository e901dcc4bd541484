"""Applying voids and price corrections as adjustment records stream in.

Each micro-batch is joined to the accepted claim keys (a static table) and reduced to
one row per claim: whether a void arrived, and the winning correction -- highest
release, then highest amount, NULL lowest.  A batch only adds its own rows.  Since
``bool_or`` and ``max`` do not care about order, the rows of all batches merge into the
same state however late records arrive, and a batch that is repeated after a stop
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.columns import all_not_null
from carelake.schema import KEY4
from carelake.sources.batches import BatchTables, new_run
from carelake.streaming.sources import parquet_stream

ADJUSTMENT_SCHEMA = T.StructType(
    [
        T.StructField("dcn", T.StringType()),
        T.StructField("service_line_nbr", T.StringType()),
        T.StructField("recipient_id", T.StringType()),
        T.StructField("adjudicated_dt", T.DateType()),
        T.StructField("corrected_net_liability_amt", T.DecimalType(13, 2)),
        T.StructField("delta_net_liability_amt", T.DecimalType(13, 2)),
        T.StructField("void_ind", T.StringType()),
        T.StructField("release_num", T.IntegerType()),
    ]
)
TABLE = "claim_adjustments"


def adjustment_state(adjustments: DataFrame, claim_keys: DataFrame) -> DataFrame:
    """Per adjusted claim: voided, correction_release, adjusted_price_amt."""
    matched = adjustments.filter(all_not_null(KEY4)).join(claim_keys.select(*KEY4), KEY4)
    is_correction = F.col("void_ind") == ""
    agg = matched.groupBy(*KEY4).agg(
        F.bool_or(F.upper("void_ind") == "Y").alias("voided"),
        F.max(F.when(is_correction, F.struct("release_num", "corrected_net_liability_amt"))).alias("_w"),
    )
    return agg.select(
        *KEY4,
        "voided",
        F.col("_w.release_num").alias("correction_release"),
        F.col("_w.corrected_net_liability_amt").alias("adjusted_price_amt"),
    )


def append_state(tables: BatchTables, claim_keys: DataFrame, adjustments: DataFrame, batch: int) -> None:
    """Store what one micro-batch says about its claims, once."""
    if batch not in tables.finished():
        run = new_run()
        tables.append(TABLE, adjustment_state(adjustments, claim_keys), batch, run)
        tables.finish(batch, run)


def current_state(tables: BatchTables) -> DataFrame:
    """The state of every adjusted claim from all batches together."""
    winner = F.when(F.col("correction_release").isNotNull(), F.struct("correction_release", "adjusted_price_amt"))
    merged = tables.rows(TABLE).groupBy(*KEY4).agg(F.bool_or("voided").alias("voided"), F.max(winner).alias("winner"))
    return merged.select(*KEY4, "voided", "winner.correction_release", "winner.adjusted_price_amt")


def start_adjustment_stream(
    spark: SparkSession,
    adjustments_path: str,
    claim_keys: DataFrame,
    tables: BatchTables,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    source = parquet_stream(spark, adjustments_path, ADJUSTMENT_SCHEMA, files_per_batch)
    writer = source.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, number: append_state(tables, claim_keys, batch, number)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
