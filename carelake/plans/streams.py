"""Streaming jobs over a folder of tables, run to completion.

Each job starts its stream with an ``availableNow`` trigger, which processes
everything present and stops, then reads the committed result.  Checkpoints
and tables live in a new folder under the shared one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.staging import accepted_headers
from carelake.schema import KEY4
from carelake.session import checkpoint_dir
from carelake.sources.batches import BatchTables
from carelake.streaming import adjustments as adj_stream
from carelake.streaming import main_claims as header_stream
from carelake.tables import Warehouse

INCOMING_RELEASE = 36


def new_tables(spark: SparkSession) -> BatchTables:
    return BatchTables(spark, f"{checkpoint_dir(spark).rstrip('/')}/streamed-{uuid.uuid4().hex}")


def stream_main_claims(spark: SparkSession, root: str, release: int = INCOMING_RELEASE) -> DataFrame:
    """Header records that the continuous ingest of the feed lines appends to the raw table."""
    tables, loaded = new_tables(spark), Warehouse(spark, root).claim_headers
    query = header_stream.start_header_ingest(
        spark, f"{root}/feed_lines.parquet", loaded, tables, f"{tables.folder}/progress", release
    )
    query.awaitTermination()
    cols = [
        "dcn", "service_line_nbr", "rejection_status_cd", "recipient_id", "adjudicated_dt", "service_from_dt",
        "service_thru_dt", "catg_of_service_cd", "record_id_cd", "provider_id", "encounter_price_amt",
        "net_liability_amt", "release_num",
    ]
    appended = tables.rows(header_stream.TABLE) if tables.finished() else loaded.limit(0)
    return appended.select(*cols)


def stream_claim_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Current void and correction state of staged claims after streaming all adjustments."""
    tables = new_tables(spark)
    keys = accepted_headers(Warehouse(spark, root).claim_headers).select(*KEY4)
    query = adj_stream.start_adjustment_stream(
        spark, f"{root}/adjustments.parquet", keys, tables, f"{tables.folder}/progress"
    )
    query.awaitTermination()
    if not tables.finished():
        return adj_stream.adjustment_state(Warehouse(spark, root).adjustments.limit(0), keys)
    return adj_stream.current_state(tables)
