"""Continuous ingest of claim header feed lines into the raw header table.

Lines arrive as files of ``(file_name, line_no, line)`` rows, in any order and batch
size.  Each micro-batch is parsed with the header layout, and its records are
appended unless the raw table has their natural key already, from earlier loads or
earlier batches.  Records with a NULL key part are all appended.  The stream holds
no state of its own: the raw table is what it remembers, and a batch that is repeated
after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.plans.loading import new_records
from carelake.sources.batches import BatchTables, new_run
from carelake.sources.fixed_width import parse_lines
from carelake.sources.layouts import MAIN_CLAIMS
from carelake.streaming.sources import parquet_stream

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
LOAD_KEY = list(MAIN_CLAIMS.unique_key)
TABLE = "claim_headers"


def append_headers(tables: BatchTables, loaded: DataFrame, lines: DataFrame, batch: int, release: int) -> None:
    """Append the new header records of one micro-batch.

    Of the raw table (``loaded`` and what the stream appended), only the days on
    which the batch's claims were adjudicated are read.
    """
    if batch in tables.finished():
        return
    records = parse_lines(lines.where(F.col("file_name") == MAIN_CLAIMS.feed_name), MAIN_CLAIMS, release, keep=())
    first, last = records.agg(F.min("adjudicated_dt"), F.max("adjudicated_dt")).first()
    known = loaded.select(*LOAD_KEY)
    if tables.finished():
        known = known.unionByName(tables.rows(TABLE).select(*LOAD_KEY))
    same_days = known.where(F.col("adjudicated_dt").between(F.lit(first), F.lit(last)))
    run = new_run()
    tables.append(TABLE, new_records(same_days, records, LOAD_KEY), batch, run)
    tables.finish(batch, run)


def start_header_ingest(
    spark: SparkSession,
    lines_path: str,
    loaded: DataFrame,
    tables: BatchTables,
    checkpoint_path: str,
    release: int,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the ingest query; returns the running ``StreamingQuery``."""
    lines = parquet_stream(spark, lines_path, LINE_SCHEMA, files_per_batch)
    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, number: append_headers(tables, loaded, batch, number, release)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def raw_headers(tables: BatchTables, loaded: DataFrame) -> DataFrame:
    """The raw header table with what the stream appended to it."""
    if not tables.finished():
        return loaded
    return loaded.unionByName(tables.rows(TABLE).drop("batch"), allowMissingColumns=True)
