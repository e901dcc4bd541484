"""Exact duplicates by a tree of merges over sorted digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import BLANK, documents, drop_rows, row_key, stored

FAN_IN = 16


def duplicate_groups(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Every input partition makes a run: one entry for each SHA-256 digest, with
    the number of rows and the row to keep.  Runs then merge ``fan_in`` at a
    time, round after round, until one is left.  A merge compares the whole
    digests and retains the best row, so even a text that fills a third of the
    corpus sends at most ``fan_in`` entries to a merge.  The result goes back
    the same way: first to the runs, then to the rows of each run.

    Of equal texts the one with the most code points stays, then the smallest
    doc_id (a null id comes last), then the first row read.  A null text equals
    an empty one.  Returns one row per input row: doc_id, keep_id, group_size,
    kept, text_sha256, row_key.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            F.char_length(text).alias("n_chars"),
            F.sha2(F.regexp_replace(text, BLANK, ""), 256).alias("text_sha256"),
            row_key().alias("row_key"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    best = F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = rows.groupBy("text_sha256", "run").agg(F.count("*").alias("group_size"), F.min(best).alias("best"))
    merged, runs = first, (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        merged = merged.groupBy("text_sha256", F.floor(F.col("run") / fan_in).alias("run")).agg(
            F.sum("group_size").alias("group_size"), F.min("best").alias("best")
        )
        runs = -(-runs // fan_in)
    winners = first.select("text_sha256", "run").join(merged.drop("run"), "text_sha256")
    return rows.join(winners, ["text_sha256", "run"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of every group of equal texts, with all its columns."""
    groups = duplicate_groups(docs)
    copies = stored(groups.groupBy("row_key").agg(F.count("*").alias("copies"), F.max("kept").alias("kept")), "copies")
    return drop_rows(docs, copies.where("not kept").select("row_key"), copies.where("kept and copies > 1").select("row_key"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one, and which row of each group stays."""
    return duplicate_groups(documents(spark, root)).drop("row_key")
