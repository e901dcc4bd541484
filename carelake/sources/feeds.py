"""Delivered files: which feed each file carries, parsing, and completeness.

A delivery arrives as rows ``(file_name, line_no, line)`` -- from
``read_archives``, from ``spark.read.text`` with the file name, or from a
line table.  Files are labelled with a small constant lookup (thirteen
names), so labelling never shuffles the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.fixed_width import parse_lines
from carelake.sources.layouts import ALL_FEEDS, LAYOUTS, Layout

FEED_NAME_SCHEMA = T.StructType(
    [
        T.StructField("feed_name", T.StringType(), False),
        T.StructField("loadable", T.BooleanType(), False),
    ]
)


def feed_names(spark: SparkSession) -> DataFrame:
    """The thirteen feed names a delivery may hold; twelve have a layout."""
    rows = [(name, name in LAYOUTS) for name in ALL_FEEDS]
    return spark.createDataFrame(rows, FEED_NAME_SCHEMA)


def route_feeds(lines: DataFrame) -> DataFrame:
    """One row per delivered file: the feed it carries (NULL for stray files),
    whether it is loadable, and its line count (empty lines included).

    A file name matches only when it is exactly a feed name; vendor names
    mapped upstream and already-mapped names are both accepted this way.
    """
    spark = lines.sparkSession
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    names = F.broadcast(feed_names(spark))
    return (
        per_file.join(names, per_file.file_name == names.feed_name, "left")
        .select(
            "file_name",
            "feed_name",
            F.coalesce(F.col("loadable"), F.lit(False)).alias("loadable"),
            "line_count",
        )
    )


def feed_records(lines: DataFrame, feed_name: str, release_num: int) -> DataFrame:
    """Typed records of one feed from the delivery's lines, one per line."""
    layout: Layout = LAYOUTS[feed_name]
    return parse_lines(lines.filter(F.col("file_name") == F.lit(feed_name)), layout, release_num)


def load_audit(lines: DataFrame, release_num: int) -> DataFrame:
    """Whether a delivery is complete: how many of the thirteen expected members
    and twelve loadable feeds are present.  Eleven to thirteen members means
    the delivery was already unpacked."""
    spark = lines.sparkSession
    present = lines.select("file_name").distinct()
    names = F.broadcast(feed_names(spark))
    hits = present.join(names, present.file_name == names.feed_name)
    return hits.agg(
        F.count(F.lit(1)).cast("int").alias("members_present"),
        F.count_if(F.col("loadable")).cast("int").alias("loadable_present"),
    ).select(
        F.lit(release_num).cast("int").alias("release_num"),
        "members_present",
        "loadable_present",
        (F.col("members_present") == 13).alias("complete"),
        F.col("members_present").between(11, 13).alias("already_unpacked"),
    )
