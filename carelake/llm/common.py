"""Row keys, intermediate tables, row selection and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.bitmap import key_filter
from carelake.session import checkpoint_dir

#: Marks words and blanks in the same way as the numpy code in ``words``.
BLANK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have Spark hand rows to Python in batches of about 4 MB while ``operator(docs, ...)`` runs.

    Spark's own limit of 64 MB costs each task several times as much, in the JVM
    and in Python.  This is for operators that write all that Python returns
    before they end, since the session's setting is then put back.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(BATCH_BYTES)
        conf.set(BATCH_BYTES, 4 << 20)
        try:
            return operator(docs, *args, **kwargs)
        finally:
            conf.set(BATCH_BYTES, before)

    return run


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage, computes an expensive table once for all its
    readers, and survives the loss of executors.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A number for a document made of its id and whole text.

    It is the same in every pass over the table, in whatever order rows
    arrive.  Rows that repeat both id and text share it.
    """
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_rows(docs: DataFrame, dropped: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row_key is not in ``dropped``, and one row for each in ``repeated``.

    Both tables have only a row_key.  Rows that neither of them lists are not
    shuffled, so the cost depends on how many rows change.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key())
    repeated = stored(repeated.select(F.col("row_key").alias(key)), "repeated")
    changed = stored(dropped.select(F.col("row_key").alias(key)).unionByName(repeated), "changed")
    with_change = key_filter(changed.select(F.col(key).alias("row_key")))
    with_repeat = key_filter(repeated.select(F.col(key).alias("row_key")))
    same = with_change(keyed, key, may_be_listed=False).unionByName(with_change(keyed, key).join(changed, key, "left_anti"))
    single = with_repeat(keyed, key).join(repeated, key, "left_semi").dropDuplicates([key])
    return same.unionByName(single).select(*docs.columns)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b) between long vertex ids.

    Returns (vertex, component) for every linked vertex; the component is its
    smallest vertex.  Large-star and small-star steps alternate until every
    link points at its component's smallest vertex, so the number of steps grows
    with the logarithm of the size of a component.  Both steps share one shuffle
    of the links that the first one leaves: many small steps would otherwise
    fill the driver with records of their tasks.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        small = large.repartition("a").distinct().withColumn("m", F.min("b").over(Window.partitionBy("a")))
        small = small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        # Links may repeat until the last step, which leaves one for each vertex.
        links = stored(small.where("a <> b"), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")
