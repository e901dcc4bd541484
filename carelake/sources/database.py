"""Reading from and writing to the operational claims database over JDBC.

Reads are parallel: a numeric or date column is split into
``num_partitions`` ranges, each read by its own task, and dates arrive as
``DateType``.  Writes append in batches of 50,000 rows per round trip (one
commit per batch), with missing values written as NULL.  Credentials come
from the caller (a secret store), never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH_ROWS = 50_000


def read_database(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 1,
    columns: list[str] | None = None,
) -> DataFrame:
    """A table, or a query in parentheses with an alias, as a DataFrame.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel; bounds only shape the ranges and never filter
    rows.  ``columns`` fixes the output column order.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*columns) if columns else df


def write_database(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = INSERT_BATCH_ROWS,
    num_connections: int | None = None,
) -> int:
    """Append ``df`` to ``table`` and return the number of rows written.

    ``num_connections`` caps concurrent connections (one per partition) so the
    database is not overrun.  Floating-point NaN is written as NULL.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cleaned = df.select(
        *[
            F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    if num_connections:
        cleaned = cleaned.coalesce(num_connections)
    cleaned = cleaned.cache()
    n = cleaned.count()
    writer = cleaned.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
    cleaned.unpersist()
    return n
