"""Loading a delivery into the raw tables: insert-if-new, counts, rollback.

``new_records`` is the append rule shared by every raw table: a record is
added unless its unique key is already in the target (any release) or on an
earlier line of the same file; records with a NULL key part always go in.
It is an anti join against the target on the key plus a first-per-key
window within the batch, so the target is never scanned row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import all_not_null
from carelake.sources import feeds
from carelake.sources.layouts import LAYOUTS, Layout


def new_records(target: DataFrame | None, batch: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """Batch rows to append to ``target``: first copy per key, keys not yet in
    the target, and every row with a NULL key part.

    ``order`` decides the first copy within the batch (such as the line
    number); without it, identical rows collapse and differing copies are
    chosen deterministically by their column values.
    """
    keyed = batch.filter(all_not_null(key))
    loose = batch.filter(~all_not_null(key))
    rest = [c for c in batch.columns if c not in key]
    order_cols = [F.col(c) for c in (order or [])] + [F.col(c).asc_nulls_last() for c in rest if c not in (order or [])]
    w = Window.partitionBy(*key).orderBy(*order_cols)
    firsts = keyed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    if target is not None:
        firsts = firsts.join(target.select(*key).filter(all_not_null(key)), key, "left_anti")
    return firsts.unionByName(loose)


def layout_key(layout: Layout) -> list[str]:
    return list(layout.unique_key) if layout.unique_key else layout.columns


def delivery_new_records(lines: DataFrame, raw_tables: dict[str, DataFrame | None], release: int) -> dict[str, DataFrame]:
    """Per loadable feed, the parsed records of the delivery that the raw table
    does not hold yet (without the line number)."""
    present = set(lines.filter(F.col("file_name").isin(*LAYOUTS)).select("file_name").distinct().toPandas()["file_name"])
    out = {}
    for feed_name, layout in LAYOUTS.items():
        if feed_name not in present:
            continue
        parsed = feeds.feed_records(lines, feed_name, release)
        target = raw_tables.get(layout.raw_table)
        if target is not None:
            target = target.select(*layout.columns, "release_num")
        rows = new_records(target, parsed, layout_key(layout), order=["line_no"])
        out[feed_name] = rows.drop("line_no")
    return out


def release_row_counts(tables: dict[str, DataFrame], release: int, load_date=None) -> DataFrame:
    """Rows each raw table holds for one release (0 when none), with the run date."""
    date_col = F.current_date() if load_date is None else F.lit(load_date).cast("date")
    parts = [
        df.agg(F.count_if(F.col("release_num") == release).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(release).cast("int").alias("release_num"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("load_date", date_col)


def append_new_records(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Header rows of ``batch`` to append to ``target``: one per natural key not
    in the target; rows with a NULL key part all go in."""
    return new_records(target, batch, key)
