"""Parse fixed-width feed lines into typed records with one projection.

The parser is a single ``select`` of ``substring``/``trim``/``try_cast``
expressions, so it runs inside whole-stage code generation and splits with
the input: a file of any size is read in parallel by ``spark.read.text`` or
arrives as rows of a line table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.layouts import Layout

DATE_FORMAT = "yyyy-MM-dd"


def field_expr(line: Column, start: int, width: int, kind: str) -> Column:
    """One field of a fixed-width line.

    Characters (not bytes) are counted; a short line yields blank fields and
    characters past the layout are ignored.  Text is trimmed of spaces and
    stays '' when blank; dates and numbers that are blank or unreadable are
    NULL (``12.3X``, ``1,234.50`` and ``2020-02-30`` all give NULL).
    """
    raw = F.trim(F.substring(line, start, width))
    if kind == "s":
        return raw
    blank_as_null = F.nullif(raw, F.lit(""))
    if kind == "d":
        # try_to_date accepts a date with trailing text; insist on the full pattern too.
        return F.when(
            blank_as_null.rlike(r"^\d{4}-\d{2}-\d{2}$"),
            F.try_to_date(blank_as_null, DATE_FORMAT),
        )
    if kind == "m":
        return _number(blank_as_null).try_cast("decimal(13,2)")
    if kind == "q":
        return _number(blank_as_null).try_cast("decimal(14,3)")
    if kind == "i":
        return F.when(blank_as_null.rlike(r"^[+-]?\d+$"), blank_as_null.try_cast("int"))
    raise ValueError(f"unknown field kind {kind!r}")


def _number(text: Column) -> Column:
    # Plain decimal notation only: digits with an optional sign and point.
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), text)


def parse_lines(
    lines: DataFrame,
    layout: Layout,
    release_num: int | Column,
    line_col: str = "line",
    keep: tuple[str, ...] = ("line_no",),
) -> DataFrame:
    """Typed records of ``layout`` from a frame with a text column ``line_col``.

    ``keep`` lists input columns carried in front of the fields (such as the
    line number); ``release_num`` stamps every record.
    """
    line = F.col(line_col)
    fields = [field_expr(line, start, width, kind).alias(name) for name, start, width, kind in layout.slices()]
    release = release_num if isinstance(release_num, Column) else F.lit(release_num)
    return lines.select(*[F.col(c) for c in keep], *fields, release.cast("int").alias("release_num"))


def read_fixed_width(spark: SparkSession, path: str, layout: Layout, release_num: int) -> DataFrame:
    """Read a feed file (or a folder or glob of them) straight from storage.

    ``spark.read.text`` splits large files across tasks; records carry the
    source file name, since a line number needs an ordered read.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    lines = lines.withColumn("file_name", F.col("_metadata.file_name"))
    return parse_lines(lines, layout, release_num, keep=("file_name",))


def render_lines(records: DataFrame, layout: Layout) -> DataFrame:
    """Write typed records back as fixed-width text (the inverse of parsing).

    Used for round-trip checks and to hand deliveries to other systems.
    Money and quantities use plain decimal notation, right-aligned.
    """
    parts = []
    for name, _, width, kind in layout.slices():
        c = F.col(name)
        if kind == "s":
            text = F.rpad(F.coalesce(c, F.lit("")), width, " ")
        elif kind == "d":
            text = F.rpad(F.coalesce(F.date_format(c, DATE_FORMAT), F.lit("")), width, " ")
        else:
            text = F.lpad(F.coalesce(c.cast("string"), F.lit("")), width, " ")
        parts.append(F.substring(text, 1, width))
    return records.select(F.concat(*parts).alias("line"))
