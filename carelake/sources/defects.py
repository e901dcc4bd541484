"""Damaged lines and unreadable values of a delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.fixed_width import field_expr
from carelake.sources.layouts import LAYOUTS, Layout


def line_defects(line: Column, layout: Layout) -> Column:
    """All defects of one line, as an array of (defect, field, value).

    A blank line has no other defect.  A line is short or long by its characters,
    where spaces past the layout do not count.  Dates and numbers are unreadable when
    they are not blank and parsing them still gives NULL.
    """

    def defect(condition: Column, kind: str, field: str = "", value: Column | None = None) -> Column:
        parts = (F.lit(kind).alias("defect"), F.lit(field).alias("field"), (F.lit("") if value is None else value).alias("value"))
        return F.when(condition, F.struct(*parts))

    found = [
        defect(F.char_length(line) < layout.width, "short line"),
        defect(F.trim(F.substring(line, layout.width + 1, 2**31 - 1)) != "", "long line"),
    ]
    for name, start, width, kind in layout.slices():
        if kind != "s":
            text = F.trim(F.substring(line, start, width))
            found.append(defect((text != "") & field_expr(line, start, width, kind).isNull(), "unreadable", name, text))
    blank = F.array(defect(F.lit(True), "blank line"))
    return F.when(F.trim(line) == "", blank).otherwise(F.array_compact(F.array(*found)))


def delivery_defects(lines: DataFrame) -> DataFrame:
    """One row for each defect in the files that have a layout: file_name, line_no, defect, field, value."""
    files = [
        lines.where(F.col("file_name") == name).select("file_name", "line_no", F.inline(line_defects(F.col("line"), layout)))
        for name, layout in LAYOUTS.items()
    ]
    return reduce(DataFrame.unionByName, files)
