"""Column expressions used across the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_not_null(cols: list[str]) -> Column:
    """True when none of the columns is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def strict_greatest(a: str | Column, b: str | Column) -> Column:
    """The greater of two values, NULL when either is NULL.

    Spark's ``greatest`` skips NULLs; prices must not, so a missing amount
    leaves the price unknown.
    """
    a, b = col_or(a), col_or(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def code_as_int(c: str | Column) -> Column:
    """A code read as an integer ('030', '0030' and '30' all give 30); NULL when
    the text is not an integer."""
    return col_or(c).try_cast("int")


def floor_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity (-1 div 30 is -1)."""
    return F.floor(numerator / F.lit(divisor)).cast("int")
