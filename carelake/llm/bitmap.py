"""Bitmaps that Spark aggregates and tasks look up."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.tasks import ship_by_value

ship_by_value(__name__)

#: Bits of the filter that keeps texts without any listed key out of a shuffle.
FILTER_BITS = 1 << 24


def collect_bitmap(rows: DataFrame, place: Column, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits with those at the given places (0 to bits - 1) set.

    Rows are reduced to parts of 4 KB on the executors, so the driver gets
    bits / 8 bytes at most, however many rows there are.
    """
    place = place.cast("long") + 1
    parts = rows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(-(-bits // 32768) * 4096, np.uint8)
    for part, piece in parts.toLocalIterator():
        bitmap[(part - 1) * 4096 : part * 4096] = np.frombuffer(piece, np.uint8)
    return bitmap


def look_up(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def key_filter(keys: DataFrame) -> Callable[..., DataFrame]:
    """Split tables by a test that is true for every listed ``row_key`` and false for most others.

    The result takes a table, the name of its key, and whether to return the
    rows that may be listed or those that are not.  The filter is a bitmap of
    fixed size, whatever the number of keys, which Spark broadcasts in parts.
    It only saves shuffling; a join decides.
    """

    def place(key: str) -> Column:
        return F.pmod(F.col(key), F.lit(FILTER_BITS)).cast("long") + 1

    listed = place("row_key")
    parts = keys.groupBy(F.bitmap_bucket_number(listed).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(listed)).alias("bits"))

    def rows(table: DataFrame, key: str = "row_key", may_be_listed: bool = True) -> DataFrame:
        bit = F.bitmap_bit_position(place(key))
        byte = F.conv(F.hex(F.substring(parts["bits"], (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
        joined = table.join(F.broadcast(parts), F.bitmap_bucket_number(place(key)) == parts["part"], "left")
        return joined.where(found == may_be_listed).drop(parts["part"], parts["bits"])

    return rows
