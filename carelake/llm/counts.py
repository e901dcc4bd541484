"""Adding up the count tables of all tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.tasks import ship_by_value
from carelake.llm.common import stored

ship_by_value(__name__)

#: Numbers in each piece of a table.
PIECE = 1 << 14
FAN_IN = 64


def pieces(counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Piece numbers and bytes of a table of counts, without empty pieces."""
    rows = counts.reshape(-1, PIECE)
    used = np.flatnonzero(rows.any(axis=1))
    return pa.array(used.astype(np.int32)), pa.array([rows[i].astype(np.int64).tobytes() for i in used], pa.binary())


def add_pieces(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(PIECE, np.int64)
    for counts in rows["counts"]:
        total += np.frombuffer(counts, np.int64)
    return pd.DataFrame({"piece": [key[0]], "counts": [total.tobytes()], "part": [key[1]]})


def total_counts(parts: DataFrame, size: int) -> np.ndarray:
    """Sum the pieces (piece, counts) of all tasks into one table of a fixed size.

    Up to 64 tables are added at a time, so no task holds more however many
    there are; the driver gets the one that is left.
    """
    order = Window.partitionBy("piece").orderBy("part")
    rows = parts.select("piece", "counts", F.monotonically_increasing_id().alias("part"))
    rows = stored(rows.withColumn("part", F.row_number().over(order) - 1), "counts")
    left = rows.agg(F.max("part")).first()[0] or 0
    while left:
        grouped = rows.groupBy("piece", F.floor(F.col("part") / FAN_IN).alias("part"))
        rows, left = stored(grouped.applyInPandas(add_pieces, "piece int, counts binary, part long"), "counts"), left // FAN_IN
    total = np.zeros((size // PIECE, PIECE), np.int64)
    for row in rows.select("piece", "counts").toLocalIterator():
        total[row["piece"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()
