"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never built.  Tasks multiply their centred rows with a
thin block of directions, Xᵀ(XQ), and Spark adds up the small products.  A
Chebyshev polynomial of that operator damps the part of the spectrum that is not
wanted; QR and a Rayleigh-Ritz step then turn the block towards the leading
eigenvectors, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.tasks import ship_by_value
from carelake.llm.common import stored

ship_by_value(__name__)

#: Entries become whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Directions carried beside the wanted ones, so that the filter has a gap to work with.
SPARE = 24
#: Degree of the filter polynomial, so as many passes over the vectors.
DEGREE = 12
#: An eigenpair counts as certain once |Vq - eq| is below this share of the largest eigenvalue.
CERTAIN = 1e-13
#: Rounding may keep residuals above that; once they stop falling, this share will do.
SETTLED = 1e-11
MOST_CYCLES = 60


@dataclass
class Whitening:
    """Mean (as whole sums), leading directions and eigenvalues of a table of vectors."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def whole_numbers(vectors: pa.ListArray, width: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * entries).astype(np.int64).reshape(-1, width) + SHIFT


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus the mean.  The whole part of the mean goes first, so no digits are lost."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def add_up(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum a small array of fixed size over all vectors.

    Each task adds up its own vectors.  Spark then adds the tasks' arrays cell by
    cell, so the caller receives one array however many tasks there were.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(whole_numbers(batch.column(0), width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "value"])

    parts = vectors.select("embedding").mapInArrow(run, f"cell int, value {kind}")
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return cells["value"].to_numpy()


def usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Vectors (vec_id, embedding) that can be whitened, and their length.

    Null vectors and those with a null or non-finite entry are left out.  So are
    entries beyond 2**40, which have no exact whole number, and vectors whose
    length is not the most frequent one (of equally frequent ones the longest).
    """
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) > 2.0**40))
    whole = stored(vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & ~bad & (F.size("embedding") > 0)), "vectors")
    lengths = whole.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return whole, 0
    return whole.where(F.size("embedding") == lengths["width"]), lengths["width"]


def fit(vectors: DataFrame, width: int, components: int = 8) -> Whitening:
    """Leading eigenvectors of the covariance of all vectors, in falling order.

    Directions without variance are left out, so there may be fewer than asked
    for.  Of the two signs of a direction, the one with a positive largest entry
    is taken.
    """
    counted = add_up(vectors, width, lambda x: np.r_[x.sum(axis=0), len(x)], "long")
    n, sums = int(counted[-1]), counted[:-1].astype(np.int64)

    def apply(block: np.ndarray) -> tuple[np.ndarray, float]:
        """The covariance times a block of directions, and the trace."""

        def measure(x: np.ndarray) -> np.ndarray:
            rows = centred(x, n, sums)
            return np.r_[(rows.T @ (rows @ block)).ravel(), (rows * rows).sum()]

        total = add_up(vectors, width, measure, "double") / n
        return total[:-1].reshape(block.shape), float(total[-1])

    block = np.linalg.qr(np.random.default_rng(7).standard_normal((width, min(width, components + SPARE))))[0]
    before = np.inf
    for _ in range(MOST_CYCLES):
        image, trace = apply(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = int((values[:components] > 1e-12 * max(trace, 1e-300)).sum())
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max(initial=0.0) / max(values[0], 1e-300)
        if residual <= CERTAIN or (residual <= SETTLED and residual > before / 2):
            break
        before = residual
        block = np.linalg.qr(damp(apply, block, image, values))[0]
    else:
        raise RuntimeError(f"eigenvectors are not certain after {MOST_CYCLES} cycles: residual {residual:.1e}")

    directions, values = block[:, :wanted], values[:wanted]
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(wanted)])
    error = 0.0
    if wanted:
        scaled = directions / np.sqrt(values)

        def spread(x: np.ndarray) -> np.ndarray:
            white = centred(x, n, sums) @ scaled
            return (white.T @ white).ravel()

        error = float(np.abs(add_up(vectors, width, spread, "double").reshape(wanted, wanted) / n - np.eye(wanted)).max())
    return Whitening(n, sums, directions, values, trace, error)


def damp(apply: Callable, block: np.ndarray, image: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times the block.

    Eigenvalues from 0 to the block's least Ritz value stay small; those above
    grow with the degree.  The scaling keeps the largest near 1.
    """
    middle = half = max(values[-1], 1e-9 * values[0]) / 2
    scale = half / (values[0] - middle)
    first = scale
    last, now = block, (image - middle * block) * scale / half
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        last, now = now, 2 * following / half * (apply(now)[0] - middle * now) - scale * following * last
        scale = following
    return now


def squares(x: np.ndarray, n: int, sums: np.ndarray) -> list[Decimal]:
    """Sum over the entries of (n * x - sum)**2, exact at any size."""
    away = n * x - sums
    if np.abs(away).max(initial=0) >= 2**47:
        return [Decimal(total) for total in (away.astype(object) ** 2).sum(axis=1)]
    # In two halves of 24 bits, sums of up to 2**15 products fit into 64 bits.
    high, low = away >> 24, away & (2**24 - 1)
    sides = zip((high * high).sum(axis=1).tolist(), (high * low).sum(axis=1).tolist(), (low * low).sum(axis=1).tolist())
    return [Decimal((a << 48) + (b << 25) + c) for a, b, c in sides]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project every usable vector on the leading components, each scaled to variance 1.

    Takes ``vec_id`` and ``embedding``; see ``usable`` for the vectors left out.
    The fit uses all others, repeated rows as often as they occur.  Returns one
    row for each vector and component: vec_id, component (from 1), n, deviation,
    whitened, explained, identity_error.  Without usable vectors, or when all are
    equal, there are no rows.
    """
    clean, width = usable(vectors)
    model = fit(clean, width, components) if width else Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    scaled = model.directions / np.sqrt(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = whole_numbers(batch.column(1), width)
                white = centred(x, model.n, model.sums) @ scaled
                bounds = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(squares(x, model.n, model.sums), pa.decimal128(38, 0)), pa.ListArray.from_arrays(bounds, pa.array(white.ravel()))],
                    names=["vec_id", "deviation", "white"],
                )

    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    projected = clean.mapInArrow(run, f"vec_id {clean.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), white array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight leading components.  A deviation beyond 64 bits is null."""
    white = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
