"""Removal of repeated byte strings, by distributed prefix doubling."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.tasks import ship_by_value
from carelake.llm.common import documents, row_key, stored
from carelake.llm.repeats import covered, repeated, repeated_places, spread, with_places
from carelake.llm.words import BYTE_VALUES, shared_minimisers, span_hashes, text_chunks

ship_by_value(__name__)

#: Length of a repeated string, in bytes.
WINDOW = 400
#: Bytes of the strings whose ranks start the doubling, and of the strings that it ends with.
FIRST, LAST = 52, 208
GRAM = 32
REACH = WINDOW - LAST + 1


def read_bytes(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[data], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranked_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions to sort, with the ranks of the strings that start there and further on."""
    for batch in batches:
        keys = batch.column("row_key").to_numpy()
        for row, bounds, data in text_chunks(batch.column("text")):
            values, text_of = read_bytes(bounds, data)
            start, end, at = shared_minimisers(values, text_of, WINDOW, GRAM, REACH)
            text = text_of[start]
            columns = (
                keys[row + text],
                (start - bounds[text]).astype(np.int32),
                (end - start).astype(np.int32),
                bucket := span_hashes(values, at, at + FIRST).view(np.int64),
                span_hashes(values, at + FIRST, at + 2 * FIRST).view(np.int64),
                span_hashes(values, at + 2 * FIRST, at + 4 * FIRST).view(np.int64),
                span_hashes(values, start, end + WINDOW - 1, 1).view(np.int64),
                spread(bucket),
                spread(span_hashes(values, at, at + LAST)),
            )
            names = ["row_key", "start", "n", "bucket", "next_1", "next_2", "part", "first_mark", "last_mark"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def drop_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes of repeated strings and digest what is left."""
    for batch in batches:
        for row, bounds, data in text_chunks(batch.column("text")):
            count = len(bounds) - 1
            removed = covered(batch.column("places").slice(row, count), bounds[:-1], len(data), WINDOW)
            begins = removed & ~np.r_[False, removed[:-1]][: len(removed)]
            edges = bounds[:-1][bounds[:-1] < len(data)]
            begins[edges] = removed[edges]
            sums, runs = np.r_[0, np.cumsum(removed)], np.r_[0, np.cumsum(begins)]
            digests = [
                hashlib.sha256((data[a:b][~removed[a:b]] if sums[b] > sums[a] else data[a:b]).tobytes()).hexdigest()
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, count),
                    pa.array(np.diff(bounds)),
                    pa.array(np.diff(sums[bounds])),
                    pa.array(np.diff(runs[bounds])),
                    pa.array(digests),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of 400 bytes that also starts anywhere else.

    Texts are taken as UTF-8.  The suffixes to sort start at minimisers, which
    equal strings have at equal places, so a few positions stand for all.  A
    position's rank first tells strings of 52 bytes apart.  Each round sorts
    the pairs of its rank and the rank of what follows, which doubles the
    length, and drops positions whose rank is unique.  What is left repeats
    for 208 bytes; there the 400-byte strings themselves are compared.
    Strings never cross documents and are judged on the input.  A null text is
    empty.  Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 per row.
    """
    keyed = docs.select(row_key().alias("row_key"), "text")
    ranked = keyed.mapInArrow(
        ranked_positions,
        "row_key long, start int, n int, bucket long, next_1 long, next_2 long, part long, first_mark int, last_mark int",
    )
    ranked = repeated(ranked, "bucket", "first_mark")
    for following in ("next_1", "next_2"):
        ranked = ranked.withColumn("bucket", F.xxhash64("bucket", following)).drop(following)
        ranked = repeated(ranked, "bucket", "last_mark")
    shared = ranked.drop("first_mark", "last_mark")
    places = repeated_places(stored(shared, "suffixes"), docs, read_bytes, WINDOW)
    return with_places(docs, places, drop_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings that repeat elsewhere."""
    return remove_repeated_bytes(documents(spark, root))
