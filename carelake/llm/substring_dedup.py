"""Removal of repeated runs of words, by super-k-mer partitioning."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelake.functions.tasks import ship_by_value
from carelake.llm.common import documents, row_key, stored
from carelake.llm.repeats import covered, repeated, repeated_places, spread, with_places
from carelake.llm.words import IS_SPACE, find_words, shared_minimisers, span_hashes, text_chunks, word_hashes

ship_by_value(__name__)

WINDOW = 35
#: Words of a minimiser.
GRAM = 8


def read_words(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, text_of = find_words(bounds, data)
    return word_hashes(data, starts, ends), text_of


def super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive windows that share a minimiser into one row for its bucket."""
    for batch in batches:
        keys = batch.column("row_key").to_numpy()
        for row, bounds, data in text_chunks(batch.column("text")):
            values, text_of = read_words(bounds, data)
            start, end, at = shared_minimisers(values, text_of, WINDOW, GRAM, WINDOW - GRAM + 1)
            text = text_of[start]
            columns = (
                keys[row + text],
                (start - np.searchsorted(text_of, text)).astype(np.int32),
                (end - start).astype(np.int32),
                bucket := span_hashes(values, at, at + GRAM).view(np.int64),
                spread(bucket),
                span_hashes(values, start, end + WINDOW - 1, 1).view(np.int64),
            )
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row_key", "start", "n", "bucket", "mark", "part"])


def drop_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words of repeated windows and digest what is left."""
    for batch in batches:
        for row, bounds, data in text_chunks(batch.column("text")):
            count = len(bounds) - 1
            starts, ends, text_of = find_words(bounds, data)
            places = batch.column("places").slice(row, count)
            removed = covered(places, np.searchsorted(text_of, np.arange(count)), len(starts), WINDOW)
            # A kept word takes the blank after it along as its separator.
            stay = ~removed
            after = np.minimum(ends + 1, bounds[text_of + 1])[stay]
            edges = np.bincount(starts[stay], minlength=len(data) + 1) - np.bincount(after, minlength=len(data) + 1)
            keep = np.cumsum(edges)[: len(data)] > 0
            spaced = np.where(IS_SPACE[data], np.uint8(32), data)
            digests = [
                hashlib.sha256(spaced[a:b][keep[a:b]].tobytes().rstrip(b" ")).hexdigest()
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, count),
                    pa.array(np.bincount(text_of, minlength=count)),
                    pa.array(np.bincount(text_of[removed], minlength=count)),
                    pa.array(digests),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"],
            )


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window of 35 words that also starts anywhere else.

    Consecutive windows with the same minimiser travel to its bucket as one
    packed row.  Buckets with a single row end there; equal rows repeat each
    other; the rest is unpacked and its windows are sorted and counted.
    Windows never cross documents and are judged on the input.  A null text
    has no words.  Returns doc_id, n_words, n_removed, kept_sha256 (the kept
    words joined by single spaces) for every row.
    """
    keyed = docs.select(row_key().alias("row_key"), "text")
    packed = keyed.mapInArrow(super_kmers, "row_key long, start int, n int, bucket long, mark int, part long")
    shared = repeated(packed, "bucket", "mark").drop("mark")
    places = repeated_places(stored(shared, "packed"), docs, read_words, WINDOW)
    return with_places(docs, places, drop_words, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the word runs that repeat elsewhere."""
    return remove_repeated_words(documents(spark, root))
