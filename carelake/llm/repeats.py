"""Finding every window of a corpus that occurs more than once.

Consecutive windows that share a minimiser form a group.  A group is described
by its place, its number of windows and a 64-bit fingerprint of the characters
or words that it spans.  Groups with equal fingerprints repeat each other
wholly, however many there are, so only different groups with a common
minimiser are unpacked into single windows and counted.  Those lie at the
edges of repeated passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.tasks import ship_by_value
from carelake.llm.bitmap import key_filter
from carelake.llm.common import row_key, stored
from carelake.llm.words import span_hashes, text_chunks

ship_by_value("carelake.llm.words")
ship_by_value(__name__)

#: Gives the values that windows are made of, and the text number of each, for a chunk of texts.
Reader = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def spread(keys: np.ndarray) -> np.ndarray:
    """Mark keys that repeat within a chunk, so that a hot key needs no crowded partition.

    The first of several equal keys gets -1 and stands for them; the others get
    distinct positive numbers.  A key that occurs once gets 0.
    """
    _, first, group, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    marks = np.arange(1, len(keys) + 1, dtype=np.int32)
    marks[first] = np.where(count > 1, -1, 0)
    return marks


def repeated(rows: DataFrame, key: str, mark: str) -> DataFrame:
    """The rows whose key occurs more than once; only one row of each chunk meets those of others."""
    alike = F.count("*").over(Window.partitionBy(key, F.greatest(mark, F.lit(0))))
    name = "alike"
    return rows.withColumn(name, alike).where((F.col(name) > 1) | (F.col(mark) != 0)).drop(name)


def unpack(read: Reader, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hash every window of the groups listed beside each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("groups")
            sizes = np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]
            groups = lists.flatten()
            start, n, part, copies = (groups.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            for row, bounds, data in text_chunks(batch.column("text")):
                values, text_of = read(bounds, data)
                first = np.searchsorted(text_of, np.arange(len(bounds) - 1))
                own = slice(sizes[row], sizes[row + len(bounds) - 1])
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(sizes[row : row + len(bounds)]))
                count = n[own].astype(np.int64)
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(first[text] + start[own], count) + offset
                for k in range(0, len(at), 1 << 20):
                    s = slice(k, k + (1 << 20))
                    hashes = span_hashes(values, at[s], at[s] + window).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (hashes, np.repeat(part[own], count)[s], offset[s].astype(np.int32), np.repeat(copies[own], count)[s])],
                        names=["window", "part", "offset", "copies"],
                    )

    return run


def repeated_places(groups: DataFrame, docs: DataFrame, read: Reader, window: int) -> DataFrame:
    """Where repeated windows start, for every text that has any.

    ``groups`` has row_key, start, n, bucket (rank of the minimiser) and part
    (fingerprint).  Returns row_key and ``places``: runs of window starts, each
    as start * 2**32 + length.
    """
    parts = groups.groupBy("bucket", "part").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "start", "n")).alias("sample"))
    buckets = parts.groupBy("bucket").agg(F.count("*").alias("kinds"), F.sum("copies").alias("total")).where("total > 1")
    parts = stored(parts.join(buckets, "bucket").select("part", "copies", "sample", "kinds"), "parts")
    mixed = parts.where("kinds > 1").select("sample.*", "part", "copies")
    lists = mixed.groupBy("row_key").agg(F.collect_list(F.struct("start", "n", "part", "copies")).alias("groups"))
    texts = docs.select(row_key().alias("row_key"), "text")
    texts = key_filter(mixed)(texts).join(lists, "row_key").select("text", "groups")
    windows = texts.mapInArrow(unpack(read, window), "window long, part long, offset int, copies long")
    total = F.sum("copies").over(Window.partitionBy("window"))
    edges = windows.withColumn("total", total).where("total > 1 and copies = 1")
    hits = edges.groupBy("part").agg(F.collect_set("offset").alias("offsets")).unionByName(
        parts.where("copies > 1").select("part", F.lit(None).cast("array<int>").alias("offsets"))
    )
    start = F.col("start").cast("long")
    run = F.lit(1 << 32)
    places = F.coalesce(F.transform("offsets", lambda o: (start + o) * run + 1), F.array(start * run + F.col("n")))
    return groups.join(hits, "part").groupBy("row_key").agg(F.flatten(F.collect_list(places)).alias("places"))


def with_places(docs: DataFrame, places: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """Apply ``finish`` to every text and its places; only texts that may have places are shuffled."""
    places = stored(places, "places")
    keyed = docs.select("doc_id", "text", row_key().alias("row_key"))
    with_key = key_filter(places)
    marked = with_key(keyed).join(places, "row_key", "left").select("doc_id", "text", "places")
    clean = with_key(keyed, may_be_listed=False).select("doc_id", "text", F.lit(None).cast("array<bigint>").alias("places"))
    return marked.mapInArrow(finish, schema).unionByName(clean.mapInArrow(finish, schema))


def covered(places: pa.ListArray, first: np.ndarray, total: int, window: int) -> np.ndarray:
    """Which of the values of a chunk of texts lie in a window that starts at a listed place."""
    lengths = places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    runs = places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.repeat(first, lengths) + (runs >> 32)
    edges = np.bincount(start, minlength=total + 1) - np.bincount(start + (runs & 0xFFFFFFFF) + window - 1, minlength=total + 1)
    return np.cumsum(edges)[:total] > 0
