"""How the vocabulary of each source differs from other sources of its language.

The terms that a language keeps form one sorted list, held as minimal acyclic
transducers.  Text streams through them a second time: each kept term comes out as
its ordinal, so everything after that works on numbers, and ties between terms are
settled by ordinals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.tasks import ship_by_value
from carelake.llm import transducer, words
from carelake.llm.common import documents, stored
from carelake.llm.transducer import Transducer
from carelake.llm.words import LOWER_ASCII, only_words, text_chunks, word_hashes

ship_by_value(__name__)
ship_by_value(words.__name__)

#: Documents of a language that a term must be in to be kept.
LEAST_DOCUMENTS = 30
#: Terms listed for each source.
TOP_TERMS = 50
#: Terms in one transducer, and transducers that one pass over the text uses.
SHARD_TERMS = 1 << 18
SHARDS_AT_ONCE = 32
#: Terms and sources that one task compares at a time.
BLOCK_TERMS, BLOCK_SOURCES = 1024, 256

#: Letters of ASCII, and all bytes of other characters.
IN_TERM = np.zeros(256, bool)
IN_TERM[65:91] = IN_TERM[97:123] = IN_TERM[128:] = True


def find_terms(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of letters; terms never cross texts."""
    inside = np.r_[False, IN_TERM[data], False]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | breaks[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | breaks[1:])) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def codes(*columns: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """Number the different combinations of some columns; also returns each column's value by number."""
    number = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        encoded = column.dictionary_encode()
        number = number * max(len(encoded.dictionary), 1) + encoded.indices.to_numpy(zero_copy_only=False)
    _, one, number = np.unique(number, return_index=True, return_inverse=True)
    return number, [column.take(pa.array(one)) for column in columns]


def term_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each language a term occurs, chunk by chunk."""
    for batch in batches:
        for row, bounds, data in text_chunks(batch.column("text"), 1 << 20):
            starts, ends, text_of = find_terms(bounds, data)
            if not len(starts):
                continue
            language, (names,) = codes(batch.column("lang").slice(row, len(bounds) - 1))
            data = LOWER_ASCII[data]
            # Two independent hashes, so that different terms do not pass for equal ones.
            both = np.stack([word_hashes(data, starts, ends, which) for which in (0, 1)], axis=1)
            _, one, term = np.unique(both[:, 0], return_index=True, return_inverse=True)
            if (both[one][term] != both).any():
                _, one, term = np.unique(both, axis=0, return_index=True, return_inverse=True)
            letters, edges = only_words(data, starts[one], ends[one])
            spelled = pa.LargeStringArray.from_buffers(len(one), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
            text, term = np.divmod(np.unique(text_of * len(one) + term), len(one))
            pair, count = np.unique(language[text] * len(one) + term, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(pair // len(one))), spelled.take(pa.array(pair % len(one))), pa.array(count)], names=["lang", "term", "n"]
            )


def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transducers over runs of sorted keys."""

    def packed(keys: list[bytes]) -> pa.RecordBatch:
        t = transducer.build(keys)
        parts = [t.arcs.tobytes(), t.targets.tobytes(), t.before.tobytes(), t.final.tobytes()]
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[0]]), pa.array([len(keys)]), pa.array([t.root]), pa.array([parts], pa.list_(pa.binary()))], names=["first", "terms", "root", "parts"]
        )

    keys: list[bytes] = []
    for batch in batches:
        keys += batch.column(0).to_pylist()
        while len(keys) >= SHARD_TERMS:
            yield packed(keys[:SHARD_TERMS])
            keys = keys[SHARD_TERMS:]
    if keys:
        yield packed(keys)


def unpack(root: int, parts: list[bytes]) -> Transducer:
    numbers = [np.frombuffer(p, np.int64) for p in parts[:3]]
    return Transducer(*numbers, np.frombuffer(parts[3], bool), root)


def store_transducers(kept: DataFrame) -> DataFrame:
    """Write the transducers of all kept terms (lang, term).

    A key is a language, a zero byte and a term, so the ordinals of a language
    follow the order of its terms.
    """
    keys = kept.select(F.encode(F.concat("lang", F.lit("\0"), "term"), "UTF-8").alias("key"))
    return stored(keys.sort("key").mapInArrow(build_shards, "first binary, terms long, root long, parts array<binary>"), "transducers")


def load_transducers(shards: DataFrame) -> Iterator[list[tuple[int, Transducer]]]:
    """Each transducer with its first ordinal, only as many at once as a task can hold."""
    sizes = shards.select("first", "terms").collect()
    sizes.sort(key=lambda s: bytes(s["first"]))
    offsets = dict(zip([bytes(s["first"]) for s in sizes], np.cumsum([0, *[s["terms"] for s in sizes]]).tolist()))
    for at in range(0, len(sizes), SHARDS_AT_ONCE):
        some = [s["first"] for s in sizes[at : at + SHARDS_AT_ONCE]]
        rows = shards.where(F.col("first").between(F.lit(some[0]), F.lit(some[-1]))).collect()
        yield [(offsets[bytes(r["first"])], unpack(r["root"], r["parts"])) for r in rows]


def recount(shards: list[tuple[int, Transducer]]):
    """Stream texts through the transducers; count each ordinal by language and source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            group, names = codes(batch.column("lang"), batch.column("source"))
            prefixes = [np.frombuffer(name.encode() + b"\0", np.uint8) for name in names[0].to_pylist()]
            found: list[np.ndarray] = []
            for offset, shard in shards:
                begin = [shard.follow(p, np.array([0]), np.array([len(p)]), np.array([shard.root])) for p in prefixes]
                state, skipped = (np.concatenate([b[i] for b in begin]) for i in (0, 1))
                for row, bounds, data in text_chunks(batch.column("text")):
                    starts, ends, text_of = find_terms(bounds, data)
                    owner = group[row + text_of]
                    ordinal = shard.ordinals(LOWER_ASCII[data], starts, ends, state[owner])
                    kept = ordinal >= 0
                    pair, count = np.unique(owner[kept] << 40 | ordinal[kept] + skipped[owner[kept]] + offset, return_counts=True)
                    found.append(np.stack([pair, count]))
            if found:
                pairs = np.concatenate(found, axis=1)
                pair, place = np.unique(pairs[0], return_inverse=True)
                owner = pa.array(pair >> 40)
                count = np.bincount(place, pairs[1], minlength=len(pair)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [names[0].take(owner), names[1].take(owner), pa.array(pair & (1 << 40) - 1), pa.array(count)], names=["lang", "source", "ordinal", "n"]
                )

    return run


def spell_terms(shards: list[tuple[int, Transducer]]):
    """The rows whose ordinals these transducers hold, with the terms in their place."""
    shards = sorted(shards, key=lambda s: s[0])
    offsets = np.array([offset for offset, _ in shards])
    end = offsets[-1] + shards[-1][1].size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordinals = batch.column("ordinal").to_numpy()
            batch = batch.filter(pa.array((ordinals >= offsets[0]) & (ordinals < end)))
            terms = []
            for ordinal in batch.column("ordinal").to_pylist():
                offset, shard = shards[np.searchsorted(offsets, ordinal, "right") - 1]
                terms.append(shard.spell(ordinal - offset).rpartition(b"\0")[2].decode())
            names = ["lang", "source", "value", "rank"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(terms, pa.string())], names=[*names, "item"])

    return run


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in units of a billionth, plus 1, in whole numbers."""
    return F.lit(1) + F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (count + 5), (total + 5 * terms).cast("decimal(20,0)"))


def distances(key: tuple, rows: pa.Table) -> pa.Table:
    """Sum of the differences between the shares of every two sources, over one block of terms.

    ``seen`` lists the terms that a source has; for all others of the block its
    share is ``unseen``.
    """
    low, high = key[2].as_py(), key[3].as_py()
    source, unseen, tile = rows["source"], rows["unseen"].to_numpy(), rows["tile"].to_numpy()
    seen = rows["seen"].combine_chunks()
    entries = seen.flatten()
    owner = pc.list_parent_indices(seen).to_numpy()
    terms, column = np.unique(entries.field("ordinal").to_numpy(), return_inverse=True)
    shares = np.repeat(unseen[:, None], len(terms), axis=1)
    shares[owner, column] = entries.field("p").to_numpy()
    rest = rows["terms"][0].as_py() - len(terms)
    first, second, value = [], [], []
    for i in np.flatnonzero(tile == low):
        others = np.flatnonzero((tile == high) & ((np.arange(len(tile)) > i) | (low != high)))
        first.append(np.full(len(others), i))
        second.append(others)
        value.append(np.abs(shares[others] - shares[i]).sum(axis=1) + rest * np.abs(unseen[others] - unseen[i]))
    first, second, value = (np.concatenate(v).astype(np.int64) if v else np.zeros(0, np.int64) for v in (first, second, value))
    language = pa.array([key[0].as_py()] * len(first), pa.string())
    return pa.table({"lang": language, "source": source.take(pa.array(first)), "item": source.take(pa.array(second)), "value": value})


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Distances between the sources of each language, and each source's overused terms.

    Takes ``text``, ``lang`` and ``source``; a null in any of them counts as ''.
    A term is a run of ASCII letters and non-ASCII characters, with A-Z in lower
    case.  A language keeps the terms of at least ``least_documents`` of its
    documents.  Returns lang, source, part, item, value, rank: ``pair`` rows rank
    all other sources of the language by distance, ``term`` rows the 50 terms whose
    share is furthest above the language's.  Sources without kept terms have
    ``pair`` rows only.  An empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    groups = stored(texts.select("lang", "source").distinct(), "groups")
    found = texts.select("lang", "text").mapInArrow(term_documents, "lang string, term string, n long")
    kept = stored(found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents), "terms")

    shards = store_transducers(kept)
    counts = docs.sparkSession.createDataFrame([], "lang string, source string, ordinal long, n long")
    for some in load_transducers(shards):
        part = texts.mapInArrow(recount(some), counts.schema).groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))
        counts = counts.unionByName(stored(part, "counts"))

    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).alias("tiles"))
    sources = stored(
        groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").join(tiles, "lang").na.fill(0, ["total", "terms"]), "sources"
    )
    shares = counts.join(sources, ["lang", "source"]).select("lang", "source", "ordinal", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"))

    # Terms that a source uses more than its language does.
    whole = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n"))
    language = counts.groupBy("lang").agg(F.sum("n").alias("total")).join(sizes, "lang")
    usual = whole.join(language, "lang").select("lang", "ordinal", share(F.col("n"), F.col("total"), F.col("terms")).alias("q"))
    more = shares.join(usual, ["lang", "ordinal"]).where("p > q").select("lang", "source", "ordinal", (F.col("p") - F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    top = stored(more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS), "top")
    terms = docs.sparkSession.createDataFrame([], "lang string, source string, value long, rank int, item string")
    for some in load_transducers(shards):
        terms = terms.unionByName(stored(top.mapInArrow(spell_terms(some), terms.schema), "spelled"))

    # Every source of a language meets every other one, block of terms by block of terms.
    block = F.floor(F.col("ordinal") / BLOCK_TERMS).alias("block")
    blocks = usual.groupBy("lang", block).agg(F.count("*").alias("terms"))
    seen = shares.groupBy("lang", "source", block).agg(F.collect_list(F.struct("ordinal", "p")).alias("seen"))
    unseen = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    tile = F.pmod(F.xxhash64("source"), F.col("tiles"))
    rows = (
        sources.select("lang", "source", unseen.alias("unseen"), tile.alias("tile"), "tiles")
        .join(blocks, "lang", "left")
        .na.fill(0, ["terms", "block"])
        .join(seen, ["lang", "source", "block"], "left")
        .withColumn("seen", F.coalesce("seen", F.array().cast("array<struct<ordinal:bigint,p:bigint>>")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    )
    apart = rows.groupBy("lang", "block", "low", "high").applyInArrow(distances, "lang string, source string, item string, value long")
    # Tasks may see two sources in either order.
    once = apart.groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(F.sum("value").alias("value"))
    both = once.withColumn("ends", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = both.select("lang", "ends.source", "ends.item", "value").withColumn("rank", F.row_number().over(ranked))

    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(terms.withColumn("part", F.lit("term")).select(columns))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart in words, and which words set each apart."""
    return compare_sources(documents(spark, root))
