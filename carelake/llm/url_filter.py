"""URL rules as cascades of Bloom filters."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.tasks import ship_by_value
from carelake.llm.bitmap import collect_bitmap, look_up
from carelake.llm.common import stored
from carelake.llm.words import mix

ship_by_value("carelake.llm.bitmap")
ship_by_value("carelake.llm.words")
ship_by_value(__name__)

#: (host, path, verdict): a rule fits its host and all subdomains where the path starts with its path.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Level:
    """One Bloom filter of a cascade."""

    number: int
    bits: int
    hashes: int
    bitmap: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        places = bit_places(keys, self.number, self.bits, self.hashes)
        return look_up(self.bitmap, places).all(axis=1)


def bit_places(keys: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
    """The bits of each key at a level, one row per key."""
    seeded = mix(keys.astype(np.int64).view(np.uint64) ^ mix(np.full(1, level + 1, np.uint64)))
    steps = np.arange(hashes, dtype=np.uint64) * (mix(seeded) | np.uint64(1))[:, None]
    return ((seeded[:, None] + steps) % np.uint64(bits)).astype(np.int64)


def places_of(level: int, bits: int, hashes: int) -> Callable[[str], Column]:
    @F.pandas_udf("array<long>")
    def places(keys: pd.Series) -> pd.Series:
        return pd.Series(list(bit_places(keys.to_numpy(), level, bits, hashes)))

    return places


def passing(level: Level) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def passes(keys: pd.Series) -> pd.Series:
        return pd.Series(level.has(keys.to_numpy()))

    return passes


def cascade_has(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Exact membership for every key of the universe that the cascade was built over.

    A key that a level lacks is settled there: even levels hold listed keys, so
    it is not listed; odd levels hold false positives, so it is listed.  A key
    that passes every level belongs to the last one's kind.
    """
    listed = np.full(len(keys), len(levels) % 2 == 1)
    open_ = np.arange(len(keys))
    for level in levels:
        passed = level.has(keys[open_])
        listed[open_[~passed]] = level.number % 2 == 1
        open_ = open_[passed]
    return listed


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Build the filters from listed keys and all keys of the corpus (both: key long).

    The first filter holds the listed keys, at a false positive rate at which
    about as many other keys of the universe pass.  The next one holds those,
    and so on with half as many each time until none is left.  Filters grow
    with the list and only with the logarithm of the corpus.
    """
    inside = stored(listed.select("key").distinct(), "listed")
    outside = stored(universe.select("key").distinct().join(inside, "key", "left_anti"), "universe")
    levels: list[Level] = []
    count, rest = inside.count(), outside.count()
    while count:
        chance = min(0.5, max(count / max(rest, 1), 2**-40)) if not levels else 0.5
        hashes = max(1, round(-np.log2(chance)))
        bits = max(64, int(np.ceil(count * hashes / np.log(2))))
        number = len(levels)

        exploded = inside.select(F.explode(places_of(number, bits, hashes)("key")).alias("place"))
        level = Level(number, bits, hashes, collect_bitmap(exploded, F.col("place"), bits))
        levels.append(level)
        inside, outside = stored(outside.where(passing(level)("key")), "passed"), inside
        count = inside.count()
    return levels


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` or for a null url."""
    at = F.coalesce(F.instr(url, F.lit("://")), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """Every key under which a rule could be listed for an address, longest first.

    Keys join a suffix of the host to a prefix of the path.  Only numbers of
    host labels and lengths of paths that some rule has are tried.
    """
    labels, found = F.split(host, r"\."), []
    for count in sorted({len(h.split(".")) for h, _, _ in rules}):
        suffix = F.array_join(F.slice(labels, F.size(labels) - count + 1, count), ".")
        for length in sorted({len(p) for _, p, _ in rules}):
            fits = (F.size(labels) >= count) & (F.char_length(path) >= length)
            found.append(F.when(fits, F.concat(suffix, F.substring(path, 1, length))))
    by_length = F.array_sort(F.transform(F.array_compact(F.array(*found)), lambda k: F.struct((-F.char_length(k)).alias("n"), k.alias("key"))))
    return F.transform(by_length, lambda s: s["key"])


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, default: str = "allow") -> DataFrame:
    """Judge every url by the longest rule that fits it.

    Two cascades, one for the rules that allow and one for those that block,
    answer without a join which keys of a url are listed.  They are built over
    all keys of the table, so no answer is a false positive.  A url that no
    rule fits gets ``default``.  Returns page_id, host, path, rule, verdict.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = parsed.withColumn("keys", rule_keys(F.col("host"), F.col("path"), rules))
    hashed = F.transform("keys", lambda k: F.xxhash64(k))
    universe = stored(keyed.select(F.explode(hashed).alias("key")).distinct(), "keys")
    cascades = {}
    for verdict in ("allow", "block"):
        names = [h + p for h, p, v in rules if v == verdict]
        listed = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names]).cast("array<string>")).alias("name"))
        cascades[verdict] = build_cascade(listed.select(F.xxhash64("name").alias("key")), universe)

    @F.pandas_udf("int")
    def first_listed(keys: pd.Series) -> pd.Series:
        """Place of the first listed key from 1, negative if it blocks, 0 if none is listed."""
        sizes = keys.str.len().to_numpy()
        flat = np.concatenate([*keys, np.zeros(0, np.int64)]).astype(np.int64)
        allow, block = (cascade_has(cascades[v], flat) for v in ("allow", "block"))
        row = np.repeat(np.arange(len(keys)), sizes)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        hits = np.flatnonzero(allow | block)[::-1]
        out = np.zeros(len(keys), np.int32)
        out[row[hits]] = np.where(block[hits], -place[hits], place[hits])
        return pd.Series(out)

    hit = F.col("hit")
    return keyed.withColumn("hit", first_listed(hashed)).select(
        "page_id",
        "host",
        "path",
        F.when(hit != 0, F.get("keys", F.abs(hit) - 1)).alias("rule"),
        F.when(hit > 0, "allow").when(hit < 0, "block").otherwise(default).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the url rules allow and which they block."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
