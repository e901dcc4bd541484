"""Benchmark questions in a corpus, re-parameterised ones included."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.tasks import ship_by_value
from carelake.llm.bitmap import collect_bitmap, look_up
from carelake.llm.common import documents, free_name, in_small_batches, row_key, stored
from carelake.llm.words import BASES, LOWER_ASCII, mix, powers_of, text_chunks, windows, word_hashes

ship_by_value("carelake.llm.bitmap")
ship_by_value("carelake.llm.words")
ship_by_value(__name__)

WINDOW = 5
#: Words of a window that must not be placeholders.
LITERALS = 3
#: Share of an item's windows that a document must hold.
SHARE = 0.5
#: Windows that a document must hold in any case, or all if the item has fewer.
FEW = 4
FILTER_BITS = 1 << 24

#: Units of measure, replaced by one placeholder.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg ounce ounces pound pounds ton tons ml l liter liters
gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars
euro euros percent degree degrees""".split()

IN_TOKEN = np.zeros(256, bool)
IN_TOKEN[48:58] = IN_TOKEN[65:91] = IN_TOKEN[97:123] = IN_TOKEN[128:] = True
ENDS_SENTENCE = np.zeros(256, bool)
ENDS_SENTENCE[[10, 33, 46, 58, 63]] = True
NUMBER, NAME, UNIT = np.arange(1, 4, dtype=np.uint64)


def split_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens are cut in UTF-8 text of scripts without spaces, and which bytes belong to their punctuation.

    Han, kana, Thai, Lao, Burmese, Khmer and full-width characters are tokens
    of their own.
    """
    second, third = np.r_[data[1:], 0][: len(data)], np.r_[data[2:], 0, 0][: len(data)]
    lone = (data >= 0xE3) & (data <= 0xE9)
    lone |= (data == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    lone |= (data == 0xE1) & ((second >= 0x80) & (second <= 0x82) | (second == 0x9E) | (second == 0x9F))
    lone |= (data == 0xEF) & (second >= 0xBC) & (second <= 0xBE) | (data == 0xF0) & (second >= 0xA0)
    if not lone.any():
        return lone, lone
    mark = (data == 0xE3) & (second == 0x80) & ((third < 0x85) | (third > 0x87))
    mark |= (data == 0xEF) & (second == 0xBC) & ((third < 0x90) | (third > 0x99) & (third < 0xA1))
    begin = np.maximum.accumulate(np.where((data & 0xC0) != 0x80, np.arange(len(data)), 0))
    member = lone[begin]
    return lone | np.r_[False, member[:-1]] & ~member, mark[begin]


def find_tokens(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and slot type of every token, and whether it opens a sentence or line.

    Tokens are runs of letters and digits, or single characters in scripts
    without spaces.  Numbers, units and names (words
    that begin with A-Z) are typed slots, other tokens are literals of type 0.
    A capital that opens a sentence may begin a name or any other word.
    """
    split, mark = split_letters(data)
    inside = np.r_[False, IN_TOKEN[data] & ~mark, False]
    cut = np.r_[split, False]
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    text_of = np.searchsorted(bounds, starts, "right") - 1
    own = word_hashes(LOWER_ASCII[data], starts, ends)
    stops = np.r_[0, np.cumsum(ENDS_SENTENCE[data] | mark)]
    before = np.r_[0, ends[:-1]][: len(starts)]
    opening = (stops[starts] > stops[before]) | np.r_[True, text_of[1:] != text_of[:-1]][: len(starts)]
    first = data[starts]
    units = "".join(UNITS).encode()
    edges = np.cumsum([0, *map(len, UNITS)])
    kind = np.where(np.isin(own, word_hashes(np.frombuffer(units, np.uint8), edges[:-1], edges[1:])), UNIT, np.uint64(0))
    kind = np.where((first >= 65) & (first < 91) & (~opening | (kind == 0)), NAME, kind)
    return text_of, own, np.where((first >= 48) & (first < 58), NUMBER, kind), opening


def hash_windows(text_of: np.ndarray, own: np.ndarray, kind: np.ndarray, opening: np.ndarray, length: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First token and hash of every window: one of its own tokens, and those of its templates.

    Templates need a full window with enough literals.  Tokens that may be
    names or literals are hashed as both, so a window can have several.  The
    last array tells which windows have enough literals even if all such tokens
    are names; shorter windows count as such.
    """
    first = windows(text_of, length)
    powers = powers_of(BASES[0], WINDOW)
    if length < WINDOW:
        values = mix(own)
        return first, mix(sum(values[first + j] * powers[j] for j in range(length)) + np.uint64(length)), np.ones(len(first), bool)
    either = opening & (kind == NAME)
    shape = mix(np.where((kind > 0) & ~either, kind, own))
    renamed = mix(np.full(1, NAME)) - shape
    literals, open_places, total = np.zeros((3, len(first)), np.uint64)
    for j in range(WINDOW):
        literals += (kind[first + j] == 0) | either[first + j]
        open_places |= either[first + j].astype(np.uint64) << np.uint64(j)
        total += shape[first + j] * powers[j]
    sure = literals >= LITERALS + np.bitwise_count(open_places)
    some = np.flatnonzero(open_places)
    kept = np.flatnonzero(literals >= LITERALS)
    exact = np.flatnonzero(literals < WINDOW)
    values = mix(own)
    rows, hashes = [kept, exact], [total[kept], sum(values[first[exact] + j] * powers[j] for j in range(WINDOW))]
    for size in range(1, WINDOW - LITERALS + 1):
        for names in combinations(range(WINDOW), size):
            mask = np.uint64(sum(1 << j for j in names))
            part = some[(open_places[some] & mask == mask) & (literals[some] >= LITERALS + size)]
            rows.append(part)
            hashes.append(total[part] + sum(renamed[first[part] + j] * powers[j] for j in names))
    rows = np.concatenate(rows)
    return first[rows], mix(np.concatenate(hashes)), sure[rows]


def hashed_windows(wanted: np.ndarray | None = None, lengths: Iterable[int] = range(1, WINDOW + 1)):
    """Hash the windows of all texts.

    Without a bitmap, texts shorter than a window are hashed as a whole.  With
    one, windows of all given lengths are, and those that may be in it are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, data in text_chunks(batch.column("text")):
                text_of, *tokens = find_tokens(bounds, data)
                size = np.bincount(text_of, minlength=len(bounds))
                for length in lengths:
                    first, hashes, sure = hash_windows(text_of, *tokens, length)
                    if wanted is not None:
                        kept = look_up(wanted, (hashes % np.uint64(FILTER_BITS)).astype(np.int64))
                    else:
                        kept = np.minimum(size, WINDOW)[text_of[first]] == length
                    first, hashes, sure = first[kept], hashes[kept], sure[kept]
                    ids = batch.column("id").take(pa.array(row + text_of[first]))
                    places = first - np.searchsorted(text_of, text_of[first])
                    columns = [ids, pa.array(places), pa.array(hashes.view(np.int64)), pa.array(sure), pa.array(np.full(len(first), length))]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "place", "hash", "sure", "length"])

    return run


def rising(values: list[int]) -> list[int]:
    """Indices of a longest strictly increasing subsequence."""
    ends, last, before = [], [], []
    for i, value in enumerate(values):
        k = bisect_left(ends, value)
        before.append(last[k - 1] if k else -1)
        ends[k : k + 1], last[k : k + 1] = [value], [i]
    chain = [last[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return chain[::-1]


def bind_slots(own: np.ndarray, kind: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Which slots agree with one binding of the item's values to the document's.

    Each value is bound to the one that it meets most often, and two names
    never to the same one.
    """
    met = Counter(zip(own.tolist(), theirs.tolist(), (kind == NAME).tolist(), strict=True))
    bound, names = {}, set()
    for value, other, name in sorted(met, key=lambda pair: (-met[pair], pair)):
        if value not in bound and not (name and other in names):
            bound[value] = other
            if name:
                names.add(other)
    return np.array([bound.get(a) == b for a, b in zip(own.tolist(), theirs.tolist(), strict=True)], bool)


def fit_windows(item: tuple, doc: tuple, places: np.ndarray, at: np.ndarray) -> int:
    """Number of the item's windows that fit the document, given where some of them lie in it.

    The others are looked for beside the nearest one before them.
    """
    (own, kind), (their_own, their_kind) = item, doc
    length = min(WINDOW, len(own))
    every = np.arange(len(own) - length + 1)
    beside = np.maximum(np.searchsorted(places, every, "right") - 1, 0)
    there = every + (at - places)[beside]
    within = (there >= 0) & (there + length <= len(their_own))
    mine = every[within, None] + np.arange(length)
    other = there[within, None] + np.arange(length)
    fits = ((own[mine] == their_own[other]) | (kind[mine] > 0) & (kind[mine] == their_kind[other])).all(axis=1)
    mine, other = mine[fits], other[fits]
    slot = kind[mine] > 0
    agrees = np.ones(mine.shape, bool)
    agrees[slot] = bind_slots(own[mine[slot]], kind[mine[slot]], their_own[other[slot]])
    return int(agrees.all(axis=1).sum())


def held_in_place(item: tuple, mine: tuple, doc: tuple, theirs: tuple, least: float) -> int:
    """The most windows of an item that a document holds in order at one place, or 0 if fewer than ``least``.

    ``mine`` and ``theirs`` are the hashed windows of both.  The document is
    read in overlapping stretches a little longer than the item, so the work
    grows with its length.
    """
    order = np.argsort(mine[1], kind="stable")
    places, hashes = mine[0][order], mine[1][order]
    hit = np.isin(theirs[1], hashes)
    order = np.argsort(theirs[0][hit], kind="stable")
    at, wanted = theirs[0][hit][order], theirs[1][hit][order]
    count = len(item[0]) - min(WINDOW, len(item[0])) + 1
    loose = count - len(np.unique(mine[0][mine[2]]))
    slack = len(item[0]) // 4
    step, best = count + 2 * slack, 0
    for block in np.unique(at // step):
        part = slice(*np.searchsorted(at, [block * step, (block + 2) * step]))
        low, high = np.searchsorted(hashes, wanted[part]), np.searchsorted(hashes, wanted[part], "right")
        size = high - low
        p = np.repeat(at[part], size)
        q = places[np.repeat(high - np.cumsum(size), size) + np.arange(len(p))]
        shifts, often = np.unique(p - q, return_counts=True)
        for shift in shifts[np.argsort(-often, kind="stable")]:
            off = np.abs(p - q - shift)
            near = np.flatnonzero(off <= slack)
            near = near[np.lexsort((off[near], q[near]))]
            near = near[np.r_[True, np.diff(q[near]) > 0]]
            if len(near) + loose < max(least, best + 1):
                continue
            near = near[rising(p[near].tolist())]
            best = max(best, fit_windows(item, doc, q[near], p[near]))
            if best == count:
                return best
    return best if best >= least else 0


def stands_alone(opening: np.ndarray, places: np.ndarray, length: int) -> bool:
    """Whether so many tokens from one of the places are whole sentences or lines."""
    return bool((opening[places] & np.r_[opening, True][places + length]).any())


def compare_places(share: float):
    """Compare each text with its ``items`` and return those that it holds at one place."""
    schema = pa.schema([("row_key", pa.int64()), ("item_id", pa.int64()), ("n_windows", pa.int64()), ("share", pa.float64())])

    def read(text: str) -> tuple[np.ndarray, ...]:
        return find_tokens(*next(text_chunks(pa.array([text])))[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, found = {}, []
            for key, text, items in zip(*(batch.column(c) for c in ("row_key", "text", "items")), strict=True):
                doc, theirs = read(text.as_py()), {}
                for item_id, question in ((i["item_id"], i["text"]) for i in items.as_py()):
                    if question not in known:
                        item = read(question)
                        length = min(WINDOW, len(item[0]))
                        known[question] = item[1:3], hash_windows(*item, length), length
                    item, mine, length = known[question]
                    if length not in theirs:
                        theirs[length] = hash_windows(*doc, length)
                    count = len(item[0]) - length + 1
                    if length < WINDOW:
                        first, hashes, _ = theirs[length]
                        held = int(stands_alone(doc[3], first[np.isin(hashes, mine[1])], length))
                    else:
                        held = held_in_place(item, mine, doc[1:3], theirs[length], max(share * count, min(count, FEW)))
                    if held:
                        found.append({"row_key": key.as_py(), "item_id": item_id, "n_windows": held, "share": held / count})
            yield pa.RecordBatch.from_pylist(found, schema)

    return run


@in_small_batches
def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Benchmark items that documents contain, also with other numbers, names or units.

    Both sides are cut into windows of five tokens, which join by the hashes of
    their own tokens and of their templates.  A template has typed slots for
    numbers, names and units and three literals at least; a capitalised word
    that opens a sentence counts as a name or as a literal, whichever fits.  A
    fixed-size bitmap keeps windows of no item from being shuffled.

    Documents that hold ``share`` of an item's windows anywhere are then
    compared with it token by token: the windows must lie in the item's order,
    in a stretch of about its length, and each number, name or unit must stand
    for the same one throughout.  A document leaks an item if it holds ``share``
    of all its windows so, and four at least; shorter items need all.  Items of
    fewer than five tokens must be a whole sentence or line of the document.  Case and
    punctuation, signs of arithmetic included, make no difference.  Null texts
    hold nothing.  Returns row_key, item_id, n_windows and share.
    """
    schema = "id long, place long, hash long, sure boolean, length long"
    items = benchmark.where("item_id is not null and text is not null").select(F.xxhash64("item_id", "text").alias("id"), "item_id", "text").distinct()
    parts = stored(items.mapInArrow(hashed_windows(), schema), "items")
    sizes = parts.groupBy("id").agg(F.count_distinct(F.when(F.col("sure"), F.col("place"))).alias("n_item"))
    wanted = collect_bitmap(parts, F.pmod("hash", F.lit(FILTER_BITS)), FILTER_BITS)
    lengths = [r["length"] for r in parts.select("length").distinct().collect()]
    texts = docs.select(row_key().alias("id"), "text").mapInArrow(hashed_windows(wanted, lengths), schema)
    matches = texts.select(F.col("id").alias("row_key"), "hash").distinct().join(parts, "hash")
    held = matches.groupBy("row_key", "id").agg(F.count_distinct("place").alias("n_held")).join(sizes, "id").where(F.col("n_held") >= share * F.col("n_item"))
    asked = held.join(items, "id").groupBy("row_key").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    pairs = docs.select(row_key().alias("row_key"), "text").join(stored(asked, "candidates"), "row_key")
    found = pairs.mapInArrow(compare_places(share), "row_key long, item_id long, n_windows long, share double")
    best = stored(found, "leaks").groupBy("row_key", "item_id").agg(F.max(F.struct("share", "n_windows")).alias("best"))
    return best.select("row_key", "item_id", "best.n_windows", "best.share")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    key = free_name(docs, "row_key")
    leaks = find_leaks(docs, benchmark).select(F.col("row_key").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(leaks, key, "left_anti").drop(key)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain."""
    docs = documents(spark, root)
    leaks = find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.select("doc_id", row_key().alias("row_key")).join(leaks, "row_key").drop("row_key")
