"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import WORD, documents, free_name, row_key, stored

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MOST_COPIES = 2
#: Documents of each size class (powers of two) of a source that may take or lose a copy to meet the target.
SPARE = 8


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: int) -> DataFrame:
    """Target words of every source: (source, source_no, source_size, target).

    Sources in code point order, null last, take the weights in turn and share
    ``budget`` times all words.  A target stops at ``most`` times its source's
    words and the rest is shared again.  This is the level at which the capped
    shares use up the budget; it is found from running sums over the sources in
    the order in which they reach their caps.  One row per source is sorted.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    ranked = named.withColumn("weight", turn).withColumn("cap", most * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = (budget * F.sum("source_size").over(everything) - before("cap")) / (F.sum("weight").over(everything) - before("weight"))
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_no", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def rate(tilt: Column, size: Column, mean: Column, most: int) -> Column:
    """Expected copies of a document: an exponential tilt in its size, up to ``most``."""
    return F.least(F.lit(float(most)), F.exp(F.least(F.lit(50.0), tilt * size / mean)))


def exact_sum(values: Column) -> Column:
    """A sum that does not depend on the order of its rows, as one of floating-point numbers would."""
    return F.sum(values.cast("decimal(38,9)")).cast("double")


def solve_tilts(sizes: DataFrame, targets: DataFrame, most: int, tolerance: float = 1e-7, rounds: int = 60) -> DataFrame:
    """The tilt of every source: adds ``mean`` and ``tilt`` to the targets.

    Of all rates between 0 and ``most`` whose words meet the targets, entropy
    balancing picks those closest to taking every document once (least relative
    entropy).  They have the form exp(tilt * size / mean size), cut at
    ``most``, where the tilts maximise a concave dual with one term per source.
    Each round is one Newton step for all sources at once, from sums over the
    counts of equal sizes; a step that leaves the known bracket of the root
    halves the bracket instead.
    """
    counts = stored(
        sizes.where("size > 0").groupBy("source_no", "size").agg(F.count("*").alias("n")), "sizes"
    )
    stats = counts.groupBy("source_no").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    reach = F.log(F.lit(2.0 * most)) * F.col("mean")
    drop = F.log(F.greatest(F.lit(1.0), F.col("source_size") / F.col("target"))) * F.col("mean")
    full = F.col("target") >= most * F.col("source_size")
    state = stored(
        targets.join(stats, "source_no")
        .withColumn("low", -drop - 1)
        .withColumn("high", reach)
        .withColumn("tilt", F.when(full, reach).otherwise(0.0))
        .withColumn("done", full),
        "tilts",
    )
    for _ in range(rounds):
        size, copies = F.col("size").cast("double"), rate(F.col("tilt"), F.col("size"), F.col("mean"), most)
        words = exact_sum(F.col("n") * size * copies)
        slope = exact_sum(F.when(copies < most, F.col("n") * size * size / F.col("mean") * copies).otherwise(0.0))
        sums = (
            counts.join(state.where("not done").select("source_no", "tilt", "mean"), "source_no")
            .groupBy("source_no")
            .agg(words.alias("words"), slope.alias("slope"))
        )
        gap = F.col("target") - F.col("words")
        newton = F.col("tilt") + gap / F.col("slope")
        state = stored(
            state.join(sums, "source_no", "left")
            .withColumn("done", F.col("done") | (F.abs(gap) <= tolerance * F.col("target")) | (F.col("high") - F.col("low") < 1e-12))
            .withColumn("low", F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap < 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn(
                "tilt",
                F.when(F.col("done"), F.col("tilt"))
                .when((F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high")), newton)
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
            .drop("words", "slope"),
            "tilts",
        )
        if state.where("not done").isEmpty():
            break
    return state.select("source_no", "source_size", "target", "mean", "tilt")


def settle(drawn: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Single copies to add or take back, so that each source comes close to its target: (row_key, source_no, change).

    A bounded number of documents of every size class stands by.  From the
    largest down, one takes or loses a copy when that brings the total closer.
    Which ones stand by depends on their ids and texts alone, so the mix is the same
    however the table is split.  Documents that repeat both take the change
    together, as one document of their joint size.
    """
    order = F.xxhash64("row_key", F.lit("spare"))
    alike = drawn.where("size > 0").groupBy("source_no", "row_key", "size", "copies").agg(F.count("*").alias("rows"))
    spare = alike.groupBy("source_no", F.floor(F.log2("size")).alias("level"), F.pmod(order, F.lit(SPARE)).alias("slot"))
    spares = spare.agg(F.min(F.struct("rows", order.alias("order"), "row_key", "size", "copies")).alias("s"))
    joint = (F.col("s.size") * F.col("s.rows")).alias("size")
    lists = spares.groupBy("source_no").agg(
        F.sort_array(F.collect_list(F.struct(joint, "s.row_key", "s.copies")), asc=False).alias("spares")
    )
    missing = drawn.groupBy("source_no").agg(F.sum(F.col("size") * F.col("copies")).alias("words")).join(targets, "source_no")
    start = F.struct((F.col("target") - F.col("words")).alias("left"), F.array().cast("array<struct<row_key:bigint,change:int>>").alias("moves"))

    def step(acc: Column, s: Column) -> Column:
        change = (
            F.when((acc["left"] > s["size"] / 2) & (s["copies"] < most), 1)
            .when((acc["left"] < -s["size"] / 2) & (s["copies"] > 0), -1)
            .otherwise(0)
        )
        move = F.array(F.struct(s["row_key"].alias("row_key"), change.alias("change")))
        return F.struct(
            (acc["left"] - change * s["size"]).alias("left"),
            F.when(change != 0, F.concat(acc["moves"], move)).otherwise(acc["moves"]).alias("moves"),
        )

    moves = lists.join(missing, "source_no").select("source_no", F.explode(F.aggregate("spares", start, step, lambda a: a["moves"])).alias("m"))
    return moves.select("m.row_key", "source_no", "m.change")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most: int = MOST_COPIES
) -> DataFrame:
    """How many copies of each document a mix takes so that sources meet their target words.

    The size of a document is its number of words; a null text has none and is
    taken once at most.  Rates from ``solve_tilts`` become whole copies by a
    draw that depends only on the document, so reruns agree; ``settle`` then
    corrects the sum of each source.  Returns one row per input row: doc_id,
    size, source_size, target, copies, taken (words, repeats counted), row_key.
    """
    sizes = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            row_key().alias("row_key"),
        ),
        "documents",
    )
    targets = stored(source_targets(sizes, weights, budget, most), "targets")
    numbered = sizes.join(targets.select(F.col("source").alias("name"), "source_no"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    tilts = solve_tilts(numbered, targets.drop("source"), most)
    draw = F.pmod(F.xxhash64("row_key", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    expected = F.coalesce(rate(F.col("tilt"), F.col("size"), F.col("mean"), most), F.lit(1.0))
    drawn = stored(
        numbered.join(targets.drop("source"), "source_no")
        .join(tilts.select("source_no", "mean", "tilt"), "source_no", "left")
        .withColumn("copies", F.floor(expected + draw).cast("int"))
        .drop("mean", "tilt", "source"),
        "draws",
    )
    moves = settle(drawn, targets.select("source_no", "target"), most)
    copies = F.col("copies") + F.coalesce("change", F.lit(0))
    return (
        drawn.join(moves, ["row_key", "source_no"], "left")
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "row_key")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, numbered from 1 in ``copy``."""
    mixed = mix_sources(docs).groupBy("row_key").agg(F.max("copies").alias("copies")).where("copies > 0")
    key, copy = free_name(docs, "row_key"), free_name(docs, "copy")
    chosen = mixed.select(F.col("row_key").alias(key), F.explode(F.sequence(F.lit(1), "copies")).alias(copy))
    return docs.withColumn(key, row_key()).join(chosen, key).drop(key)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents by source: words that it takes of each."""
    return mix_sources(documents(spark, root)).drop("copies", "row_key")
