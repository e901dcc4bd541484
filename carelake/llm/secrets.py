"""Secret scanning over versioned texts with a ledger of what has been scanned."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import documents
from carelake.session import checkpoint_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
    Rule("pem", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<start:int,rank:int,kind:string,finish:int>>"
LEDGER = {"blob": "string", "rules": "array<string>", "spans": SPANS}


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """All leftmost, non-overlapping matches of a rule, as code point spans.

    Splitting by the pattern gives the pieces between the matches; their
    lengths and those of the matches add up to positions.
    """
    pattern = F.lit(rule.pattern)
    state = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        finish = start + part["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), finish.alias("finish"))
        found = F.when(part["judged"] >= rule.least, F.concat(acc["found"], F.array(span))).otherwise(acc["found"])
        return F.struct(finish.alias("at"), found.alias("found"))

    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = matches if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.transform(
        F.arrays_zip(F.split(text, rule.pattern).alias("gap"), matches.alias("hit"), judged.alias("judged")),
        lambda p: F.struct(
            F.char_length(p["gap"]).alias("gap"),
            F.coalesce(F.char_length(p["hit"]), F.lit(0)).alias("size"),
            F.coalesce(F.char_length(p["judged"]), F.lit(0)).alias("judged"),
        ),
    )
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, state, step, lambda s: s["found"])).otherwise(F.array().cast(SPANS))


def scan_new_blobs(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the texts that the ledger does not have yet, and add them to it.

    A text is stored under its SHA-256 digest (``blob``), however many paths
    and versions hold it.  A ledger row says which rule versions a blob has
    been scanned with and what they found.  A blob with all rules done is not
    read again; after a rule changes, only that rule runs.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    blobs = versions.select(text.alias("text"), F.sha2(text, 256).alias("blob"))
    past = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    pending = blobs.join(past, "blob", "left").where(
        F.col("done").isNull() | (F.size(F.array_except(F.array(*[F.lit(r.label) for r in rules]), F.col("done"))) > 0)
    )
    one = pending.groupBy("blob").agg(F.first("text").alias("text"), F.first("done").alias("done"))
    todo = {r: ~F.coalesce(F.array_contains("done", r.label), F.lit(False)) for r in rules}
    found = [F.when(todo[r], find_spans(F.col("text"), r, i)).otherwise(F.array().cast(SPANS)) for i, r in enumerate(rules)]
    one.select(
        "blob",
        F.array_compact(F.array(*[F.when(todo[r], F.lit(r.label)) for r in rules])).alias("rules"),
        F.concat(*found).alias("spans"),
    ).write.mode("append").parquet(ledger)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; a ledger that does not exist yet is created empty."""
    empty = spark.range(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in LEDGER.items()])
    empty.write.mode("ignore").parquet(ledger)
    return spark.read.schema(", ".join(f"{name} {kind}" for name, kind in LEDGER.items())).parquet(ledger)


def findings(versions: DataFrame, ledger: str) -> DataFrame:
    """Join the ledger back to every path and version: all columns but text, plus blob and spans."""
    spans = read_ledger(versions.sparkSession, ledger).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    named = versions.withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256)).drop("text", "spans")
    return named.join(spans, "blob", "left")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the base kinds' spans, and all spans.

    A span reads ``kind:start:end`` in code points, end exclusive.  A null
    text is empty and has none.
    """
    docs = documents(spark, root).select("doc_id", "text")
    ledger = f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"
    scan_new_blobs(docs, ledger)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["finish"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of(*BASE_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return findings(docs, ledger).select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
