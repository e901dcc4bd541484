"""Patient snapshots as of every past release, in one pass.

The snapshot of release r is what the monthly run would have produced had
only the rows of releases 1..r existed.  Replaying 35 releases one by one
would reread the warehouse 35 times; instead every staged row carries the
interval of releases in which it is present:

* a staged record is present from the release it was staged at (its
  ``release_num`` in the staged frame) until its claim's first void;
* a claim's categories can only change when one of its detail records is
  staged, so each claim gets a *version* per such release, and the
  categorization runs once per (claim, version) with the version as part
  of the claim key;
* cohort counts change only where a diagnosis record appears or is voided,
  so +1/-1 deltas at those releases and a running sum per (patient, group)
  give every count, with no per-release copy of the diagnoses.

Only the final, per-release results are expanded to releases, which is the
size of the history itself (enrollees x releases).  Every window here is
partitioned by a claim or a patient and holds at most one row per release.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators import categorize, cohorts, risk
from carelake.operators.staging import Staging
from carelake.schema import KEY4
from carelake.sources import lookups

VERSION = "as_of"
NEVER = 1 << 30


def _present_until(records: DataFrame, voids: DataFrame) -> DataFrame:
    """Attach the first release at which the record is gone (its claim's void).

    A void that arrived before the record was staged removes it at once, so
    such records are never present and are dropped here.
    """
    return (
        records.join(voids, KEY4, "left")
        .withColumn("_until", F.coalesce(F.col("void_release"), F.lit(NEVER)))
        .drop("void_release")
        .filter(F.col("_until") > F.col("release_num"))
    )


def _releases_between(start: str, end: str, last: int):
    """Releases r with start <= r < end and r <= last, as an array."""
    stop = F.least(F.col(end) - 1, F.lit(last))
    return F.when(F.col(start) <= stop, F.sequence(F.col(start), stop)).otherwise(F.array().cast("array<int>"))


# --- claim versions and their categories ------------------------------------------


def claim_versions(staging: Staging, records: DataFrame, last: int) -> DataFrame:
    """(KEY4, as_of, version_end): the releases at which a staged claim's
    detail set changes, each valid until the next one or the claim's void."""
    accepted = staging.accepted.select(*KEY4, F.col("release_num").alias("_first"))
    points = accepted.select(*KEY4, F.col("_first").alias(VERSION)).unionByName(
        records.select(*KEY4, F.col("release_num").alias(VERSION))
    )
    v = (
        points.distinct()
        .join(accepted, KEY4)
        .join(staging.voids, KEY4, "left")
        .withColumn("_until", F.coalesce(F.col("void_release"), F.lit(NEVER)))
        .filter((F.col(VERSION) >= F.col("_first")) & (F.col(VERSION) < F.col("_until")) & (F.col(VERSION) <= last))
    )
    nxt = F.lead(VERSION).over(Window.partitionBy(*KEY4).orderBy(VERSION))
    return v.select(*KEY4, VERSION, F.coalesce(nxt, F.col("_until")).alias("version_end"))


def versioned_categories(staging: Staging, code_lists: DataFrame, last: int) -> DataFrame:
    """Categories of every (claim, version)."""
    records = staging.claim_records(code_lists)
    versions = claim_versions(staging, records, last)
    keys = [*KEY4, VERSION]
    headers = staging.accepted.select(*KEY4, *categorize.HEADER_INPUTS).join(versions, KEY4)
    as_of = records.join(versions.select(*KEY4, VERSION), KEY4).filter(F.col("release_num") <= F.col(VERSION))
    return categorize.categorize_claims(
        headers,
        as_of,
        code_lists,
        keys,
        ("service_from_dt", "service_thru_dt", "version_end"),
    )


def risk_by_release(
    staging: Staging,
    enrollees: DataFrame,
    deliveries: DataFrame,
    code_lists: DataFrame,
    last: int,
    names: tuple[str, ...] = ("current", "program"),
) -> DataFrame:
    """(recipient_id, release_num) and the tier at each named anchor for releases
    1..last; patients without any anchor date have no row."""
    events = risk.acute_events(versioned_categories(staging, code_lists, last))
    by_release = events.select(
        "recipient_id",
        "service_from_dt",
        "event_type",
        F.explode(_releases_between(VERSION, "version_end", last)).alias("release_num"),
    )
    daily = (
        by_release.filter(F.col("service_from_dt").isNotNull())
        .groupBy("recipient_id", "release_num", "service_from_dt")
        .agg(F.bool_or(F.col("event_type") == "IP").alias("_ip"))
        .select("recipient_id", "release_num", "service_from_dt", F.when(F.col("_ip"), "IP").otherwise("ED").alias("event_type"))
    )
    grid = release_grid(enrollees, deliveries, last)
    dates = {name: column or "release_date" for name, column in risk.ANCHORS if name in names}
    anchors = grid.select(
        "recipient_id",
        "release_num",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("anchor"), F.col(d).cast("date").alias("anchor_date")) for n, d in dates.items()])
        ).alias("_a"),
    ).select("recipient_id", "release_num", "_a.anchor", "_a.anchor_date")
    anchors = anchors.filter(F.col("anchor_date").isNotNull()).withColumn(
        "window_start", F.add_months("anchor_date", -risk.LOOKBACK_MONTHS)
    )
    ev = daily.select(
        F.col("recipient_id").alias("_rid"), F.col("release_num").alias("_rel"), F.col("service_from_dt").alias("_day"), "event_type"
    )
    cond = (
        (anchors.recipient_id == ev._rid)
        & (anchors.release_num == ev._rel)
        & (ev._day >= anchors.window_start)
        & (ev._day <= anchors.anchor_date)
    )
    counts = anchors.join(ev, cond, "left").groupBy("recipient_id", "release_num", "anchor").agg(
        F.count_if(F.col("event_type") == "ED").alias("ed_count"),
        F.count_if(F.col("event_type") == "IP").alias("ip_count"),
    )
    tiers = counts.withColumn("tier", risk.risk_tier())
    return tiers.groupBy("recipient_id", "release_num").agg(
        *[F.max(F.when(F.col("anchor") == n, F.col("tier"))).alias(f"{n}_risk") for n in names]
    )


def release_grid(enrollees: DataFrame, deliveries: DataFrame, last: int) -> DataFrame:
    """Every enrollee at every release 1..last, with that release's date.  The
    release list is a small control table, exploded onto each enrollee row."""
    rows = deliveries.filter(F.col("release_num") <= last).select("release_num", "release_date").orderBy("release_num").collect()
    values = F.array(*[F.struct(F.lit(r[0]).alias("release_num"), F.lit(r[1]).alias("release_date")) for r in rows])
    columns = ["recipient_id", "program_age", "gender", *[column for _, column in risk.ANCHORS if column]]
    return enrollees.select(*columns, F.explode(values).alias("_r")).select(
        *columns, F.col("_r.release_num").cast("int").alias("release_num"), "_r.release_date"
    )


# --- cohorts by release ------------------------------------------------------------


def cohort_flags_by_release(staging: Staging, code_lists: DataFrame, last: int) -> DataFrame:
    """(recipient_id, release_num, family, group_name, qualifies) for every
    release at which the patient has rule matches, from running sums of
    inclusion and exclusion deltas."""
    records = _present_until(staging.detail_records("claim_diagnoses"), staging.voids)
    rules = lookups.cohort_rules(code_lists).withColumnRenamed("code", "diag_cd")
    hits = records.select("recipient_id", "diag_cd", "release_num", "_until").join(rules, "diag_cd")
    incl = (F.col("incl_excl") == "I").cast("long")
    excl = (F.col("incl_excl") == "E").cast("long")
    plus = hits.select("recipient_id", "family", "group_name", F.col("release_num").alias("at"), incl.alias("di"), excl.alias("de"))
    minus = hits.filter(F.col("_until") <= last).select(
        "recipient_id", "family", "group_name", F.col("_until").alias("at"), (-incl).alias("di"), (-excl).alias("de")
    )
    key = ["recipient_id", "family", "group_name"]
    steps = plus.unionByName(minus).groupBy(*key, "at").agg(F.sum("di").alias("di"), F.sum("de").alias("de"))
    w = Window.partitionBy(*key).orderBy("at")
    running = steps.select(
        *key,
        "at",
        F.sum("di").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("incl_count"),
        F.sum("de").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("excl_count"),
        F.coalesce(F.lead("at").over(w), F.lit(NEVER)).alias("_next"),
    )
    ratio = F.try_divide(F.col("incl_count").cast("double"), (F.col("incl_count") + F.col("excl_count")).cast("double"))
    qualifies = F.coalesce((ratio >= cohorts.required_ratio()) & (F.col("incl_count") >= 1), F.lit(False))
    return running.select(
        *key, qualifies.alias("qualifies"), F.explode(_releases_between("at", "_next", last)).alias("release_num")
    )


def diagnosed_by_release(staging: Staging, last: int) -> DataFrame:
    """(recipient_id, release_num) where the patient holds any staged diagnosis."""
    records = _present_until(staging.detail_records("claim_diagnoses"), staging.voids)
    plus = records.select("recipient_id", F.col("release_num").alias("at"), F.lit(1).alias("d"))
    minus = records.filter(F.col("_until") <= last).select("recipient_id", F.col("_until").alias("at"), F.lit(-1).alias("d"))
    steps = plus.unionByName(minus).groupBy("recipient_id", "at").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("recipient_id").orderBy("at")
    running = steps.select(
        "recipient_id",
        "at",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.coalesce(F.lead("at").over(w), F.lit(NEVER)).alias("_next"),
    )
    return running.filter(F.col("n") > 0).select(
        "recipient_id", F.explode(_releases_between("at", "_next", last)).alias("release_num")
    )


def profiles_by_release(
    staging: Staging,
    enrollees: DataFrame,
    deliveries: DataFrame,
    code_lists: DataFrame,
    last: int,
    mh_groups: Sequence[str] = (),
) -> DataFrame:
    """The diagnosis profile of every enrollee at releases 1..last, with the
    flags of the given mental-health groups."""
    flags = cohort_flags_by_release(staging, code_lists, last)
    wanted = {
        "scd": ("primary_rules", "SCD"),
        "prematurity": ("primary_rules", "Prematurity"),
        "epilepsy": ("primary_rules", "Epilepsy"),
        "brain_injury": ("primary_rules", "Brain_Injury"),
        "diabetes": ("primary_rules", "Diabetes"),
        "asthma": ("primary_rules", "Asthma"),
        "antenatal_care": ("pregnancy_rules", "Antenatal_care"),
        "delivery": ("pregnancy_rules", "Delivery"),
        "abortive": ("pregnancy_rules", "Abortive"),
    } | {cohorts.flag_column_name(g): ("mental_health_rules", g) for g in mh_groups}
    wide = flags.groupBy("recipient_id", "release_num").agg(
        *[
            F.max(F.when((F.col("family") == f) & (F.col("group_name") == g) & F.col("qualifies"), 1).otherwise(0)).alias(n)
            for n, (f, g) in wanted.items()
        ]
    )
    diagnosed = diagnosed_by_release(staging, last).withColumn("_dx", F.lit(True))
    grid = release_grid(enrollees, deliveries, last)
    j = grid.join(wide, ["recipient_id", "release_num"], "left").join(diagnosed, ["recipient_id", "release_num"], "left")
    for n in wanted:
        j = j.withColumn(n, F.coalesce(F.col(n), F.lit(0)).cast("int"))
    j = j.withColumn(
        "prematurity",
        F.when(F.col("program_age") > cohorts.PREMATURITY_MAX_AGE, F.lit(0)).otherwise(F.col("prematurity")).cast("int"),
    ).withColumn("icd_list", F.when(F.col("_dx"), F.lit("1")).otherwise(F.lit("0")))
    j = cohorts.primary_category(j)
    any_preg = (F.col("antenatal_care") == 1) | (F.col("delivery") == 1) | (F.col("abortive") == 1)
    gate = (F.col("program_age") > cohorts.PREGNANCY_MIN_AGE_EXCLUSIVE) & (F.col("gender") == cohorts.PREGNANCY_GENDER)
    return j.withColumn("preg_flag", F.when(any_preg & gate, 1).otherwise(0).cast("int"))


def snapshot_history(
    staging: Staging, enrollees: DataFrame, deliveries: DataFrame, code_lists: DataFrame, last: int
) -> DataFrame:
    """History rows for releases 1..last: condition flags, diagnosis category,
    pregnancy flag and the current and program risk tiers."""
    j = profiles_by_release(staging, enrollees, deliveries, code_lists, last)
    tiers = risk_by_release(staging, enrollees, deliveries, code_lists, last)
    out = j.join(tiers, ["recipient_id", "release_num"], "left")
    return out.select(
        "recipient_id", "release_num", "prematurity", "scd", "diagnosis_category", "preg_flag", "current_risk", "program_risk"
    )
