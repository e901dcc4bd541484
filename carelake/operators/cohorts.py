"""Diagnosis cohorts per patient.

Diagnosis records are first counted per (patient, code, version) -- a hash
aggregate with map-side combining, so a code that holds a tenth of all rows
costs nothing special -- and only those counts meet the rule lists, which
are broadcast after a size check.  All three rule families come out of one
join and one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources import lookups

PRIMARY_GROUPS = ("Asthma", "Diabetes", "Brain_Injury", "Epilepsy", "Prematurity", "SCD")
PREGNANCY_GROUPS = ("Antenatal_care", "Delivery", "Abortive")
# Age above which a prematurity diagnosis no longer counts.
PREMATURITY_MAX_AGE = 3
# Age above which a pregnancy diagnosis sets the pregnancy flag.
PREGNANCY_MIN_AGE_EXCLUSIVE = 10
PREGNANCY_GENDER = "Female"


def diagnosis_counts(staged_diagnoses: DataFrame) -> DataFrame:
    """Staged diagnosis records per (recipient_id, diag_cd, icd_version); codes
    compare exactly as stored."""
    return staged_diagnoses.groupBy("recipient_id", "diag_cd", "icd_version").agg(
        F.count(F.lit(1)).alias("icd_count")
    )


def required_ratio(group_col: str = "group_name", ratios: dict | None = None, default: float | None = None):
    ratios = lookups.GROUP_RATIOS if ratios is None else ratios
    default = lookups.DEFAULT_RATIO if default is None else default
    expr = F.lit(default)
    for group, ratio in ratios.items():
        expr = F.when(F.col(group_col) == group, F.lit(ratio)).otherwise(expr)
    return expr


def cohort_membership(
    counts: DataFrame,
    rules: DataFrame,
    ratios: dict | None = None,
    default_ratio: float | None = None,
    min_incl_count: int = 1,
) -> DataFrame:
    """Whether each patient's inclusion codes outweigh exclusion codes per group.

    Codes match exactly, ignoring ICD version; a repeated rule row counts
    twice.  A patient qualifies when I / (I + E) >= the group's ratio and
    I >= ``min_incl_count``; at ratio 1 a single exclusion vetoes.
    """
    r = rules.select("family", "group_name", F.col("code").alias("diag_cd"), "incl_excl")
    j = counts.join(r, "diag_cd")
    agg = j.groupBy("recipient_id", "family", "group_name").agg(
        F.coalesce(F.sum(F.when(F.col("incl_excl") == "I", F.col("icd_count"))), F.lit(0)).cast("bigint").alias("incl_count"),
        F.coalesce(F.sum(F.when(F.col("incl_excl") == "E", F.col("icd_count"))), F.lit(0)).cast("bigint").alias("excl_count"),
    )
    ratio = F.try_divide(F.col("incl_count").cast("double"), (F.col("incl_count") + F.col("excl_count")).cast("double"))
    return agg.withColumn("incl_ratio", ratio).withColumn(
        "qualifies",
        F.coalesce(
            (F.col("incl_ratio") >= required_ratio(ratios=ratios, default=default_ratio))
            & (F.col("incl_count") >= min_incl_count),
            F.lit(False),
        ),
    )


def cohort_groups(code_lists: DataFrame) -> list[tuple[str, str]]:
    """Distinct (family, group_name) of the rule lists, sorted.  The rule lists
    are a small control table; their group names define output columns."""
    rows = (
        lookups.cohort_rules(code_lists)
        .filter(F.col("group_name").isNotNull())
        .select("family", "group_name")
        .distinct()
        .collect()
    )
    return sorted((r.family, r.group_name) for r in rows)


def cohort_flags(enrollees: DataFrame, membership: DataFrame, groups: list[tuple[str, str]]) -> DataFrame:
    """One 0/1 flag per enrollee and cohort group, for every enrollee.

    The (enrollee, group) grid comes from exploding the group list on each
    enrollee row, so it stays partitioned with the enrollees.
    """
    grid = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(g).alias("group_name")) for f, g in groups])
    base = enrollees.select("recipient_id", F.explode(grid).alias("_g")).select(
        "recipient_id", "_g.family", "_g.group_name"
    )
    hits = membership.filter("qualifies").select("recipient_id", "family", "group_name", F.lit(1).alias("_q"))
    return base.join(hits, ["recipient_id", "family", "group_name"], "left").select(
        "recipient_id", "family", "group_name", F.coalesce("_q", F.lit(0)).cast("int").alias("flag")
    )


def flag_column_name(group_name: str) -> str:
    return group_name.lower()


def wide_flags(membership: DataFrame, family: str, groups: list[str]) -> DataFrame:
    """Per patient with any membership row in ``family``: one 0/1 column per
    group (a conditional aggregate, i.e. a pivot with a fixed value list)."""
    m = membership.filter(F.col("family") == family)
    return m.groupBy("recipient_id").agg(
        *[
            F.max(F.when((F.col("group_name") == g) & F.col("qualifies"), 1).otherwise(0)).alias(flag_column_name(g))
            for g in groups
        ]
    )


def _attach_flags(enrollees: DataFrame, flags: DataFrame, groups: list[str]) -> DataFrame:
    names = [flag_column_name(g) for g in groups]
    j = enrollees.join(flags, "recipient_id", "left")
    return j.select(*enrollees.columns, *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in names])


def primary_conditions(enrollees: DataFrame, membership: DataFrame, counts: DataFrame, release: int) -> DataFrame:
    """Primary-condition flags per enrollee, prematurity cleared above age 3
    (age 3 and NULL age keep it), and icd_list '1' when the enrollee has any
    staged diagnosis."""
    flags = wide_flags(membership, "primary_rules", list(PRIMARY_GROUPS))
    diagnosed = counts.select("recipient_id").distinct().withColumn("_dx", F.lit(True))
    base = _attach_flags(enrollees.select("recipient_id", "program_age"), flags, list(PRIMARY_GROUPS))
    out = base.join(diagnosed, "recipient_id", "left")
    return out.select(
        "recipient_id",
        "program_age",
        "asthma",
        "diabetes",
        "brain_injury",
        "epilepsy",
        F.when(F.col("program_age") > PREMATURITY_MAX_AGE, F.lit(0)).otherwise(F.col("prematurity")).cast("int").alias("prematurity"),
        "scd",
        F.when(F.col("_dx"), F.lit("1")).otherwise(F.lit("0")).alias("icd_list"),
        F.lit(release).cast("int").alias("release_num"),
    )


def primary_category(conditions: DataFrame) -> DataFrame:
    """One diagnosis category per enrollee, first match wins."""
    c = F.col
    category = (
        F.when(c("icd_list") == "0", "NA")
        .when(c("scd") == 1, "SCD")
        .when(c("prematurity") == 1, "Prematurity")
        .when((c("epilepsy") == 1) | (c("brain_injury") == 1), "Neurological")
        .when(c("diabetes") == 1, "Diabetes")
        .when(c("asthma") == 1, "Asthma")
        .otherwise("Other")
    )
    return conditions.withColumn("diagnosis_category", category)


def mental_health_flags(enrollees: DataFrame, membership: DataFrame, groups: list[str], release: int) -> DataFrame:
    flags = wide_flags(membership, "mental_health_rules", groups)
    out = _attach_flags(enrollees.select("recipient_id"), flags, groups)
    return out.withColumn("release_num", F.lit(release).cast("int"))


def pregnancy_flag(enrollees: DataFrame, membership: DataFrame, release: int) -> DataFrame:
    """Pregnancy cohort flags (not gated) and the overall flag, set only for
    program age above 10 and gender exactly 'Female'."""
    flags = wide_flags(membership, "pregnancy_rules", list(PREGNANCY_GROUPS))
    out = _attach_flags(enrollees.select("recipient_id", "gender", "program_age"), flags, list(PREGNANCY_GROUPS))
    any_flag = (F.col("antenatal_care") == 1) | (F.col("delivery") == 1) | (F.col("abortive") == 1)
    gate = (F.col("program_age") > PREGNANCY_MIN_AGE_EXCLUSIVE) & (F.col("gender") == PREGNANCY_GENDER)
    return out.withColumn("preg_flag", F.when(any_flag & gate, 1).otherwise(0).cast("int")).withColumn(
        "release_num", F.lit(release).cast("int")
    )


def mental_health_groups(code_lists: DataFrame) -> list[str]:
    return [g for f, g in cohort_groups(code_lists) if f == "mental_health_rules"]


def diagnosis_profile(
    enrollees: DataFrame,
    staged_diagnoses: DataFrame,
    code_lists: DataFrame,
    release: int,
    mh_groups: list[str] | None = None,
) -> DataFrame:
    """All cohort families for every enrollee from one count and one join."""
    counts = diagnosis_counts(staged_diagnoses)
    membership = cohort_membership(counts, lookups.cohort_rules(code_lists))
    mh_groups = mental_health_groups(code_lists) if mh_groups is None else mh_groups
    primary = primary_category(primary_conditions(enrollees, membership, counts, release))
    mental = mental_health_flags(enrollees, membership, mh_groups, release)
    preg = pregnancy_flag(enrollees, membership, release)
    mh_cols = [flag_column_name(g) for g in mh_groups]
    return (
        primary.select(
            "recipient_id", "asthma", "diabetes", "brain_injury", "epilepsy", "prematurity", "scd",
            "icd_list", "diagnosis_category",
        )
        .join(mental.select("recipient_id", *mh_cols), "recipient_id")
        .join(preg.select("recipient_id", "antenatal_care", "delivery", "abortive", "preg_flag"), "recipient_id")
        .withColumn("release_num", F.lit(release).cast("int"))
    )
