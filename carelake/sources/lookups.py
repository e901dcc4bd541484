"""Lookup tables: the shipped category tables and the caller's code lists.

The shipped tables are constant and tiny (tens of rows), so broadcasting
them is always safe.  Caller code lists go through a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Emergency-department revenue codes (an inpatient claim with one began in the ED).
ED_REVENUE_CODES = ("0450", "0451", "0452", "0456", "0459", "0981")

# Outpatient revenue-code ranks: (rank, level-2 category, code ranges, inclusive).
# Level 3 is level 2 + '_OP'; a lower rank wins.  170 four-character codes.
OUTPATIENT_REVENUE_RANKS = (
    (1, "EMERGENCY", "0450-0452, 0456, 0459, 0981"),
    (2, "OUTPATIENT_SURGERY", "0360-0362, 0367, 0369, 0481, 0490, 0499, 0790, 0799"),
    (4, "OBSERVATION", "0760-0762, 0769"),
    (
        5,
        "OTHER",
        "0420-0424, 0429-0434, 0439-0444, 0449, 0480, 0482-0483, 0489, 0720-0724, 0729-0732, "
        "0739, 0800-0804, 0809, 0820-0825, 0829-0835, 0839-0845, 0849-0855, 0859, 0880-0882, "
        "0889, 0900-0919, 0944-0945, 1000-1005",
    ),
    (
        6,
        "RADIOLOGY",
        "0320-0324, 0329-0333, 0335, 0339-0344, 0349-0352, 0359, 0400-0404, 0409, 0610-0619",
    ),
    (7, "LABORATORY", "0300-0307, 0309-0312, 0314, 0319"),
)

# Outpatient HCPCS override lists: list name -> (level 2, level 3, rank).
HCPCS_OVERRIDES = {
    "OUTPATIENT_OP": ("OUTPATIENT", "OUTPATIENT_OP", 3),
    "AMBULANCE_OP": ("ANCILLARY", "AMBULANCE_OP", 8),
    "DME_OP": ("ANCILLARY", "DME_OP", 9),
    "HOME_HEALTH_OP": ("ANCILLARY", "HOME_HEALTH_OP", 10),
}

UNCLASSIFIED = ("UNCLASSIFIED", "UNCLASSIFIED", 15)

# Reporting roll-up: (level 1, level 2, level 3) -> (roll-up category, visit).
ROLLUP = (
    ("INPATIENT", "INPATIENT", "EMERGENCY_IP", "ED", 1),
    ("INPATIENT", "INPATIENT", "INPATIENT_IP", "INPATIENT", 1),
    ("INPATIENT", "HOSPICE", "HOSPICE_IP", "OTHER", 1),
    ("INPATIENT", "OTHER", "OTHER_IP", "OTHER", 1),
    ("INPATIENT", "SNF", "SNF_IP", "OTHER", 1),
    ("NIPS", "EMERGENCY", "EMERGENCY_PROF", "ED", 0),
    ("NIPS", "CONSULTATION", "INPATIENT_CONSULT", "INPATIENT", 0),
    ("NIPS", "INPATIENT", "INPATIENT_PROF", "INPATIENT", 0),
    ("NIPS", "ADMINISTERED_DRUGS", "ADMINISTERED_DRUGS", "OTHER", 0),
    ("NIPS", "ADMINISTRATION_OF_DRUGS", "ADMINISTRATION_OF_DRUGS", "OTHER", 0),
    ("NIPS", "CONSULTATION", "OTHER_CONSULT", "OTHER", 0),
    ("NIPS", "DENTAL_PROCEDURES", "DENTAL_PROCEDURES", "OTHER", 0),
    ("NIPS", "IMMUNIZATION", "IMMUNIZATION_PROF", "OTHER", 0),
    ("NIPS", "LABORATORY", "LABORATORY_PROF", "OTHER", 0),
    ("NIPS", "MENTAL_COMMUNITY_HEALTH", "COMMUNITY_HEALTH_PROF", "OTHER", 0),
    ("NIPS", "MENTAL_COMMUNITY_HEALTH", "MENTAL_HEALTH_PROF", "OTHER", 0),
    ("NIPS", "OTHER", "OTHER_PROF", "OTHER", 0),
    ("NIPS", "RADIOLOGY", "RADIOLOGY_PROF", "OTHER", 0),
    ("NIPS", "SURGERY", "SURGERY_PROF", "OTHER", 0),
    ("NIPS", "TRANSPORTATION", "TRANSPORTATION", "OTHER", 0),
    ("NIPS", "CONSULTATION", "OFFICE_CONSULT", "OUTPATIENT", 1),
    ("NIPS", "CONSULTATION", "OUTPATIENT_CONSULT", "OUTPATIENT", 1),
    ("NIPS", "OUTPATIENT_VISIT", "HOME_VISIT", "OUTPATIENT", 1),
    ("NIPS", "OUTPATIENT_VISIT", "HOSPITAL_OUTPATIENT_VISIT", "OUTPATIENT", 1),
    ("NIPS", "OUTPATIENT_VISIT", "OFFICE_VISIT", "OUTPATIENT", 1),
    ("NIPS", "OUTPATIENT_VISIT", "OTHER_OUTPATIENT_VISIT", "OUTPATIENT", 1),
    ("NIPS", "OUTPATIENT_VISIT", "RURAL_HEALTH_CLINIC_VISIT", "OUTPATIENT", 1),
    ("NIPS", "OUTPATIENT_VISIT", "TELEPHONE_VISIT", "OUTPATIENT", 1),
    ("NIPS", "PREVENTIVE_VISIT", "PREVENTIVE_VISIT", "OUTPATIENT", 1),
    ("OUTPATIENT", "EMERGENCY", "EMERGENCY_OP", "ED", 1),
    ("OUTPATIENT", "LABORATORY", "LABORATORY_OP", "OTHER", 0),
    ("OUTPATIENT", "OTHER", "OTHER_OP", "OTHER", 0),
    ("OUTPATIENT", "RADIOLOGY", "RADIOLOGY_OP", "OTHER", 0),
    ("OUTPATIENT", "OBSERVATION", "OBSERVATION_OP", "OTHER", 1),
    ("OUTPATIENT", "OUTPATIENT_SURGERY", "OUTPATIENT_SURGERY_OP", "OTHER", 1),
    ("OUTPATIENT", "UNCLASSIFIED", "UNCLASSIFIED", "OTHER", 1),
    ("OUTPATIENT", "OUTPATIENT", "OUTPATIENT_OP", "OUTPATIENT", 1),
)

# Cohort rule families held in the code lists, and their required inclusion ratios.
RULE_FAMILIES = ("primary_rules", "mental_health_rules", "pregnancy_rules")
GROUP_RATIOS = {"SCD": 0.75}
DEFAULT_RATIO = 1.0


def expand_code_ranges(spec: str) -> list[str]:
    """'0450-0452, 0456' -> ['0450', '0451', '0452', '0456'] (width kept)."""
    codes: list[str] = []
    for part in spec.split(","):
        part = part.strip()
        if "-" in part:
            lo, hi = part.split("-")
            codes.extend(str(n).zfill(len(lo)) for n in range(int(lo), int(hi) + 1))
        else:
            codes.append(part)
    return codes


def revenue_ranks(spark: SparkSession) -> DataFrame:
    """revenue_cd -> (category2, category3, line_rank) for outpatient lines."""
    rows = [
        (code, cat2, f"{cat2}_OP", rank)
        for rank, cat2, spec in OUTPATIENT_REVENUE_RANKS
        for code in expand_code_ranges(spec)
    ]
    return spark.createDataFrame(rows, "revenue_cd string, category2 string, category3 string, line_rank int")


def rank_categories(spark: SparkSession) -> DataFrame:
    """line_rank -> (category2, category3); each rank carries exactly one category."""
    rows = {(rank, cat2, f"{cat2}_OP") for rank, cat2, _ in OUTPATIENT_REVENUE_RANKS}
    rows |= {(rank, c2, c3) for c2, c3, rank in HCPCS_OVERRIDES.values()}
    rows.add((UNCLASSIFIED[2], UNCLASSIFIED[0], UNCLASSIFIED[1]))
    return spark.createDataFrame(sorted(rows), "line_rank int, category2 string, category3 string")


def rollup_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(ROLLUP),
        "category1 string, category2 string, category3 string, rollup_category string, visit int",
    )


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV code table with a header row and an explicit schema, so codes
    such as revenue '0450' keep their leading zeros."""
    return spark.read.csv(path, header=True, schema=schema)


def read_code_files(spark: SparkSession, procedure_file: str, hcpcs_file: str) -> DataFrame:
    """Code lists from a caller's two CSV files (code, category, with a header line),
    in the shape of the table below.  Codes are text: '0450' keeps its zero."""
    files = {"procedure_categories": procedure_file, "hcpcs_categories": hcpcs_file}
    lists = [
        read_lookup_csv(spark, path, "code string, category string").select(F.lit(name).alias("list_name"), "code", "category")
        for name, path in files.items()
    ]
    return lists[0].unionByName(lists[1])


# --- caller code lists: one table with a list_name column --------------------


def code_list(code_lists: DataFrame, name: str) -> DataFrame:
    return code_lists.filter(F.col("list_name") == F.lit(name))


def cohort_rules(code_lists: DataFrame) -> DataFrame:
    """(family, group_name, code, incl_excl) for the three cohort rule lists.
    Repeated rule rows are kept: each one counts."""
    return code_lists.filter(F.col("list_name").isin(*RULE_FAMILIES)).select(
        F.col("list_name").alias("family"), "group_name", "code", "incl_excl"
    )


def procedure_categories(code_lists: DataFrame) -> DataFrame:
    """proc_cd -> professional level-2 category, one row per code."""
    return (
        code_list(code_lists, "procedure_categories")
        .groupBy(F.col("code").alias("proc_cd"))
        .agg(F.min("category").alias("proc_category2"))
    )


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def hcpcs_categories(code_lists: DataFrame) -> DataFrame:
    """revenue_hcpcs_cd -> override (category2, category3, line_rank); a code on
    several lists takes the highest rank.  List names map to ranks and ranks
    to categories through literal maps, so the lookup stays one small
    aggregate over the code lists."""
    rank_of = _literal_map((name, rank) for name, (_, _, rank) in HCPCS_OVERRIDES.items())
    cat2_of = _literal_map((rank, c2) for c2, _, rank in HCPCS_OVERRIDES.values())
    cat3_of = _literal_map((rank, c3) for _, c3, rank in HCPCS_OVERRIDES.values())
    ranked = code_list(code_lists, "hcpcs_categories").select(
        F.col("code").alias("revenue_hcpcs_cd"), rank_of[F.col("category")].alias("_rank")
    )
    best = ranked.filter(F.col("_rank").isNotNull()).groupBy("revenue_hcpcs_cd").agg(F.max("_rank").alias("hcpcs_rank"))
    return best.select(
        "revenue_hcpcs_cd",
        cat2_of[F.col("hcpcs_rank")].alias("hcpcs_category2"),
        cat3_of[F.col("hcpcs_rank")].alias("hcpcs_category3"),
        F.col("hcpcs_rank").cast("int").alias("hcpcs_rank"),
    )


def ccs_grouper(code_lists: DataFrame) -> DataFrame:
    """(code upper-cased, icd_version) -> (ccs_category, chronic_indicator), one row each."""
    return (
        code_list(code_lists, "ccs_grouper")
        .groupBy(F.upper("code").alias("ccs_code"), F.col("icd_version").alias("ccs_icd_version"))
        .agg(
            F.min(F.struct(F.col("category"), F.col("chronic_ind"))).alias("_g"),
        )
        .select(
            "ccs_code",
            "ccs_icd_version",
            F.col("_g.category").alias("ccs_category_new"),
            F.col("_g.chronic_ind").alias("chronic_indicator_new"),
        )
    )
