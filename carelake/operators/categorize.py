"""Three-level service categories and utilisation counts per staged claim.

Three branches, first match wins: inpatient (record type 'I' with a staged
facility row), outpatient ('O' with a facility row), professional (a staged
professional row and a staged procedure row).  ``categorize_claims`` reads the
records of all detail tables in one frame (``claim_records``), reduces them to
one row per claim in one aggregate, joins that to the headers and then picks
the branch: a task sorts and groups the records once, not once for each table.
The other functions show the lines and values behind one branch.  The constant
category tables are tiny and broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.schema import KEY4
from carelake.sources import lookups

CLAIM_CATEGORY_COLUMNS = [
    "category1",
    "category2",
    "category3",
    "rollup_category",
    "visit",
    "service_count",
    "procedure_count",
    "visit_inpatient_days",
    "encounter",
]

# Header columns the categorization reads.
HEADER_INPUTS = ["record_id_cd", "service_from_dt", "service_thru_dt"]

# Professional level 3 for telephone visits: these procedure codes.
TELEPHONE_VISIT_CODES = (
    "99441", "99442", "99443", "99444", "99445", "99446", "99447", "99448", "99449",
    "G0425", "G0426", "G0427",
)
# Professional level-2 categories whose level 3 is the level 2 plus '_PROF'.
PROF_SUFFIX_CATEGORIES = ("LABORATORY", "EMERGENCY", "INPATIENT", "RADIOLOGY", "IMMUNIZATION", "SURGERY", "OTHER")


def facility_claims(headers: DataFrame, facility: DataFrame, record_id: str, keys: list[str] = KEY4) -> DataFrame:
    """Staged headers of one record type that have a staged facility row."""
    fac = facility.select(*keys, "ub_type_of_bill_cd")
    h = headers.select(*keys, *HEADER_INPUTS)
    return h.filter(F.col("record_id_cd") == record_id).join(fac, keys)


# --- inpatient -----------------------------------------------------------------


def inpatient_facility_type(bill_type: Column) -> Column:
    """Level 2 from the bill type: 111-129 INPATIENT, 211-289 SNF, 811-829
    HOSPICE; multiples of 10, other values and NULL give OTHER."""
    not_round = (bill_type % 10) != 0
    return (
        F.when(bill_type.between(111, 129) & not_round, "INPATIENT")
        .when(bill_type.between(211, 289) & not_round, "SNF")
        .when(bill_type.between(811, 829) & not_round, "HOSPICE")
        .otherwise("OTHER")
    )


def inpatient_claims(headers: DataFrame, facility: DataFrame, keys: list[str] = KEY4) -> DataFrame:
    """Inpatient claims with bill type, category1 and category2."""
    ip = facility_claims(headers, facility, "I", keys)
    bill_type = F.col("ub_type_of_bill_cd").try_cast("int")
    return ip.withColumn("bill_type", bill_type).withColumn("category1", F.lit("INPATIENT")).withColumn(
        "category2", inpatient_facility_type(F.col("bill_type"))
    )


def revenue_claim_stats(revenue: DataFrame, keys: list[str] = KEY4) -> DataFrame:
    """Per claim: any ED revenue line, billed lines (without the total line
    0001) and all lines.  Partial aggregation runs before the shuffle."""
    return revenue.groupBy(*keys).agg(
        F.bool_or(F.col("revenue_cd").isin(*lookups.ED_REVENUE_CODES)).alias("has_ed"),
        F.count_if(F.col("revenue_cd") != "0001").alias("billed_lines"),
        F.count(F.lit(1)).alias("revenue_lines"),
    )


def procedure_counts(procedures: DataFrame, keys: list[str] = KEY4) -> DataFrame:
    """Per claim: procedure records with a non-NULL code (not distinct)."""
    return procedures.groupBy(*keys).agg(F.count("proc_cd").alias("procedure_count"))


def inpatient_branch(
    headers: DataFrame, facility: DataFrame, revenue: DataFrame, procedures: DataFrame, keys: list[str] = KEY4
) -> DataFrame:
    """Inpatient claims with level 3, service count, procedure count and days."""
    ip = inpatient_claims(headers, facility, keys)
    stats = revenue_claim_stats(revenue, keys).select(*keys, "has_ed", "billed_lines")
    procs = procedure_counts(procedures, keys)
    out = ip.join(stats, keys, "left").join(procs, keys, "left")
    return out.select(
        *keys,
        "service_from_dt",
        "service_thru_dt",
        "bill_type",
        "category1",
        "category2",
        F.coalesce(F.col("has_ed"), F.lit(False)).alias("has_ed"),
        F.when(F.col("has_ed"), F.lit("EMERGENCY_IP"))
        .otherwise(F.concat(F.col("category2"), F.lit("_IP")))
        .alias("category3"),
        F.coalesce(F.col("billed_lines"), F.lit(0)).cast("int").alias("service_count"),
        F.coalesce(F.col("procedure_count"), F.lit(0)).cast("int").alias("procedure_count"),
        (F.datediff("service_thru_dt", "service_from_dt") + 1).cast("int").alias("visit_inpatient_days"),
        F.lit(1).alias("encounter"),
    )


# --- outpatient ----------------------------------------------------------------


def outpatient_lines(headers: DataFrame, facility: DataFrame, revenue: DataFrame, keys: list[str] = KEY4) -> DataFrame:
    """One row per (outpatient claim, staged revenue record), or one row with a
    NULL revenue code for a claim without records; ranked by revenue code."""
    op = facility_claims(headers, facility, "O", keys).select(*keys)
    return rank_revenue_lines(op.join(revenue.select(*keys, "revenue_cd", "revenue_hcpcs_cd"), keys, "left"), keys)


def rank_revenue_lines(lines: DataFrame, keys: list[str] = KEY4) -> DataFrame:
    """Outpatient category and rank of each line by its revenue code."""
    ranks = F.broadcast(lookups.revenue_ranks(lines.sparkSession))
    unc2, unc3, unc_rank = lookups.UNCLASSIFIED
    return lines.join(ranks, "revenue_cd", "left").select(
        *keys,
        "revenue_cd",
        "revenue_hcpcs_cd",
        F.coalesce("category2", F.lit(unc2)).alias("category2"),
        F.coalesce("category3", F.lit(unc3)).alias("category3"),
        F.coalesce("line_rank", F.lit(unc_rank)).cast("int").alias("line_rank"),
    )


def outpatient_hcpcs_override(lines: DataFrame, code_lists: DataFrame, keys: list[str] = KEY4) -> DataFrame:
    """Lines whose HCPCS code is on an override list take that list's
    category and rank, even a worse rank."""
    hcpcs = lookups.hcpcs_categories(code_lists)
    j = lines.join(hcpcs, "revenue_hcpcs_cd", "left")
    hit = F.col("hcpcs_rank").isNotNull()
    return j.select(
        *keys,
        "revenue_cd",
        "revenue_hcpcs_cd",
        F.when(hit, F.col("hcpcs_category2")).otherwise(F.col("category2")).alias("category2"),
        F.when(hit, F.col("hcpcs_category3")).otherwise(F.col("category3")).alias("category3"),
        F.when(hit, F.col("hcpcs_rank")).otherwise(F.col("line_rank")).cast("int").alias("line_rank"),
    )


def outpatient_claim_category(lines: DataFrame, keys: list[str] = KEY4) -> DataFrame:
    """Each outpatient claim takes the category of its best (lowest) rank.

    A rank carries exactly one category, so the claim keeps only min(rank) --
    a fixed-width hash aggregate -- and reads the category back from the
    constant rank table.
    """
    spark = lines.sparkSession
    best = lines.groupBy(*keys).agg(F.min("line_rank").alias("best_rank"))
    cats = F.broadcast(lookups.rank_categories(spark).withColumnRenamed("line_rank", "best_rank"))
    return best.join(cats, "best_rank").select(
        *keys, F.lit("OUTPATIENT").alias("category1"), "category2", "category3", "best_rank"
    )


def outpatient_service_count(n_lines: Column) -> Column:
    """1 for one revenue line, otherwise lines minus one (so no lines gives -1)."""
    return F.when(n_lines == 1, F.lit(1)).otherwise(n_lines - 1).cast("int")


def outpatient_branch(
    headers: DataFrame, facility: DataFrame, revenue: DataFrame, code_lists: DataFrame, keys: list[str] = KEY4
) -> DataFrame:
    """Outpatient claims with category and service count from one aggregate."""
    spark = headers.sparkSession
    lines = outpatient_hcpcs_override(outpatient_lines(headers, facility, revenue, keys), code_lists, keys)
    best = lines.groupBy(*keys).agg(F.min("line_rank").alias("best_rank"), F.count("revenue_cd").alias("n_lines"))
    cats = F.broadcast(lookups.rank_categories(spark).withColumnRenamed("line_rank", "best_rank"))
    cat = best.join(cats, "best_rank").withColumn("category1", F.lit("OUTPATIENT"))
    return cat.select(
        *keys,
        "category1",
        "category2",
        "category3",
        outpatient_service_count(F.col("n_lines")).alias("service_count"),
        F.lit(0).alias("procedure_count"),
        F.lit(0).alias("visit_inpatient_days"),
        F.lit(1).alias("encounter"),
    )


# --- professional --------------------------------------------------------------


def professional_lines(headers: DataFrame, professional: DataFrame, procedures: DataFrame, keys: list[str] = KEY4) -> DataFrame:
    """Candidate lines: staged header x staged professional x staged procedure
    record with equal keys (p x q rows per claim; a claim lacking either kind
    gives none).  Detail rows per claim are few, so the product is bounded."""
    prof = professional.select(*keys, "place_of_service_cd")
    proc = procedures.select(*keys, "proc_cd")
    return headers.select(*keys, "record_id_cd").join(prof, keys).join(proc, keys)


def professional_level3(cat2: Column, proc_cd: Column, place: Column) -> Column:
    """Level 3 of a professional line (case-sensitive, first match wins)."""
    visit = (
        F.when(proc_cd.isin(*TELEPHONE_VISIT_CODES), "TELEPHONE_VISIT")
        .when(place == "A", "OFFICE_VISIT")
        .when(place == "C", "HOSPITAL_OUTPATIENT_VISIT")
        .when(place == "F", "RURAL_HEALTH_CLINIC_VISIT")
        .when(place == "K", "HOME_VISIT")
        .otherwise("OTHER_OUTPATIENT_VISIT")
    )
    mental = F.when(proc_cd.startswith("H"), "COMMUNITY_HEALTH_PROF").otherwise("MENTAL_HEALTH_PROF")
    consult = (
        F.when(place == "A", "OFFICE_CONSULT")
        .when(place == "B", "INPATIENT_CONSULT")
        .when(place == "C", "OUTPATIENT_CONSULT")
        .otherwise("OTHER_CONSULT")
    )
    return (
        F.when(cat2 == "OUTPATIENT_VISIT", visit)
        .when(cat2 == "MENTAL_COMMUNITY_HEALTH", mental)
        .when(cat2 == "CONSULTATION", consult)
        .when(cat2.isin(*PROF_SUFFIX_CATEGORIES), F.concat(cat2, F.lit("_PROF")))
        .otherwise(cat2)
    )


def categorize_professional(lines: DataFrame, code_lists: DataFrame, keys: list[str] = KEY4) -> DataFrame:
    """Category levels for each professional line."""
    procs = lookups.procedure_categories(code_lists)
    j = lines.join(procs, "proc_cd", "left")
    cat2 = F.coalesce(F.col("proc_category2"), F.lit("OTHER"))
    return j.select(
        *keys,
        "proc_cd",
        "place_of_service_cd",
        F.lit("NIPS").alias("category1"),
        cat2.alias("category2"),
        professional_level3(cat2, F.col("proc_cd"), F.col("place_of_service_cd")).alias("category3"),
        F.lit(1).alias("encounter"),
        F.lit(0).alias("service_count"),
        F.lit(0).alias("procedure_count"),
        F.lit(0).alias("visit_inpatient_days"),
    )


# --- roll-up and assembly ------------------------------------------------------


def rollup_category(categorized: DataFrame) -> DataFrame:
    """Reporting category and visit flag from the category triple; a triple
    with no roll-up row (ANCILLARY ones, EMERGENCY_IP at a nursing facility)
    gets NULL for both."""
    spark = categorized.sparkSession
    table = F.broadcast(lookups.rollup_table(spark))
    return categorized.join(table, ["category1", "category2", "category3"], "left")


def claim_records(
    facility: DataFrame,
    revenue: DataFrame,
    procedures: DataFrame,
    professional: DataFrame,
    code_lists: DataFrame,
    carried: list[str],
) -> DataFrame:
    """The records of the four detail tables in one frame: the ``carried`` columns,
    the kind of record, the code that the categorization reads, and the rank of a
    revenue line (NULL for the other kinds)."""
    lines = outpatient_hcpcs_override(rank_revenue_lines(revenue, carried), code_lists, carried)
    codes = [
        ("facility", facility, "ub_type_of_bill_cd"),
        ("revenue", lines, "revenue_cd"),
        ("procedure", procedures, "proc_cd"),
        ("professional", professional, "place_of_service_cd"),
    ]
    parts = [
        rows.select(
            *carried,
            F.lit(kind).alias("kind"),
            F.col(code).alias("code"),
            (F.col("line_rank") if kind == "revenue" else F.lit(None).cast("int")).alias("line_rank"),
        )
        for kind, rows, code in codes
    ]
    return reduce(DataFrame.unionByName, parts)


def categorize_claims(
    headers: DataFrame,
    records: DataFrame,
    code_lists: DataFrame,
    keys: list[str] = KEY4,
    kept: tuple[str, ...] = (),
) -> DataFrame:
    """One category row per staged claim that reaches a branch.

    ``records`` are the staged ``claim_records`` with their ``release_num``; of
    several facility records of a claim, the earliest with the lowest bill type counts.
    ``keys`` identifies a claim; a claim may be keyed with extra columns
    (such as the release a version of it stands for) as long as every input
    carries them.  ``kept`` names header columns to return after the keys,
    which spares a second join with the headers.
    """
    spark = headers.sparkSession
    code = F.col("code")

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    # A professional claim takes its lowest procedure code and its lowest place.
    details = records.groupBy(*keys).agg(
        F.min(of("facility", F.struct("release_num", code.isNull().alias("no_code"), "code"))).alias("facility"),
        F.bool_or(of("revenue", code.isin(*lookups.ED_REVENUE_CODES))).alias("has_ed"),
        F.count_if(of("revenue", code != "0001")).alias("billed_lines"),
        F.count(of("revenue", code)).alias("n_lines"),
        F.min("line_rank").alias("line_rank"),
        F.count(of("procedure", code)).alias("n_procedures"),
        F.min(of("procedure", F.struct("code"))).alias("procedure"),
        F.min(of("professional", F.struct("code"))).alias("professional"),
    )
    # A claim without any record reaches no branch.
    claims = headers.select(*keys, *dict.fromkeys([*HEADER_INPUTS, *kept])).join(details, keys)

    record, with_facility = F.col("record_id_cd"), F.col("facility").isNotNull()
    served = F.col("professional").isNotNull() & F.col("procedure").isNotNull()
    branch = (
        F.when((record == "I") & with_facility, "INPATIENT")
        .when((record == "O") & with_facility, "OUTPATIENT")
        .when(~(record.isin("I", "O") & with_facility) & served, "NIPS")
    )
    claims = claims.withColumn("category1", branch).filter(F.col("category1").isNotNull()).withColumns(
        {
            "proc_cd": F.col("procedure.code"),
            "line_rank": F.coalesce("line_rank", F.lit(lookups.UNCLASSIFIED[2])),
        }
    )
    ranks = lookups.rank_categories(spark).withColumnsRenamed({"category2": "rank_category2", "category3": "rank_category3"})
    claims = claims.join(F.broadcast(ranks), "line_rank", "left").join(lookups.procedure_categories(code_lists), "proc_cd", "left")

    inpatient, outpatient = F.col("category1") == "INPATIENT", F.col("category1") == "OUTPATIENT"
    facility_type = inpatient_facility_type(F.col("facility.code").try_cast("int"))
    service = F.coalesce("proc_category2", F.lit("OTHER"))
    service3 = professional_level3(service, F.col("proc_cd"), F.col("professional.code"))
    none = F.lit(0)
    categorized = claims.select(
        *keys,
        *kept,
        "category1",
        F.when(inpatient, facility_type).when(outpatient, F.col("rank_category2")).otherwise(service).alias("category2"),
        F.when(inpatient & F.col("has_ed"), "EMERGENCY_IP")
        .when(inpatient, F.concat(facility_type, F.lit("_IP")))
        .when(outpatient, F.col("rank_category3"))
        .otherwise(service3)
        .alias("category3"),
        F.when(inpatient, F.col("billed_lines"))
        .when(outpatient, outpatient_service_count(F.col("n_lines")))
        .otherwise(none)
        .cast("int")
        .alias("service_count"),
        F.when(inpatient, F.col("n_procedures")).otherwise(none).cast("int").alias("procedure_count"),
        F.when(inpatient, F.datediff("service_thru_dt", "service_from_dt") + 1).otherwise(none).alias("visit_inpatient_days"),
        F.lit(1).alias("encounter"),
    )
    return rollup_category(categorized).select(*keys, *kept, *CLAIM_CATEGORY_COLUMNS)


def changed_categories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Claims that two categorizations place differently below the first level.

    Both cover the same claims; NULL differs from a value.
    """
    compared = ["category2", "category3", "rollup_category", "visit"]
    both = old.select(*KEY4, "category1", *[F.col(c).alias(f"old_{c}") for c in compared]).join(
        new.select(*KEY4, *[F.col(c).alias(f"new_{c}") for c in compared]), KEY4
    )
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in compared]
    pairs = [f"{side}_{c}" for c in compared for side in ("old", "new")]
    return both.where(~reduce(Column.__and__, same)).select(*KEY4, "category1", *pairs)


def merge_categories(staged: DataFrame, new_categories: DataFrame) -> DataFrame:
    """Write newly computed categories onto staged claims.

    Claims already categorized (category1 set) and claims without a new row
    keep their values; uncategorized claims take the new row's columns.
    """
    cols = CLAIM_CATEGORY_COLUMNS
    s = staged
    for c in cols:
        if c not in s.columns:
            s = s.withColumn(c, F.lit(None).cast(new_categories.schema[c].dataType))
    n = new_categories.select(*KEY4, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_hit"))
    # Decide once per row, before any category column is rewritten.
    j = s.join(n, KEY4, "left").withColumn("_take", F.col("category1").isNull() & F.col("_hit").isNotNull())
    out = j.select(
        *[
            F.when(F.col("_take"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
            for c in s.columns
        ]
    )
    return out
