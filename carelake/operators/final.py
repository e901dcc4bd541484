"""The analysis-ready claims table: medical and pharmacy claims in one shape.

Medical claims of premature infants within 90 days of birth are flagged and
left out; claims older than two years before the patient's first release are
trimmed; each claim gets its 30-day window number since program start.
Patient-level facts (a few columns per enrollee) are joined on recipient_id in
one last join, so that AQE can split the claims of busy patients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import floor_div
from carelake.schema import KEY4

PREMATURE_DAYS_AFTER_BIRTH = 90
HISTORY_YEARS = 2
WINDOW_DAYS = 30

FINAL_COLUMNS = [
    "pk",
    "recipient_id",
    "month_window",
    "dcn",
    "service_line_nbr",
    "service_from_dt",
    "service_thru_dt",
    "category1",
    "category2",
    "category3",
    "rollup_category",
    "adjusted_price_amt",
    "visit",
    "service_count",
    "procedure_count",
    "encounter",
    "visit_inpatient_days",
    "prematurity_flag",
    "release_num",
    "is_pharmacy",
    "adjudicated_dt",
]


def flag_premature_claims(
    staged_headers: DataFrame,
    conditions: DataFrame,
    enrollees: DataFrame,
    prior_flags: DataFrame | None = None,
) -> DataFrame:
    """Medical claims of patients with prematurity 1 whose service date is at
    most 90 days after birth (no lower bound).  Claims flagged in an earlier
    run (``prior_flags``, keyed by KEY4) stay flagged."""
    premature = conditions.filter(F.col("prematurity") == 1).select("recipient_id")
    patients = enrollees.select("recipient_id", "dob").join(premature, "recipient_id")
    hit = staged_headers.select(*KEY4, "service_from_dt").join(patients, "recipient_id").filter(
        F.col("service_from_dt") <= F.date_add("dob", PREMATURE_DAYS_AFTER_BIRTH)
    )
    flagged = hit.select(*KEY4, "service_from_dt", "dob", F.lit(1).alias("prematurity_flag"))
    if prior_flags is not None:
        old = staged_headers.select(*KEY4, "service_from_dt").join(prior_flags.select(*KEY4), KEY4, "left_semi")
        old = old.join(enrollees.select("recipient_id", "dob"), "recipient_id", "left").select(
            *KEY4, "service_from_dt", "dob", F.lit(1).alias("prematurity_flag")
        )
        flagged = flagged.unionByName(old.join(flagged.select(*KEY4), KEY4, "left_anti"))
    return flagged


def pharmacy_as_claims(staged_pharmacy: DataFrame) -> DataFrame:
    """Staged pharmacy claims in the final-table shape, all categories PHARMACY."""
    zero = F.lit(0).cast("int")
    pharmacy = F.lit("PHARMACY")
    return staged_pharmacy.select(
        (-F.col("pk")).cast("bigint").alias("pk"),
        "recipient_id",
        "dcn",
        "service_line_nbr",
        "adjudicated_dt",
        "service_from_dt",
        F.col("service_from_dt").alias("service_thru_dt"),
        pharmacy.alias("category1"),
        pharmacy.alias("category2"),
        pharmacy.alias("category3"),
        pharmacy.alias("rollup_category"),
        "adjusted_price_amt",
        zero.alias("month_window"),
        zero.alias("visit"),
        zero.alias("service_count"),
        zero.alias("procedure_count"),
        zero.alias("encounter"),
        zero.alias("visit_inpatient_days"),
        zero.alias("prematurity_flag"),
        "release_num",
    )


def union_claims(staged_headers: DataFrame, categories: DataFrame, flags: DataFrame, pharmacy_rows: DataFrame) -> DataFrame:
    """Pharmacy rows plus unflagged staged medical claims, categorized or not."""
    medical = staged_headers.join(flags.select(*KEY4), KEY4, "left_anti").join(categories, KEY4, "left")
    medical = medical.select(
        "pk",
        "recipient_id",
        "dcn",
        "service_line_nbr",
        "adjudicated_dt",
        "service_from_dt",
        "service_thru_dt",
        "category1",
        "category2",
        "category3",
        "rollup_category",
        "adjusted_price_amt",
        F.lit(0).alias("month_window"),
        F.col("visit").cast("int"),
        F.col("service_count").cast("int"),
        F.col("procedure_count").cast("int"),
        F.col("encounter").cast("int"),
        F.col("visit_inpatient_days").cast("int"),
        F.lit(0).alias("prematurity_flag"),
        "release_num",
    ).withColumn("is_pharmacy", F.lit(False))
    return medical.unionByName(pharmacy_rows.withColumn("is_pharmacy", F.lit(True)))


def patient_dates(enrollees: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per enrollee: program date and cutoff, the date of the first release
    minus 2 years (NULL if that release is unknown)."""
    cutoff = F.add_months("release_date", -12 * HISTORY_YEARS).alias("cutoff")
    releases = deliveries.select(F.col("release_num").alias("initial_release"), cutoff)
    return enrollees.join(releases, "initial_release", "left").select(
        "recipient_id", "program_date", "cutoff", F.lit(True).alias("_enrolled")
    )


def trimmed_rows(rows: DataFrame, enrollees: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows dropped as older history: service date before the patient's cutoff."""
    dates = patient_dates(enrollees, deliveries).select("recipient_id", "cutoff")
    return rows.join(dates, "recipient_id").filter(F.col("service_from_dt") < F.col("cutoff"))


def month_window() -> Column:
    """floor((service date - program date) / 30); a non-enrollee keeps the row's
    value (0), an enrollee with no program date or a NULL service date gets NULL."""
    days = F.datediff("service_from_dt", "program_date")
    return F.when(F.col("_enrolled").isNull(), F.col("month_window")).otherwise(floor_div(days, WINDOW_DAYS)).cast("int")


def total_claims(
    staged_headers: DataFrame,
    categories: DataFrame,
    flags: DataFrame,
    staged_pharmacy: DataFrame,
    enrollees: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """All claims since each patient's cutoff, with their month window.  Rows of
    an unknown patient, of an unknown first release or without a date stay."""
    rows = union_claims(staged_headers, categories, flags, pharmacy_as_claims(staged_pharmacy))
    dated = rows.join(patient_dates(enrollees, deliveries), "recipient_id", "left")
    kept = dated.filter(F.coalesce(F.col("service_from_dt") >= F.col("cutoff"), F.lit(True)))
    return kept.withColumn("month_window", month_window()).select(*FINAL_COLUMNS)
