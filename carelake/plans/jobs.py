"""Named jobs over a folder of warehouse tables.

Each job takes ``(spark, root)`` -- the folder holding ``<table>.parquet`` --
plus keyword parameters, and returns a DataFrame without running it.  The
jobs are thin: they pick the operator's inputs from a ``ReleaseContext`` and
project the columns a consumer of that step sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import adherence, categorize, cohorts, final, history, prediction, risk, snapshot, staging, stays
from carelake.operators.analytics import (
    approx_patients_per_provider as _approx_patients,
    utilisation_by_condition as _utilisation,
    price_quantiles_by_category as _price_quantiles,
    spend_by_month_window as _spend,
)
from carelake.plans.context import INCOMING_RELEASE, LATEST_LOADED_RELEASE, ReleaseContext
from carelake.schema import KEY4, KEY5, MEDICAL_DETAIL_TABLES, STAGED_HEADER_COLUMNS
from carelake.sources import defects, feeds, lookups
from carelake.tables import Warehouse

R = LATEST_LOADED_RELEASE


def _ctx(spark: SparkSession, root: str, release: int = R) -> ReleaseContext:
    return ReleaseContext(spark, root, release)


# --- feeds -----------------------------------------------------------------------


def _feed(feed_name: str):
    def job(spark: SparkSession, root: str, release: int = INCOMING_RELEASE) -> DataFrame:
        lines = Warehouse(spark, root).feed_lines
        return feeds.feed_records(lines, feed_name, release)

    job.__name__ = f"feed_{feed_name.lower()}"
    job.__doc__ = f"Typed records of the '{feed_name}' feed of the delivery in feed_lines, one per line."
    return job


feed_adjustments = _feed("Adjustments")
feed_main_claims = _feed("Main_Claims")
feed_immunization = _feed("Cornerstone_Immunization")
feed_lead = _feed("Lead")
feed_pharmacy = _feed("Pharmacy")
feed_recipient_flags = _feed("Recipient_Flags")
feed_diagnosis = _feed("Diagnosis")
feed_institutional = _feed("Institutional")
feed_professional = _feed("NIPS")
feed_compound_drugs = _feed("Pharmacy_Prior_Authorization")
feed_procedure = _feed("Procedure")
feed_revenue = _feed("Revenue_Codes")


def route_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file with the feed it carries and its line count."""
    return feeds.route_feeds(Warehouse(spark, root).feed_lines)


def load_audit(spark: SparkSession, root: str, release: int = INCOMING_RELEASE) -> DataFrame:
    """Whether the delivery in feed_lines is complete."""
    return feeds.load_audit(Warehouse(spark, root).feed_lines, release)


def delivery_defects(spark: SparkSession, root: str) -> DataFrame:
    """Damaged lines and unreadable values of the delivery in feed_lines, for its sender."""
    return defects.delivery_defects(Warehouse(spark, root).feed_lines)


# --- staging ---------------------------------------------------------------------


def assign_claim_keys(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """Stable surrogate keys of header and pharmacy claim keys."""
    s = _ctx(spark, root, release).staging
    cols = [*KEY5, "first_release", "pk"]
    return (
        s.header_keys.select(F.lit("header").alias("source"), *cols)
        .unionByName(s.pharmacy_keys.select(F.lit("pharmacy").alias("source"), *cols))
    )


def propagate_claim_keys(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """Header keys copied onto the five detail tables and the adjustments."""
    ctx = _ctx(spark, root, release)
    keys = ctx.staging.header_keys
    out = None
    for table in [*MEDICAL_DETAIL_TABLES, "adjustments"]:
        part = staging.propagate_claim_keys(ctx.wh.table(table), keys, table)
        out = part if out is None else out.unionByName(part)
    return out


def stage_accepted(spark: SparkSession, root: str, release: int = R, table: str = "claim_diagnoses") -> DataFrame:
    """Staged records of one detail table before voids, with staged release."""
    s = _ctx(spark, root, release).staging
    return s.detail_records(table)


def drop_voided(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """Accepted claims that a void removes, with the first void's release."""
    s = _ctx(spark, root, release).staging
    return s.accepted.select(*KEY4).join(s.voids, KEY4)


def stage_pharmacy(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    s = _ctx(spark, root, release).staging
    return s.pharmacy.select(
        *KEY4, "service_from_dt", "provider_id", "national_drug_cd", "encounter_price_amt",
        "net_liability_amt", "adjusted_price_amt", "release_num",
    )


def base_price(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    s = _ctx(spark, root, release).staging
    return s.claims.select(
        *KEY4, "net_liability_amt", "encounter_price_amt", staging.base_price().alias("base_price_amt")
    )


def zero_sentinel_prices(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """Staged claims whose sentinel encounter price in category 30 is zeroed."""
    s = _ctx(spark, root, release).staging
    hit = F.col("encounter_price_amt").isin(*[F.lit(p) for p in staging.SENTINEL_PRICES]) & (
        F.col("catg_of_service_cd").try_cast("int") == staging.SENTINEL_SERVICE_CATEGORY
    )
    return s.accepted.join(s.voids.select(*KEY4), KEY4, "left_anti").filter(hit).select(
        *KEY4,
        "catg_of_service_cd",
        "encounter_price_amt",
        staging.base_price().alias("price_before"),
        F.lit(0).cast("decimal(13,2)").alias("adjusted_price_amt"),
    )


def apply_corrections(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    s = _ctx(spark, root, release).staging
    return s.claims.select(*KEY4).join(s.corrections, KEY4).select(
        *KEY4, "correction_release", "correction_count", F.col("corrected_amt").alias("adjusted_price_amt")
    )


def enrich_diagnoses(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    s = _ctx(spark, root, release).staging
    return s.enriched_diagnoses().select(
        *KEY5, "diag_cd", "icd_version", "primary_diag_ind", "ccs_category", "chronic_indicator"
    )


def drop_orphans(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """Staged diagnoses kept by a keep-list: here, the claims that reach a
    category branch (diagnoses of uncategorized claims are dropped)."""
    ctx = _ctx(spark, root, release)
    return staging.drop_orphans(ctx.staging.diagnoses, ctx.categories.select(*KEY4), KEY4)


def staging_audit(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    s = _ctx(spark, root, release).staging
    return staging.staging_audit(s, release, ["claim_headers", *MEDICAL_DETAIL_TABLES])


def stage_release(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """The staged medical headers: accepted, unvoided, once each, priced."""
    return _ctx(spark, root, release).staging.headers.select(*STAGED_HEADER_COLUMNS)


def conform_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw header rows shaped to the staged header schema."""
    headers = Warehouse(spark, root).claim_headers
    target = [(f.name, f.dataType.simpleString()) for f in stage_release(spark, root).schema.fields]
    return staging.conform_to_table(headers, target)


# --- categorization --------------------------------------------------------------


def professional_lines(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    s = _ctx(spark, root, release).staging
    return categorize.professional_lines(s.claims, s.professional, s.procedures).select(
        *KEY4, "record_id_cd", "proc_cd", "place_of_service_cd"
    )


def categorize_professional(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    ctx = _ctx(spark, root, release)
    s = ctx.staging
    lines = categorize.professional_lines(s.claims, s.professional, s.procedures)
    return categorize.categorize_professional(lines, ctx.code_lists)


def inpatient_facility_type(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    s = _ctx(spark, root, release).staging
    return categorize.inpatient_claims(s.claims, s.facility).select(*KEY4, "bill_type", "category1", "category2")


def _inpatient(spark, root, release):
    s = _ctx(spark, root, release).staging
    return categorize.inpatient_branch(s.claims, s.facility, s.revenue, s.procedures)


def inpatient_emergency(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _inpatient(spark, root, release).select(*KEY4, "has_ed", "category3")


def inpatient_service_count(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _inpatient(spark, root, release).select(*KEY4, "service_count")


def inpatient_procedure_count(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _inpatient(spark, root, release).select(*KEY4, "procedure_count")


def inpatient_days(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _inpatient(spark, root, release).select(*KEY4, "visit_inpatient_days", "encounter")


def outpatient_line_category(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    s = _ctx(spark, root, release).staging
    return categorize.outpatient_lines(s.claims, s.facility, s.revenue)


def outpatient_hcpcs_override(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    ctx = _ctx(spark, root, release)
    s = ctx.staging
    return categorize.outpatient_hcpcs_override(categorize.outpatient_lines(s.claims, s.facility, s.revenue), ctx.code_lists)


def outpatient_claim_category(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    ctx = _ctx(spark, root, release)
    s = ctx.staging
    lines = categorize.outpatient_hcpcs_override(categorize.outpatient_lines(s.claims, s.facility, s.revenue), ctx.code_lists)
    return categorize.outpatient_claim_category(lines)


def outpatient_service_count(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    ctx = _ctx(spark, root, release)
    s = ctx.staging
    return categorize.outpatient_branch(s.claims, s.facility, s.revenue, ctx.code_lists).select(
        *KEY4, "service_count", "procedure_count", "visit_inpatient_days", "encounter"
    )


def rollup_category(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).categories.select(
        *KEY4, "category1", "category2", "category3", "rollup_category", "visit"
    )


def categorize_claims(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """Category, roll-up, visit flag and utilisation counts per staged claim."""
    return _ctx(spark, root, release).categories


def merge_categories(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """Staged headers with the category columns written onto uncategorized claims."""
    ctx = _ctx(spark, root, release)
    return categorize.merge_categories(ctx.staging.headers.select(*STAGED_HEADER_COLUMNS), ctx.categories)


def recategorize_with_code_files(
    spark: SparkSession, root: str, procedure_file: str, hcpcs_file: str, target: str, release: int = R
) -> DataFrame:
    """Categorize all staged claims anew with code lists from two CSV files.

    The staged claims with their new categories are written to ``target``; returned
    are the claims whose category changes.
    """
    staged = _ctx(spark, root, release)
    new = staged.categorize(lookups.read_code_files(spark, procedure_file, hcpcs_file))
    staged.staging.claims.join(new, KEY4, "left").write.parquet(target)
    replaced = spark.read.parquet(target).where("category1 IS NOT NULL")
    return categorize.changed_categories(staged.categories, replaced)


# --- cohorts ---------------------------------------------------------------------


def diagnosis_counts(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).diagnosis_counts


def cohort_membership(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).membership


def cohort_flags(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    ctx = _ctx(spark, root, release)
    return cohorts.cohort_flags(ctx.enrollees, ctx.membership, cohorts.cohort_groups(ctx.code_lists))


def primary_conditions(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).primary_conditions


def primary_category(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return cohorts.primary_category(_ctx(spark, root, release).primary_conditions).select(
        "recipient_id", "diagnosis_category"
    )


def mental_health_flags(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    ctx = _ctx(spark, root, release)
    return cohorts.mental_health_flags(ctx.enrollees, ctx.membership, ctx.mental_health_groups, release)


def pregnancy_flag(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    ctx = _ctx(spark, root, release)
    return cohorts.pregnancy_flag(ctx.enrollees, ctx.membership, release)


def diagnosis_profile(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).diagnosis_profile


# --- risk ------------------------------------------------------------------------


def risk_anchors(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).anchors


def acute_events(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).acute_events.select(
        *KEY4, "service_from_dt", "service_thru_dt", "event_type", "encounter"
    )


def one_event_per_day(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).daily_events


def lookback_counts(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).lookback


def risk_tier(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).tiers.select("recipient_id", "anchor", "ed_count", "ip_count", "tier", "meets_high")


def risk_profile(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).risk_profile


def risk_history(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    ctx = _ctx(spark, root, release)
    return risk.risk_history(ctx.enrollees, ctx.wh.deliveries, ctx.daily_events, release)


def risk_tier_transitions(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return risk.risk_tier_transitions(risk_history(spark, root, release))


def predict_acute_events(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """Every enrollee's chance of an acute event in the year after the release, with a backtest."""
    ctx = _ctx(spark, root, release)
    days = prediction.service_days(ctx.staging.claims, ctx.daily_events)
    return prediction.predict_acute_events(ctx.enrollees, days, ctx.release_date)


def inpatient_readmissions(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """Hospital stays and whether the patient was admitted again within 30 days."""
    ctx = _ctx(spark, root, release)
    hospital = ctx.categories.where("category1 = 'INPATIENT' AND category2 = 'INPATIENT'").select(*KEY4)
    return stays.readmissions(stays.hospital_stays(ctx.staging.claims.join(hospital, KEY4)))


def medication_adherence(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """Share of days with medication at hand in the year before the release."""
    ctx = _ctx(spark, root, release)
    return adherence.medication_adherence(ctx.staging.pharmacy, ctx.release_date)


# --- snapshot --------------------------------------------------------------------


def snapshot_base(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return snapshot.snapshot_base(Warehouse(spark, root).enrollees, release)


def snapshot_diagnoses(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    ctx = _ctx(spark, root, release)
    base = snapshot.snapshot_base(ctx.enrollees, release)
    return snapshot.snapshot_diagnoses(base.select("recipient_id", "release_num"), ctx.diagnosis_profile)


def snapshot_risk(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    ctx = _ctx(spark, root, release)
    base = snapshot.snapshot_base(ctx.enrollees, release)
    return snapshot.snapshot_risk(base.select("recipient_id", "release_num"), ctx.risk_profile)


def patient_snapshot(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).snapshot


def archive_snapshot(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """The snapshot history after releases 1..release ran in order: the
    snapshot of every earlier release as of that release."""
    ctx = _ctx(spark, root, release)
    return history.snapshot_history(ctx.staging, ctx.enrollees, ctx.wh.deliveries, ctx.code_lists, release - 1)


# --- final claims table ----------------------------------------------------------


def flag_premature_claims(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).premature_flags


def pharmacy_as_claims(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return final.pharmacy_as_claims(_ctx(spark, root, release).staging.pharmacy)


def union_claims(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).union_rows.drop("pk")


def trim_claim_history(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """The union rows dropped as older history, with the patient's cutoff."""
    ctx = _ctx(spark, root, release)
    dropped = final.trimmed_rows(ctx.union_rows, ctx.enrollees, ctx.wh.deliveries)
    return dropped.select(
        "is_pharmacy", "recipient_id", "dcn", "service_line_nbr", "adjudicated_dt", "service_from_dt", "cutoff"
    )


def month_window(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _ctx(spark, root, release).total_claims.select(
        "is_pharmacy", "recipient_id", "dcn", "service_line_nbr", "adjudicated_dt", "service_from_dt", "month_window"
    )


def total_claims(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """The analysis-ready claims table (a full rebuild)."""
    return _ctx(spark, root, release).total_claims


def spend_by_month_window(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _spend(_ctx(spark, root, release).total_claims)


def price_quantiles_by_category(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    return _price_quantiles(_ctx(spark, root, release).total_claims)


def approx_patients_per_provider(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    s = _ctx(spark, root, release).staging
    return _approx_patients(s.claims, s.pharmacy)


def utilisation_by_condition(spark: SparkSession, root: str, release: int = R) -> DataFrame:
    """Patients, claims, visits and spend by primary condition and reporting category."""
    ctx = _ctx(spark, root, release)
    return _utilisation(ctx.total_claims, ctx.diagnosis_profile)
