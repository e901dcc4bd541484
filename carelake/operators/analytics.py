"""Reports over the staged and final claims tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-patient sketch (HyperLogLog++).
PATIENT_SKETCH_RSD = 0.01
# Accuracy parameter of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def spend_by_month_window(final_claims: DataFrame) -> DataFrame:
    """Claims, spend and visits per (patient, month window, reporting category)."""
    return final_claims.groupBy("recipient_id", "month_window", "rollup_category").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("adjusted_price_amt").cast("decimal(23,2)").alias("spend"),
        F.coalesce(F.sum("visit"), F.lit(0)).cast("bigint").alias("visits"),
    )


def price_quantiles_by_category(final_claims: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of price per reporting category.
    Sketches merge map-side, so a huge category never lands whole on a task."""
    priced = final_claims.filter(F.col("adjusted_price_amt").isNotNull())
    q = F.percentile_approx(F.col("adjusted_price_amt").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return priced.groupBy("rollup_category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "rollup_category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_patients_per_provider(staged_headers: DataFrame, staged_pharmacy: DataFrame, sketch: bool = False) -> DataFrame:
    """Distinct patients and claim count per billing provider.

    By default the patient count is exact: distinct (provider, patient) pairs
    are formed first -- a shuffle on both columns, so the pharmacy chain that
    holds a tenth of all rows is spread over many tasks -- and then counted
    per provider with map-side combining.  ``sketch=True`` uses a
    HyperLogLog++ sketch per provider instead, which shuffles less for very
    large providers but can be far off for providers with a handful of
    patients (register collisions), so it cannot bound the error for every
    provider.
    """
    cols = ["provider_id", "recipient_id"]
    claims = staged_headers.select(*cols).unionByName(staged_pharmacy.select(*cols))
    if sketch:
        return claims.groupBy("provider_id").agg(
            F.approx_count_distinct("recipient_id", PATIENT_SKETCH_RSD).cast("double").alias("patients_estimate"),
            F.count(F.lit(1)).alias("claims"),
        )
    pairs = claims.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("provider_id").agg(
        F.count("recipient_id").cast("double").alias("patients_estimate"),
        F.sum("_n").alias("claims"),
    )


def utilisation_by_condition(final_claims: DataFrame, profile: DataFrame) -> DataFrame:
    """Patients, claims, visits and spend per primary diagnosis category and
    reporting category.

    Claims are first reduced to one row per (patient, reporting category), so
    the join with the one-row-per-patient profile sees at most a handful of
    rows per patient however busy the patient is; patients without a profile
    row fall under a NULL category.
    """
    per_patient = final_claims.groupBy("recipient_id", "rollup_category").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("visit"), F.lit(0)).alias("visits"),
        F.sum("adjusted_price_amt").alias("spend"),
    )
    cats = profile.select("recipient_id", "diagnosis_category")
    joined = per_patient.join(cats, "recipient_id", "left")
    return joined.groupBy("diagnosis_category", "rollup_category").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("claims").alias("claims"),
        F.sum("visits").cast("bigint").alias("visits"),
        F.sum("spend").cast("decimal(23,2)").alias("spend"),
    )
