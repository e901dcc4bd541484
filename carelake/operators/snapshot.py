"""Patient snapshot: demographics, condition flags and risk tiers per release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENROLLEE_COLUMNS = [
    "recipient_id",
    "gender",
    "dob",
    "program_age",
    "program_date",
    "initial_enrollment_date",
    "engagement_date",
    "randomization_date",
    "initial_release",
]
DIAGNOSIS_COLUMNS = ["asthma", "diabetes", "brain_injury", "epilepsy", "prematurity", "scd", "diagnosis_category", "preg_flag"]
RISK_COLUMNS = ["current_risk", "engagement_risk", "enrollment_risk", "randomization_risk", "program_risk"]
SNAPSHOT_COLUMNS = [*ENROLLEE_COLUMNS, "release_num", *DIAGNOSIS_COLUMNS, *RISK_COLUMNS]
HISTORY_KEY = ["recipient_id", "release_num"]


def snapshot_base(enrollees: DataFrame, release: int) -> DataFrame:
    """The demographic columns shared with the enrollee table, unchanged, plus
    the release."""
    shared = [c for c in ENROLLEE_COLUMNS if c in enrollees.columns]
    return enrollees.select(*shared, F.lit(release).cast("int").alias("release_num"))


def snapshot_diagnoses(base: DataFrame, profile: DataFrame) -> DataFrame:
    """Condition flags, diagnosis category and pregnancy flag matched on patient
    and release; unmatched patients keep NULLs.  Mental-health flags stay out."""
    p = profile.select("recipient_id", "release_num", *DIAGNOSIS_COLUMNS)
    return base.join(p, HISTORY_KEY, "left")


def snapshot_risk(base: DataFrame, risk: DataFrame) -> DataFrame:
    r = risk.select("recipient_id", "release_num", *RISK_COLUMNS)
    return base.join(r, HISTORY_KEY, "left")


def patient_snapshot(enrollees: DataFrame, profile: DataFrame, risk: DataFrame, release: int) -> DataFrame:
    base = snapshot_base(enrollees, release)
    return snapshot_risk(snapshot_diagnoses(base, profile), risk).select(*SNAPSHOT_COLUMNS)


def archive_snapshot(history: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Upsert a snapshot into the history by (recipient_id, release_num): the
    incoming row replaces an archived one, so a rerun never duplicates."""
    if history is None:
        return snapshot
    kept = history.join(snapshot.select(*HISTORY_KEY), HISTORY_KEY, "left_anti")
    return kept.unionByName(snapshot.select(*history.columns))
