"""One release's derived tables over a warehouse folder, built lazily.

``ReleaseContext`` wires the operators together the way the monthly run
does: staging feeds categorization, cohorts and risk, which feed the
snapshot and the final claims table.  Each attribute is one DataFrame
shared by everything that uses it, so a job that needs several of them is
still a single plan with shared exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import categorize, cohorts, final, risk, snapshot
from carelake.operators.staging import Staging
from carelake.sources import lookups
from carelake.tables import Warehouse

# Latest release held by the raw tables, and the delivery waiting in the line table.
LATEST_LOADED_RELEASE = 35
INCOMING_RELEASE = 36


class ReleaseContext:
    def __init__(self, spark: SparkSession, root: str, release: int = LATEST_LOADED_RELEASE, key_buckets: int = 4096):
        self.spark = spark
        self.release = release
        self.wh = Warehouse(spark, root, through_release=release)
        self.staging = Staging(self.wh, key_buckets=key_buckets)

    @property
    def enrollees(self) -> DataFrame:
        return self.wh.enrollees

    @property
    def code_lists(self) -> DataFrame:
        return self.wh.code_lists

    @cached_property
    def release_date(self):
        """The release date of this release from the deliveries control table."""
        row = self.wh.deliveries.filter(F.col("release_num") == self.release).select("release_date").first()
        return None if row is None else row[0]

    # categorization
    def categorize(self, code_lists: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
        """Categories of the staged claims by the given code lists."""
        s = self.staging
        return categorize.categorize_claims(s.unpriced_claims, s.claim_records(code_lists), code_lists, kept=kept)

    @cached_property
    def categories(self) -> DataFrame:
        return self.categorize(self.code_lists)

    @cached_property
    def categorized_claims(self) -> DataFrame:
        """Category rows with the claim's service dates (categorized claims only)."""
        return self.categorize(self.code_lists, kept=("service_from_dt", "service_thru_dt"))

    # cohorts
    @cached_property
    def diagnosis_counts(self) -> DataFrame:
        return cohorts.diagnosis_counts(self.staging.diagnoses)

    @cached_property
    def membership(self) -> DataFrame:
        return cohorts.cohort_membership(self.diagnosis_counts, lookups.cohort_rules(self.code_lists))

    @cached_property
    def primary_conditions(self) -> DataFrame:
        return cohorts.primary_conditions(self.enrollees, self.membership, self.diagnosis_counts, self.release)

    @cached_property
    def mental_health_groups(self) -> list[str]:
        return cohorts.mental_health_groups(self.code_lists)

    @cached_property
    def diagnosis_profile(self) -> DataFrame:
        return cohorts.diagnosis_profile(
            self.enrollees, self.staging.diagnoses, self.code_lists, self.release, self.mental_health_groups
        )

    # risk
    @cached_property
    def acute_events(self) -> DataFrame:
        return risk.acute_events(self.categorized_claims)

    @cached_property
    def daily_events(self) -> DataFrame:
        return risk.one_event_per_day(self.acute_events)

    @cached_property
    def anchors(self) -> DataFrame:
        return risk.risk_anchors(self.enrollees, self.release_date)

    @cached_property
    def lookback(self) -> DataFrame:
        return risk.lookback_counts(self.anchors, self.daily_events)

    @cached_property
    def tiers(self) -> DataFrame:
        return self.lookback.withColumn("tier", risk.risk_tier()).withColumn("meets_high", risk.meets_high())

    @cached_property
    def risk_profile(self) -> DataFrame:
        return risk.risk_profile(self.enrollees, self.tiers, self.release)

    # snapshot and final table
    @cached_property
    def snapshot(self) -> DataFrame:
        return snapshot.patient_snapshot(self.enrollees, self.diagnosis_profile, self.risk_profile, self.release)

    @cached_property
    def premature_flags(self) -> DataFrame:
        return final.flag_premature_claims(self.staging.claims, self.primary_conditions, self.enrollees)

    @cached_property
    def union_rows(self) -> DataFrame:
        return final.union_claims(
            self.staging.headers,
            self.categories,
            self.premature_flags,
            final.pharmacy_as_claims(self.staging.pharmacy),
        )

    @cached_property
    def total_claims(self) -> DataFrame:
        return final.total_claims(
            self.staging.headers,
            self.categories,
            self.premature_flags,
            self.staging.pharmacy,
            self.enrollees,
            self.wh.deliveries,
        )
