"""The monthly release run over a versioned table store.

One run takes a delivery (rows of ``file_name, line_no, line``) from the
raw tables to the final claims table:

1. ``parse``     parse the twelve feeds and keep the records the raw tables
                 lack (written once, as pending rows of the run);
2. ``apply.<t>`` append each feed's pending rows to its raw table;
3. ``counts``    write load counts and the completeness audit of the release;
4. ``stage``     keep stored claim keys and number new ones; rebuild the
                 staged header, detail and pharmacy tables over all releases,
                 carrying over values set by earlier runs (categories,
                 grouper values, prematurity flags); record staging counts;
5. ``categorize`` write categories onto claims that have none yet;
6. ``cohorts``   replace the release in the three cohort tables;
7. ``risk``      replace the release in the risk table;
8. ``snapshot``  upsert the previous snapshot into the history, then write
                 the new snapshot;
9. ``final``     set prematurity flags, rebuild the final claims table.

Every step writes new table versions and then a step marker.  A run stopped
anywhere is started again with the same store and release: finished steps
are skipped, and an unfinished step recomputes from the same committed
inputs, so nothing is counted twice.  Each step reads its inputs back from
the store, which also cuts the lineage between steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import categorize, cohorts, final, history, risk, snapshot, staging
from carelake.plans import loading
from carelake.schema import KEY4, KEY5, MEDICAL_DETAIL_TABLES, RAW_CLAIM_TABLES, STAGED_HEADER_COLUMNS
from carelake.session import checkpoint_dir
from carelake.sources import feeds, lookups
from carelake.sources.layouts import LAYOUTS
from carelake.sources.store import TableStore
from carelake.sources.store import rollback_release as store_rollback
from carelake.tables import StoreWarehouse

REFERENCE_TABLES = {"enrollees", "deliveries", "code_lists"}

CATEGORY_TYPES = {
    "category1": "string",
    "category2": "string",
    "category3": "string",
    "rollup_category": "string",
    "visit": "int",
    "service_count": "int",
    "procedure_count": "int",
    "visit_inpatient_days": "int",
    "encounter": "int",
}


def new_store(spark: SparkSession, base_root: str | None = None) -> TableStore:
    """A fresh store under the shared folder, reading the raw and reference
    tables of ``base_root`` until the run writes its own versions."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/carelake-store-{uuid.uuid4().hex}"
    base_tables = set(RAW_CLAIM_TABLES) | REFERENCE_TABLES | {"feed_lines"}
    return TableStore(spark, root, base_root=base_root, base_tables=base_tables)


class ReleaseRun:
    def __init__(
        self,
        store: TableStore,
        release: int,
        lines: DataFrame | None = None,
        key_buckets: int = 4096,
        run_id: str | None = None,
    ):
        self.store = store
        self.spark = store.spark
        self.release = release
        self.lines = lines
        self.key_buckets = key_buckets
        # Steps are remembered per run id; a new id runs every step again.
        self.run_id = run_id or f"release={release}"

    # --- helpers ----------------------------------------------------------------

    def _wh(self) -> StoreWarehouse:
        return StoreWarehouse(self.store, self.release)

    def _step(self, name: str, fn) -> None:
        if self.store.step_done(self.run_id, name):
            return
        fn()
        self.store.mark_step(self.run_id, name)

    def _raw(self, table: str) -> DataFrame | None:
        return self.store.read(table) if self.store.has_table(table) else None

    # --- load ---------------------------------------------------------------------

    def _parse(self) -> None:
        raw = {layout.raw_table: self._raw(layout.raw_table) for layout in LAYOUTS.values()}
        pending = loading.delivery_new_records(self.lines, raw, self.release)
        for feed_name in LAYOUTS:
            rows = pending.get(feed_name)
            if rows is None:
                continue
            self.store.overwrite(f"_pending/{self.run_id}/{feed_name}", rows)
        # What the release held before, so that a repeated append starts from the same rows.
        before = [(layout.raw_table, self.store.release_version(layout.raw_table, self.release)) for layout in LAYOUTS.values()]
        self.store.overwrite(f"_pending/{self.run_id}/before", self.spark.createDataFrame(before, "raw_table string, version int"))

    def _apply(self, feed_name: str) -> None:
        rows = self.store.read(f"_pending/{self.run_id}/{feed_name}")
        if rows is not None:
            table = LAYOUTS[feed_name].raw_table
            before = self.store.read(f"_pending/{self.run_id}/before").filter(F.col("raw_table") == table).first()["version"]
            self.store.append_release(table, rows, self.release, before)

    def _counts(self) -> None:
        counts = []
        for feed_name in LAYOUTS:
            rows = self.store.read(f"_pending/{self.run_id}/{feed_name}")
            n = 0 if rows is None else rows.count()
            counts.append((feed_name, self.release, n, rows is not None))
        frame = self.spark.createDataFrame(
            counts, "feed_name string, release_num int, rows_inserted bigint, present boolean"
        ).withColumn("load_date", F.current_date())
        self.store.write_release("load_counts", frame, self.release)
        self.store.write_release("load_audit", feeds.load_audit(self.lines, self.release), self.release)

    def load(self) -> None:
        self._step("parse", self._parse)
        for feed_name in LAYOUTS:
            self._step(f"apply.{feed_name}", lambda f=feed_name: self._apply(f))
        self._step("counts", self._counts)

    # --- staging ------------------------------------------------------------------

    def _stage(self) -> None:
        wh = self._wh()
        prior_keys = self.store.read("claim_keys")
        header_keys = staging.assign_claim_keys(
            staging.header_key_releases(wh.claim_headers), prior_keys_for(prior_keys, "header"), self.key_buckets
        ).withColumn("source", F.lit("header"))
        pharmacy_keys = staging.assign_claim_keys(
            staging.pharmacy_key_releases(wh.pharmacy_claims), prior_keys_for(prior_keys, "pharmacy"), self.key_buckets
        ).withColumn("source", F.lit("pharmacy"))
        self.store.overwrite("claim_keys", header_keys.unionByName(pharmacy_keys))
        keys = self.store.read("claim_keys")
        st = staging.Staging(
            wh,
            self.key_buckets,
            header_keys=keys.filter(F.col("source") == "header").drop("source"),
            pharmacy_keys=keys.filter(F.col("source") == "pharmacy").drop("source"),
        )
        prior = self.store.read("stage_claim_headers")
        headers = st.headers
        kept_cols = [*CATEGORY_TYPES, "prematurity_flag"]
        if prior is not None:
            headers = headers.join(prior.select(*KEY4, *kept_cols), KEY4, "left")
        else:
            for c, t in {**CATEGORY_TYPES, "prematurity_flag": "int"}.items():
                headers = headers.withColumn(c, F.lit(None).cast(t))
        self.store.overwrite("stage_claim_headers", headers)
        prior_dx = self.store.read("stage_claim_diagnoses")
        written = {}
        for table in MEDICAL_DETAIL_TABLES:
            # Written with the voided records, which the audit counts.
            pending = f"_pending/{self.run_id}/staged/{table}"
            self.store.overwrite(pending, st.records_with_voids(table))
            written[table] = self.store.read(pending)
            rows = written[table].where("void_release IS NULL").drop("void_release")
            if table == "claim_diagnoses":
                rows = staging.enrich_diagnoses(rows, lookups.ccs_grouper(wh.code_lists), prior_dx)
            self.store.overwrite(f"stage_{table}", rows)
        self.store.overwrite("stage_pharmacy_claims", st.pharmacy)
        audit = staging.staging_audit(st, self.release, ["claim_headers", *MEDICAL_DETAIL_TABLES], written=written)
        self.store.write_release("stage_audit", audit, self.release)

    def _staged(self, table: str) -> DataFrame:
        return self.store.read(f"stage_{table}")

    def _categorize(self) -> None:
        wh = self._wh()
        headers = self._staged("claim_headers")
        records = categorize.claim_records(
            self._staged("facility_details"),
            self._staged("claim_revenue_lines"),
            self._staged("claim_procedures"),
            self._staged("professional_details"),
            wh.code_lists,
            [*KEY4, "release_num"],
        )
        new = categorize.categorize_claims(headers.filter(F.col("category1").isNull()), records, wh.code_lists)
        self.store.overwrite("stage_claim_headers", categorize.merge_categories(headers, new))

    # --- patient tables -------------------------------------------------------------

    def _cohorts(self) -> None:
        wh = self._wh()
        profile = cohorts.diagnosis_profile(wh.enrollees, self._staged("claim_diagnoses"), wh.code_lists, self.release)
        for table, columns in cohort_tables(cohorts.mental_health_groups(wh.code_lists)).items():
            self.store.write_release(table, profile.select(*columns), self.release)

    def _categorized_claims(self) -> DataFrame:
        return self._staged("claim_headers").filter(F.col("category1").isNotNull())

    def _risk(self) -> None:
        wh = self._wh()
        release_date = wh.deliveries.filter(F.col("release_num") == self.release).first()["release_date"]
        daily = risk.one_event_per_day(risk.acute_events(self._categorized_claims()))
        counts = risk.lookback_counts(risk.risk_anchors(wh.enrollees, release_date), daily)
        profile = risk.risk_profile(wh.enrollees, counts.withColumn("tier", risk.risk_tier()), self.release)
        self.store.write_release("risk", profile, self.release)

    def _snapshot(self) -> None:
        wh = self._wh()
        previous = self.store.read("patient_snapshot")
        if previous is not None:
            # A rerun finds its own snapshot here, which belongs to no history yet.
            earlier = previous.filter(F.col("release_num") < self.release)
            prev_releases = [r[0] for r in earlier.select("release_num").distinct().collect()]
            for r in prev_releases:
                rows = previous.filter(F.col("release_num") == r)
                archived = self.store.read_release("snapshot_history", r)
                self.store.write_release("snapshot_history", snapshot.archive_snapshot(archived, rows), r)
        profile = self.store.read_release("cohort_primary", self.release).join(
            self.store.read_release("cohort_pregnancy", self.release).select("recipient_id", "preg_flag"), "recipient_id"
        )
        current = snapshot.patient_snapshot(
            wh.enrollees, profile, self.store.read_release("risk", self.release), self.release
        )
        self.store.overwrite("patient_snapshot", current)

    def _final(self) -> None:
        wh = self._wh()
        headers = self._staged("claim_headers")
        conditions = self.store.read_release("cohort_primary", self.release)
        prior = headers.filter(F.col("prematurity_flag") == 1).select(*KEY4)
        flags = final.flag_premature_claims(headers, conditions, wh.enrollees, prior)
        flagged = headers.drop("prematurity_flag").join(
            flags.select(*KEY4, "prematurity_flag"), KEY4, "left"
        )
        self.store.overwrite("stage_claim_headers", flagged)
        headers = self._staged("claim_headers")
        cats = headers.filter(F.col("category1").isNotNull()).select(*KEY4, *CATEGORY_TYPES)
        flags = headers.filter(F.col("prematurity_flag") == 1).select(*KEY4)
        table = final.total_claims(
            headers.select(*STAGED_HEADER_COLUMNS),
            cats,
            flags,
            self._staged("pharmacy_claims"),
            wh.enrollees,
            wh.deliveries,
        )
        self.store.overwrite("total_claims", table)

    # --- earlier releases -------------------------------------------------------------

    def _earlier_releases(self) -> list[int]:
        rows = self._wh().deliveries.filter(F.col("release_num") < self.release).select("release_num").distinct().collect()
        return sorted(r["release_num"] for r in rows)

    def _earlier_cohorts(self) -> None:
        wh, releases = self._wh(), self._earlier_releases()
        groups = cohorts.mental_health_groups(wh.code_lists)
        profiles = history.profiles_by_release(
            staging.Staging(wh, self.key_buckets), wh.enrollees, wh.deliveries, wh.code_lists, self.release - 1, groups
        )
        self.store.overwrite("_pending/profiles", profiles)
        profiles = self.store.read("_pending/profiles")
        for table, columns in cohort_tables(groups).items():
            self.store.write_releases(table, profiles.select(*columns), releases)

    def _earlier_risk(self) -> None:
        wh = self._wh()
        names = tuple(name for name, _ in risk.ANCHORS)
        tiers = history.risk_by_release(
            staging.Staging(wh, self.key_buckets), wh.enrollees, wh.deliveries, wh.code_lists, self.release - 1, names
        )
        everyone = history.release_grid(wh.enrollees, wh.deliveries, self.release - 1).select(*snapshot.HISTORY_KEY)
        rows = everyone.join(tiers, snapshot.HISTORY_KEY, "left").select("recipient_id", *snapshot.RISK_COLUMNS, "release_num")
        self.store.write_releases("risk", rows, self._earlier_releases())

    def _earlier_snapshots(self) -> None:
        enrollees = self._wh().enrollees
        primary, pregnancy = self.store.read("cohort_primary"), self.store.read("cohort_pregnancy")
        profile = primary.join(pregnancy.select(*snapshot.HISTORY_KEY, "preg_flag"), snapshot.HISTORY_KEY)
        shared = [c for c in snapshot.ENROLLEE_COLUMNS if c in enrollees.columns]
        base = enrollees.select(*shared).join(primary.select(*snapshot.HISTORY_KEY), "recipient_id")
        rows = snapshot.snapshot_risk(snapshot.snapshot_diagnoses(base, profile), self.store.read("risk"))
        self.store.write_releases("snapshot_history", rows.select(*snapshot.SNAPSHOT_COLUMNS), self._earlier_releases())

    def replay(self) -> None:
        """Write the cohorts, risk tiers and archived snapshots of all earlier
        releases, each as it would stand had its run been the last one."""
        if self._earlier_releases():
            self._step("earlier.cohorts", self._earlier_cohorts)
            self._step("earlier.risk", self._earlier_risk)
            self._step("earlier.snapshots", self._earlier_snapshots)

    def derive(self) -> None:
        """Steps after loading: staging through the final claims table."""
        self._step("stage", self._stage)
        self._step("categorize", self._categorize)
        self._step("cohorts", self._cohorts)
        self._step("risk", self._risk)
        self._step("snapshot", self._snapshot)
        self._step("final", self._final)

    def run(self) -> DataFrame:
        if self.lines is not None:
            self.load()
        self.derive()
        return self.store.read("total_claims")


def cohort_tables(mh_groups: list[str]) -> dict[str, list[str]]:
    """The three cohort tables and their columns of the diagnosis profile."""
    return {
        "cohort_primary": ["recipient_id", "asthma", "diabetes", "brain_injury", "epilepsy", "prematurity", "scd",
                           "icd_list", "diagnosis_category", "release_num"],
        "cohort_mental_health": ["recipient_id", *[cohorts.flag_column_name(g) for g in mh_groups], "release_num"],
        "cohort_pregnancy": ["recipient_id", "antenatal_care", "delivery", "abortive", "preg_flag", "release_num"],
    }


def prior_keys_for(keys: DataFrame | None, source: str) -> DataFrame | None:
    if keys is None:
        return None
    return keys.filter(F.col("source") == source).select(*KEY5, "first_release", "pk")


# --- jobs over a folder of tables ------------------------------------------------


def load_release(spark: SparkSession, root: str, release: int = 36) -> DataFrame:
    """Load the delivery in ``<root>/feed_lines`` into a new store over the raw
    tables of ``root``; returns rows inserted per loadable feed."""
    store = new_store(spark, root)
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    run = ReleaseRun(store, release, lines)
    run.load()
    return store.read_release("load_counts", release).select("feed_name", "release_num", "rows_inserted", "present")


def monthly_release_run(spark: SparkSession, root: str, release: int = 36) -> DataFrame:
    """Run the delivery in ``<root>/feed_lines`` end to end in a new store;
    returns the final claims table."""
    store = new_store(spark, root)
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    return ReleaseRun(store, release, lines).run()


def rebuild_from_raw(spark: SparkSession, root: str, release: int = 35, store: TableStore | None = None) -> DataFrame:
    """Rebuild every staged and derived table from the raw tables in a new store
    (after a change of code lists or rules nothing from earlier runs is kept),
    the per-release tables for every release; returns the final claims table."""
    run = ReleaseRun(store or new_store(spark, root), release)
    run.replay()
    return run.run()


def release_row_counts(spark: SparkSession, root: str, release: int = 35) -> DataFrame:
    """Rows per raw table for one release, for the load log."""
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in RAW_CLAIM_TABLES}
    return loading.release_row_counts(tables, release)


def append_new_records(spark: SparkSession, root: str, release: int = 35) -> DataFrame:
    """Header rows of release ``release`` that an append to the earlier header
    table adds (first copy per natural key wins)."""
    headers = spark.read.parquet(f"{root}/claim_headers.parquet")
    target = headers.filter(F.col("release_num") < release)
    batch = headers.filter(F.col("release_num") == release)
    return loading.append_new_records(target, batch, KEY5)


def rollback_release(
    spark: SparkSession, root: str, release: int = 35, table: str | None = None, store: TableStore | None = None
) -> DataFrame:
    """Roll back the raw load of ``release`` in one table or in all that a delivery fills.

    Works on ``store``, or on a new one over the raw tables of ``root``; the
    source folder is left untouched."""
    store = store or new_store(spark, root)
    delivered = [layout.raw_table for layout in LAYOUTS.values() if store.has_table(layout.raw_table)]
    tables = [table] if table else list(dict.fromkeys([*RAW_CLAIM_TABLES, *delivered]))
    return store_rollback(store, tables, release, "load_counts" if table is None else None)


def replace_release(spark: SparkSession, root: str, release: int = 35) -> DataFrame:
    """Write the risk table's release ``release`` twice into a new store, as a
    rerun does, and clear the release before it with an empty frame; returns
    the stored table, which holds the release once and nothing for the
    cleared one."""
    from carelake.plans.context import ReleaseContext
    from carelake.sources.store import replace_release as store_replace

    store = new_store(spark, root)
    profile = ReleaseContext(spark, root, release).risk_profile
    store_replace(store, "risk", profile, release)
    stored = store.read_release("risk", release)
    store_replace(store, "risk", stored.withColumn("release_num", F.lit(release - 1)), release - 1)
    store_replace(store, "risk", store.read("risk").filter(F.lit(False)), release - 1)
    store_replace(store, "risk", store.read_release("risk", release), release)
    return store.read("risk")
