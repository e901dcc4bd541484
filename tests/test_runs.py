"""Release runs over the table store: restart, reload, rollback, rebuild,
and the one-pass snapshot history against a release-by-release recompute."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators import staging
from carelake.plans import jobs
from carelake.plans.context import ReleaseContext
from carelake.plans.release_run import ReleaseRun, new_store, rebuild_from_raw
from carelake.schema import MEDICAL_DETAIL_TABLES, RAW_CLAIM_TABLES
from carelake.functions.columns import all_not_null
from carelake.plans.loading import layout_key
from carelake.sources.feeds import feed_records
from carelake.sources.layouts import LAYOUTS
from carelake.sources.store import TableStore, rollback_release


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_history_matches_release_by_release(spark, small):
    cols = ["recipient_id", "release_num", "prematurity", "scd", "diagnosis_category", "preg_flag",
            "current_risk", "program_risk"]
    hist = jobs.archive_snapshot(spark, small).cache()
    assert hist.select("release_num").distinct().count() == 34
    for r in (2, 17, 34):
        brute = ReleaseContext(spark, small, r).snapshot.select(*cols)
        _same(hist.filter(F.col("release_num") == r).select(*cols), brute)


def test_rebuild_equals_direct_final_table(spark, small):
    store = new_store(spark, small)
    rebuilt = ReleaseRun(store, 35).run()
    _same(rebuilt, jobs.total_claims(spark, small))


def test_rebuild_restores_the_tables_of_every_release(spark, small):
    store = new_store(spark, small)
    rebuild_from_raw(spark, small, store=store)
    for table in ("cohort_primary", "cohort_mental_health", "cohort_pregnancy", "risk"):
        assert store.releases(table) == list(range(1, 36))
    assert store.releases("snapshot_history") == list(range(1, 35))
    for r in (2, 34):
        then = ReleaseContext(spark, small, r)
        for table in ("cohort_primary", "cohort_mental_health", "cohort_pregnancy"):
            rows = store.read_release(table, r)
            _same(rows, then.diagnosis_profile.select(*rows.columns))
        _same(store.read_release("risk", r), then.risk_profile)
        _same(store.read_release("snapshot_history", r), then.snapshot.select(*store.read_release("snapshot_history", r).columns))


def test_a_run_stages_each_detail_table_once(spark, small, monkeypatch):
    """The audit counts the records that were written."""
    store, plain, staged = new_store(spark, small), staging.stage_detail_records, []
    monkeypatch.setattr(staging, "stage_detail_records", lambda *args: staged.append(args) or plain(*args))
    ReleaseRun(store, 35)._stage()
    assert len(staged) == len(MEDICAL_DETAIL_TABLES)
    monkeypatch.undo()
    columns = ["table_name", "type", "nrows"]
    _same(store.read_release("stage_audit", 35).select(*columns), jobs.staging_audit(spark, small).select(*columns))
    whole = ReleaseContext(spark, small).staging
    for table in ("facility_details", "claim_procedures"):
        rows = store.read(f"stage_{table}")
        _same(rows, whole.detail(table).select(*rows.columns))


def test_the_history_stages_whole_records_of_diagnoses_only(spark, small, monkeypatch):
    """Claim versions need no more fields than the categorization, which stages the other tables."""
    plain, tables = staging.Staging.detail_records, set()
    monkeypatch.setattr(staging.Staging, "detail_records", lambda self, table: tables.add(table) or plain(self, table))
    jobs.archive_snapshot(spark, small)
    assert tables == {"claim_diagnoses"}


def test_restart_after_a_stop_gives_the_same_tables(spark, small):
    lines = spark.read.parquet(f"{small}/feed_lines.parquet")
    whole = ReleaseRun(new_store(spark, small), 36, lines).run()
    store = new_store(spark, small)
    stopped = ReleaseRun(store, 36, lines)
    stopped.load()
    stopped._step("stage", stopped._stage)
    stopped._categorize()  # done but not marked: redone after the restart
    resumed = ReleaseRun(store, 36, lines).run()
    _same(resumed, whole)
    again = ReleaseRun(store, 36, lines).run()
    _same(again, whole)


def test_a_load_stopped_before_any_marker_stores_rows_once(spark, small, monkeypatch):
    lines = spark.read.parquet(f"{small}/feed_lines.parquet")
    whole, store = new_store(spark, small), new_store(spark, small)
    ReleaseRun(whole, 36, lines).load()

    class Stopped(Exception):
        pass

    def stop_after(step):
        def mark(run, name):
            if name == step:
                raise Stopped
            TableStore.mark_step(store, run, name)

        return mark

    for step in ("apply.Main_Claims", "apply.Pharmacy"):
        monkeypatch.setattr(store, "mark_step", stop_after(step))
        with pytest.raises(Stopped):
            ReleaseRun(store, 36, lines).load()
    monkeypatch.undo()
    ReleaseRun(store, 36, lines).load()
    for table in ("pharmacy_claims", "claim_headers", "adjustments"):
        assert store.read(table).count() == whole.read(table).count()
        _same(store.read_release(table, 36), whole.read_release(table, 36))


def test_an_uncommitted_version_hides_no_rows(spark, small):
    store = new_store(spark, small)
    rows = store.read("claim_headers").count()
    folder = f"{store.table_path('claim_headers')}/release_num=35/version=1"
    store._fs(folder).mkdirs(store._Path(folder))
    assert store.read("claim_headers").count() == rows


def test_reload_inserts_only_null_key_records_and_rollback_restores(spark, small):
    lines = spark.read.parquet(f"{small}/feed_lines.parquet")
    store = new_store(spark, small)
    ReleaseRun(store, 36, lines).load()
    loaded = store.read_release("load_counts", 36)
    assert loaded.filter("feed_name = 'Main_Claims'").first().rows_inserted > 0
    ReleaseRun(store, 36, lines, run_id="again").load()
    again = {r.feed_name: r.rows_inserted for r in store.read_release("load_counts", 36).collect()}
    # Records with a NULL key part are always appended; all others only once.
    for feed in ("Main_Claims", "Pharmacy", "Institutional", "Diagnosis"):
        layout = LAYOUTS[feed]
        parsed = feed_records(lines, feed, 36)
        loose = parsed.filter(~all_not_null(layout_key(layout))).count()
        assert again[feed] == loose
    result = {r.table_name: r for r in rollback_release(store, list(RAW_CLAIM_TABLES), 36).collect()}
    assert result["claim_headers"].rows_removed > 0
    for t in RAW_CLAIM_TABLES:
        _same(store.read(t), spark.read.parquet(f"{small}/{t}.parquet"))
    assert store.read_release("load_counts", 36).count() == 0


def test_replace_release_is_idempotent_and_clears(spark, small):
    store = new_store(spark, small)
    profile = jobs.risk_profile(spark, small)
    store.write_release("risk", profile, 35)
    store.write_release("risk", store.read_release("risk", 35), 35)
    assert store.read("risk").count() == profile.count()
    store.write_release("risk", profile.filter(F.lit(False)), 35)
    assert store.read("risk").count() == 0
