"""Streaming jobs against their batch equivalents; accuracy of the sketches."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from carelake.plans import jobs, streams
from carelake.plans.release_run import load_release
from carelake.schema import KEY4
from carelake.sources.batches import BatchTables
from carelake.streaming import adjustments as adj_stream
from carelake.streaming import main_claims as header_stream
from carelake.tables import Warehouse


class Stopped(Exception):
    pass


def stop_before_finishing(monkeypatch, number: int):
    """Let a stream fail once, after it wrote a batch and before that counts."""
    finish = BatchTables.finish

    def failing(self, batch, run):
        if batch == number and not failing.done:
            failing.done = True
            raise Stopped
        finish(self, batch, run)

    failing.done = False
    monkeypatch.setattr(BatchTables, "finish", failing)


def run_twice(start):
    """Run a stream that stops in the middle, then restart it."""
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    start().awaitTermination()


def test_header_stream_with_a_stop_matches_batch_load(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    # Deliver the lines as three files arriving one per micro-batch, out of order.
    for i, part in enumerate([2, 0, 1]):
        lines.filter(F.col("line_no") % 3 == part).coalesce(1).write.parquet(f"{scratch}/lines/part{i}")
    loaded, tables = Warehouse(spark, root).claim_headers, BatchTables(spark, f"{scratch}/tables")
    stop_before_finishing(monkeypatch, 1)
    run_twice(
        lambda: header_stream.start_header_ingest(spark, f"{scratch}/lines/*", loaded, tables, f"{scratch}/progress", 36, files_per_batch=1)
    )
    assert sorted(tables.finished()) == [0, 1, 2]
    streamed = tables.rows(header_stream.TABLE)
    batch_counts = {r.feed_name: r.rows_inserted for r in load_release(spark, root).collect()}
    assert streamed.count() == batch_counts["Main_Claims"]
    keyed = streamed.filter(F.col("adjudicated_dt").isNotNull())
    assert keyed.select(*header_stream.LOAD_KEY).distinct().count() == keyed.count()
    assert header_stream.raw_headers(tables, loaded).count() == loaded.count() + streamed.count()


def test_adjustment_stream_with_a_stop_equals_one_batch(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/sf0.01"
    adjustments = spark.read.parquet(f"{root}/adjustments.parquet")
    for i, part in enumerate([2, 0, 1]):
        adjustments.filter(F.pmod(F.xxhash64("dcn", "release_num"), F.lit(3)) == part).coalesce(1).write.parquet(f"{scratch}/in/part{i}")
    keys = Warehouse(spark, root).claim_headers.select(*KEY4).distinct()
    tables = BatchTables(spark, f"{scratch}/tables")
    stop_before_finishing(monkeypatch, 2)
    run_twice(lambda: adj_stream.start_adjustment_stream(spark, f"{scratch}/in/*", keys, tables, f"{scratch}/progress", files_per_batch=1))
    got, want = adj_stream.current_state(tables), adj_stream.adjustment_state(adjustments, keys)
    assert want.count() and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_adjustment_stream_matches_batch_rules(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = streams.stream_claim_adjustments(spark, root)
    corrections = jobs.apply_corrections(spark, root)
    voided = jobs.drop_voided(spark, root)
    got_voided = got.filter("voided").select(*KEY4)
    assert got_voided.exceptAll(voided.select(*KEY4)).count() == 0
    assert voided.select(*KEY4).exceptAll(got_voided).count() == 0
    unvoided = got.filter(~F.col("voided")).filter(F.col("correction_release").isNotNull())
    a = unvoided.select(*KEY4, "correction_release", "adjusted_price_amt")
    b = corrections.select(*KEY4, "correction_release", "adjusted_price_amt")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_adjustment_state_ignores_arrival_order(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    adjustments = spark.read.parquet(f"{root}/adjustments.parquet")
    keys = Warehouse(spark, root).claim_headers.select(*KEY4).distinct()
    forward = adj_stream.adjustment_state(adjustments.orderBy("release_num"), keys)
    backward = adj_stream.adjustment_state(adjustments.orderBy(F.desc("release_num")), keys)
    assert forward.exceptAll(backward).count() == 0


def test_patient_estimates_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = jobs.approx_patients_per_provider(spark, root)
    from carelake.plans.context import ReleaseContext

    s = ReleaseContext(spark, root).staging
    cols = ["provider_id", "recipient_id"]
    exact = s.claims.select(*cols).unionByName(s.pharmacy.select(*cols)).groupBy("provider_id").agg(
        F.countDistinct("recipient_id").alias("exact")
    )
    worst = est.join(exact, "provider_id").select(
        F.max(F.abs(F.col("patients_estimate") - F.col("exact")) / F.col("exact")).alias("e")
    ).first().e
    assert worst <= 0.05


def test_price_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    q = {r.rollup_category: r for r in jobs.price_quantiles_by_category(spark, root).collect()}
    final = jobs.total_claims(spark, root).filter(F.col("adjusted_price_amt").isNotNull())
    for cat, row in q.items():
        group = final.filter(F.col("rollup_category").eqNullSafe(F.lit(cat))).select(
            F.col("adjusted_price_amt").cast("double").alias("v")
        )
        n = group.count()
        assert n == row.n
        for p, value in ((0.5, row.p50), (0.9, row.p90)):
            below = group.filter(F.col("v") <= value).count()
            assert abs(below - p * n) <= 0.01 * n + 1


def test_utilisation_by_condition_matches_direct_join(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    from carelake.plans.context import ReleaseContext

    ctx = ReleaseContext(spark, root)
    got = jobs.utilisation_by_condition(spark, root)
    direct = (
        ctx.total_claims.join(ctx.diagnosis_profile.select("recipient_id", "diagnosis_category"), "recipient_id", "left")
        .groupBy("diagnosis_category", "rollup_category")
        .agg(
            F.countDistinct("recipient_id").alias("patients"),
            F.count(F.lit(1)).alias("claims"),
            F.coalesce(F.sum("visit"), F.lit(0)).cast("bigint").alias("visits"),
            F.sum("adjusted_price_amt").cast("decimal(23,2)").alias("spend"),
        )
    )
    cols = ["diagnosis_category", "rollup_category", "patients", "claims", "spend"]
    assert got.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    assert direct.select(*cols).exceptAll(got.select(*cols)).count() == 0
