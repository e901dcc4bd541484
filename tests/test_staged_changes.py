"""Staging one release at a time: hand-made changes, a stop half-way, and the full build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.plans.context import ReleaseContext
from carelake.plans.staged_changes import StagedTables, stage_new_release
from carelake.schema import KEY4
from tests.tiny import claim, key_of, money, warehouse


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def history(spark, data_dir):
    """Nine made-up claims over three releases."""
    price = {"encounter_price_amt": money("10.00"), "net_liability_amt": money("5.00"), "record_id_cd": "I"}
    first = [claim(n, **price) for n in range(1, 7)]
    headers = [
        *first,
        claim(1, **{**price, "encounter_price_amt": money("99.00"), "release_num": 2}),  # sent again: the first copy stays
        claim(7, **price, release_num=2),
        claim(8, **price, release_num=3),
        claim(9, **price, release_num=3),
    ]
    facility = [{**key_of(first[0]), "ub_type_of_bill_cd": "111", "release_num": 2}, {**key_of(first[1]), "ub_type_of_bill_cd": "111", "release_num": 1}]

    def adjustment(n: int, release: int, void: str, amount: str | None = None) -> dict:
        key = {k: claim(n)[k] for k in KEY4}
        return {**key, "void_ind": void, "corrected_net_liability_amt": amount and money(amount), "release_num": release}

    adjustments = [
        adjustment(3, 2, "y"),
        adjustment(4, 2, "", "7.50"),
        adjustment(5, 2, "", "10.00"),  # the price that it has already
        adjustment(6, 2, "N"),  # neither a void nor a correction
        adjustment(9, 2, "Y"),  # voided before it arrives
        adjustment(7, 3, "", None),
        adjustment(4, 3, "Y"),
    ]
    return warehouse(spark, data_dir, {"claim_headers": headers, "facility_details": facility, "adjustments": adjustments})


def changes_of(tables: StagedTables, release: int) -> dict[int, tuple]:
    return {int(r["dcn"]): (r["change"], r["price_before"], r["price_after"], r["category1"]) for r in tables.changes(release).collect()}


def test_each_release_changes_only_what_it_touches(spark, history, scratch):
    tables = StagedTables(spark, history, scratch)
    for release in (1, 2, 3):
        tables.apply(release)
    ten = money("10.00")
    assert changes_of(tables, 1) == {n: ("insert", None, ten, "INPATIENT" if n == 2 else None) for n in range(1, 7)}
    assert changes_of(tables, 2) == {
        1: ("update", ten, ten, "INPATIENT"),  # its facility record counts since the header came again
        3: ("delete", ten, None, None),
        4: ("update", ten, money("7.50"), None),
        7: ("insert", None, ten, None),
    }
    assert changes_of(tables, 3) == {4: ("delete", money("7.50"), None, None), 7: ("update", ten, None, None), 8: ("insert", None, ten, None)}
    assert sorted(int(r["dcn"]) for r in tables.state("claims").collect()) == [1, 2, 5, 6, 7, 8]
    assert tables.details("facility_details").count() == 2
    audit = {(r["table_name"], r["batch"], r["type"]): r["nrows"] for r in tables.rows("audit").collect()}
    assert (audit["claims", 2, "Insert"], audit["claims", 2, "Delete"]) == (1, 1)
    assert (audit["facility_details", 2, "Insert"], audit["facility_details", 2, "Delete"]) == (1, 0)

    before = tables.rows("claims").count()
    tables.apply(3)
    tables.apply(2)
    assert tables.rows("claims").count() == before, "a finished release changes nothing"


def test_a_stopped_run_leaves_no_rows(spark, history, scratch, monkeypatch):
    tables = StagedTables(spark, history, scratch)
    tables.apply(1)

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(StagedTables, "_audit", stop)
        with pytest.raises(Stopped):
            tables.apply(2)
    assert changes_of(tables, 2) == {}
    tables.apply(2)
    assert len(changes_of(tables, 2)) == 4 and tables.details("facility_details").count() == 2


def test_equals_a_full_build(spark, data_dir, scratch):
    """Releases taken in at different steps end in the state that one build gives."""
    root = f"{data_dir}/sf0.001"
    tables = StagedTables(spark, root, scratch)
    for release in (20, 34, 35):
        tables.apply(release)
    full = ReleaseContext(spark, root, 35)
    price = [*KEY4, "adjusted_price_amt"]
    _same(tables.state("claims").select(*price), full.staging.claims.select(*price))
    _same(tables.state("pharmacy").select(*price), full.staging.pharmacy.select(*price))
    categorized = tables.state("claims").where("category1 is not null").select(*KEY4, "category1")
    _same(categorized, full.categories.select(*KEY4, "category1"))
    for table in ("claim_diagnoses", "claim_revenue_lines", "facility_details"):
        _same(tables.details(table), full.staging.detail(table).select(*tables.details(table).columns))


def test_changes_are_the_difference_of_two_builds(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    levels = ["category1", "category2", "category3", "rollup_category"]

    def state(release: int, name: str):
        built = ReleaseContext(spark, root, release)
        claims = built.staging.claims.select(*KEY4, "adjusted_price_amt").join(built.categories.select(*KEY4, *levels), KEY4, "left")
        return claims.select(*KEY4, F.struct("adjusted_price_amt", *levels).alias(name))

    both = state(34, "a").join(state(35, "b"), KEY4, "full")
    change = F.expr(
        "CASE WHEN a IS NULL THEN 'insert' WHEN b IS NULL THEN 'delete' WHEN NOT a.adjusted_price_amt <=> b.adjusted_price_amt"
        " OR (a.category1 IS NULL AND b.category1 IS NOT NULL) THEN 'update' END"
    )
    first = [F.when(F.col("a.category1").isNull(), F.col(f"b.{c}")).alias(c) for c in levels]
    prices = [F.col("a.adjusted_price_amt").alias("price_before"), F.col("b.adjusted_price_amt").alias("price_after")]
    expected = both.withColumn("change", change).where("change IS NOT NULL").select(*KEY4, "change", *prices, *first)
    _same(stage_new_release(spark, root, 35), expected)
