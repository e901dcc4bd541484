"""Hospital stays, medication at hand, event prediction, delivery defects and new code lists."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.operators import prediction
from carelake.operators.adherence import medication_adherence
from carelake.operators.stays import hospital_stays, readmissions
from carelake.plans import jobs
from carelake.sources.defects import delivery_defects
from carelake.sources.layouts import LAYOUTS
from tests.tiny import d, money

DAY = datetime.timedelta(days=1)


def test_stays_join_claims_through_other_claims(spark):
    claims = [
        # a chain: the second claim ends inside the first, the third adjoins it, the fourth shares a day
        ("chain", "2020-01-01", "2020-01-10", "1.00"),
        ("chain", "2020-01-02", "2020-01-03", "2.00"),
        ("chain", "2020-01-11", "2020-01-12", None),
        ("chain", "2020-01-12", "2020-01-15", "4.00"),
        ("chain", "2020-02-14", "2020-02-14", None),  # 30 days later
        ("chain", "2020-03-16", None, "5.00"),  # 31 days later, thru date missing
        ("gap", "2020-01-01", "2020-01-02", "1.00"),
        ("gap", "2020-01-04", "2019-12-01", "1.00"),  # ends before it begins
        ("gap", None, "2020-01-03", "1.00"),  # no from date: drops out
    ]
    rows = [(p, a and d(a), b and d(b), c and money(c)) for p, a, b, c in claims]
    frame = spark.createDataFrame(rows, "recipient_id string, service_from_dt date, service_thru_dt date, adjusted_price_amt decimal(13,2)")
    got = {(r["recipient_id"], str(r["stay_start"])): r for r in readmissions(hospital_stays(frame)).collect()}
    seen = {k: (str(r["stay_end"]), r["claims"], r["spend"], r["days_to_next"], r["readmitted"]) for k, r in got.items()}
    assert seen == {
        ("chain", "2020-01-01"): ("2020-01-15", 4, money("7.00"), 30, True),
        ("chain", "2020-02-14"): ("2020-02-14", 1, None, 31, False),
        ("chain", "2020-03-16"): ("2020-03-16", 1, money("5.00"), None, False),
        ("gap", "2020-01-01"): ("2020-01-02", 1, money("1.00"), 2, True),
        ("gap", "2020-01-04"): ("2020-01-04", 1, money("1.00"), None, False),
    }


def test_stays_equal_marked_calendars(spark, data_dir):
    """On the warehouse tables: mark every hospital day of a patient, then read off the runs."""
    root = f"{data_dir}/sf0.01"
    context = jobs._ctx(spark, root, 35)
    hospital = context.categories.where("category1 = 'INPATIENT' AND category2 = 'INPATIENT'")
    days = defaultdict(set)
    for r in context.staging.claims.join(hospital, ["dcn", "service_line_nbr", "recipient_id", "adjudicated_dt"]).collect():
        if r["service_from_dt"]:
            last = max(r["service_thru_dt"] or r["service_from_dt"], r["service_from_dt"])
            days[r["recipient_id"]] |= {r["service_from_dt"] + i * DAY for i in range((last - r["service_from_dt"]).days + 1)}
    runs = {(p, day) for p, marked in days.items() for day in marked if day - DAY not in marked}
    assert runs and {(r["recipient_id"], r["stay_start"]) for r in jobs.inpatient_readmissions(spark, root).collect()} == runs


def test_medication_equals_a_day_by_day_simulation(spark):
    rng = random.Random(4)
    end = d("2020-11-01")
    fills = [("early", "A", d("2020-10-01"), 30), ("early", "A", d("2020-10-21"), 30), ("long", "", d("2020-10-31"), 90)]
    for n in range(60):
        for _ in range(rng.randint(1, 12)):
            fills.append((f"p{n}", rng.choice(["A", "a", ""]), end - rng.randint(-5, 380) * DAY, rng.choice([None, -3, 0, 1, 7, 30, 90])))
    frame = spark.createDataFrame(fills, "recipient_id string, drug_specific_therapeutic_class_cd string, service_from_dt date, drug_days_supply_nbr int")
    got = {(r[0], r[1]): tuple(r)[2:6] for r in medication_adherence(frame, end).collect()}

    expected = {}
    used = [f for f in fills if d("2019-11-01") <= f[2] < end and (f[3] or 0) > 0]
    for key in {f[:2] for f in used}:
        own = [f for f in used if f[:2] == key]
        day = first = min(f[2] for f in own)
        stock = covered = 0
        while day < end:
            stock += sum(f[3] for f in own if f[2] == day)
            if stock > 0:
                covered, stock = covered + 1, stock - 1
            day += DAY
        expected[key] = (len(own), first, (end - first).days, covered)
    assert got == expected


@pytest.fixture(scope="module")
def services(spark):
    """Made-up patients: a third of them has an event every other month, the others none."""
    until, rows = d("2020-11-01"), []
    for n in range(300):
        for month in range(36):
            day = until - (month * 30 + n % 28 + 1) * DAY
            rows.append((f"p{n}", day, "ED" if n % 3 == 0 and month % 2 else None, 1 + n % 4))
    days = spark.createDataFrame(rows, "recipient_id string, day date, event_type string, claims long")
    enrollees = spark.createDataFrame([(f"p{n}", "theirs") for n in range(302)], "recipient_id string, claims string")
    return enrollees, days, until


def test_predicted_events(services):
    enrollees, days, until = services
    got = {r["recipient_id"]: r for r in prediction.predict_acute_events(enrollees, days, until).collect()}
    assert len(got) == 302 and {got["p300"]["had_event"], got["p1"]["had_event"]} == {0} and got["p3"]["had_event"] == 1
    assert min(got[f"p{n}"][c] for n in range(0, 300, 3) for c in ("backtest_risk", "next_risk")) > 0.8
    assert max(got[f"p{n}"][c] for n in range(1, 300, 3) for c in ("backtest_risk", "next_risk")) < 0.2


def test_later_services_do_not_change_the_backtest(services):
    enrollees, days, until = services
    before = F.col("day") <= F.add_months(F.lit(until), -12)
    changed = days.withColumn("event_type", F.when(before, F.col("event_type")).otherwise("IP")).where(before | (F.col("claims") > 2))
    runs = [prediction.predict_acute_events(enrollees, table, until) for table in (days, changed)]
    first, second = ({r["recipient_id"]: r["backtest_risk"] for r in run.collect()} for run in runs)
    assert first == pytest.approx(second, abs=1e-9)


def test_prediction_without_any_events(spark, services):
    enrollees, days, until = services
    quiet = prediction.predict_acute_events(enrollees, days.withColumn("event_type", F.lit(None).cast("string")), until)
    assert quiet.where("had_event = 0 AND backtest_risk BETWEEN 0 AND 0.01").count() == 302
    assert prediction.predict_acute_events(enrollees.limit(0), days, until).count() == 0


def test_every_kind_of_defect(spark):
    layout = LAYOUTS["Adjustments"]
    # Made up for the test: a readable line, and deliberately damaged ones.
    good = "000000000000001" + "01" + "000000001" + "2020-10-05" + "      12.50" + "       0.00" + "Y"
    bad = good.replace("2020-10-05", "2020-02-30").replace("12.50", "12.5X")
    lines = [good, "", "   ", good[:-1], good + "  ", good + " x", bad, bad[:-1] + "é", bad[:38], good.replace("2020-10-05", " " * 10)]
    rows = [("Adjustments", i, line) for i, line in enumerate(lines)] + [("notes.txt", 0, ""), ("ICARE_Immunization_Data", 0, "?")]
    assert len(good) == layout.width
    got = sorted(tuple(r)[1:] for r in delivery_defects(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect())
    date, amount = ("unreadable", "adjudicated_dt", "2020-02-30"), ("unreadable", "corrected_net_liability_amt", "12.5X")
    assert got == sorted(
        [
            (1, "blank line", "", ""),
            (2, "blank line", "", ""),
            (3, "short line", "", ""),
            (5, "long line", "", ""),
            *[(line, *defect) for line in (6, 7) for defect in (date, amount)],
            (8, "short line", "", ""),
            (8, *date),
        ]
    )


def code_files(spark, root: str, folder: str, changed: dict[str, str]) -> list[str]:
    lists = spark.read.parquet(f"{root}/code_lists.parquet")
    names = ["procedure_categories", "hcpcs_categories"]
    for name in names:
        rows = lists.where(F.col("list_name") == name).select("code", "category").replace(changed, subset=["category"])
        rows.write.csv(f"{folder}/{name}", header=True, quoteAll=True)
    return [f"{folder}/{name}" for name in names]


def test_new_code_files_replace_categories(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    same = code_files(spark, root, f"{scratch}/same", {})
    assert jobs.recategorize_with_code_files(spark, root, *same, f"{scratch}/unchanged").count() == 0

    new = code_files(spark, root, f"{scratch}/new", {"DME_OP": "OUTPATIENT_OP"})
    got = jobs.recategorize_with_code_files(spark, root, *new, f"{scratch}/claims")
    rows = got.collect()
    # A code that is on the ambulance list too takes that one's rank, once it is no longer equipment.
    assert {r["new_category3"] for r in rows} == {"OUTPATIENT_OP", "AMBULANCE_OP"}
    written = spark.read.parquet(f"{scratch}/claims")
    assert written.count() == jobs.stage_release(spark, root).count()
    keys = ["dcn", "service_line_nbr", "recipient_id", "adjudicated_dt"]
    replaced = written.join(got, keys).where("category3 = new_category3 AND rollup_category <=> new_rollup_category")
    assert replaced.count() == len(rows)
