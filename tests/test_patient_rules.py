"""Cohort, risk and final-table rules on hand-built patients and claims."""

from __future__ import annotations

from carelake.operators import risk
from carelake.plans import jobs
from tests.tiny import claim, d, key_of, warehouse


def _dx(pid, n, code):
    h = claim(n, recipient_id=pid)
    return h, {**key_of(h), "diag_cd": code, "release_num": 1}


def _enrollee(pid, **extra):
    row = {"recipient_id": pid, "gender": "Female", "program_age": 12, "program_date": d("2019-06-01"),
           "dob": d("2018-01-01"), "initial_release": 1}
    row.update(extra)
    return row


def test_cohort_membership_and_flags(spark, data_dir):
    rules = [("SCD", "S1", "I"), ("SCD", "S9", "E"), ("Asthma", "A1", "I"), ("Asthma", "A9", "E"),
             ("Prematurity", "P1", "I")]
    code_lists = [{"list_name": "primary_rules", "group_name": g, "code": c, "incl_excl": ie} for g, c, ie in rules]
    code_lists += [{"list_name": "pregnancy_rules", "group_name": "Delivery", "code": "D1", "incl_excl": "I"},
                   {"list_name": "mental_health_rules", "group_name": "Anxiety", "code": "M1", "incl_excl": "I"}]
    plan = {"p1": ["S1"] * 3 + ["S9"], "p2": ["S1"] * 2 + ["S9"], "p3": ["A1"] * 9 + ["A9"],
            "p4": ["P1"], "p5": ["P1"], "p6": ["P1"], "p7": ["Q1"], "p8": ["D1"], "p9": ["D1"]}
    headers, diags, n = [], [], 0
    for pid, codes in plan.items():
        for code in codes:
            n += 1
            h, x = _dx(pid, n, code)
            headers.append(h)
            diags.append(x)
    enrollees = [_enrollee(p) for p in ("p1", "p2", "p3", "p7", "p10")]
    enrollees += [_enrollee("p4", program_age=3), _enrollee("p5", program_age=4), _enrollee("p6", program_age=None)]
    enrollees += [_enrollee("p8", program_age=10), _enrollee("p9", program_age=11)]
    folder = warehouse(spark, data_dir, {"claim_headers": headers, "claim_diagnoses": diags,
                                         "code_lists": code_lists, "enrollees": enrollees})
    prof = {r.recipient_id: r for r in jobs.diagnosis_profile(spark, folder).collect()}
    assert (prof["p1"].scd, prof["p2"].scd, prof["p3"].asthma) == (1, 0, 0)
    assert (prof["p4"].prematurity, prof["p5"].prematurity, prof["p6"].prematurity) == (1, 0, 1)
    assert prof["p10"].diagnosis_category == "NA" and prof["p7"].diagnosis_category == "Other"
    assert prof["p1"].diagnosis_category == "SCD" and prof["p4"].diagnosis_category == "Prematurity"
    assert (prof["p8"].delivery, prof["p8"].preg_flag, prof["p9"].preg_flag) == (1, 0, 1)
    assert prof["p1"].anxiety == 0 and prof["p10"].icd_list == "0" and prof["p7"].icd_list == "1"
    member = {(r.recipient_id, r.group_name): r for r in jobs.cohort_membership(spark, folder).collect()}
    assert member[("p1", "SCD")].incl_ratio == 0.75 and member[("p1", "SCD")].qualifies


def test_risk_tiers_table(spark):
    pairs = [(0, 0), (3, 0), (4, 0), (0, 2), (5, 1), (2, 3), (4, 2)]
    df = spark.createDataFrame(pairs, "ed_count long, ip_count long")
    tiers = [r.t for r in df.select(risk.risk_tier().alias("t")).collect()]
    assert tiers == ["Low", "Medium", "High", "High", "Medium", "Medium", "High"]


def test_lookback_window_and_one_event_per_day(spark, data_dir):
    days = ["2019-02-27", "2019-02-28", "2020-02-29", "2020-03-01"]
    heads, fac, rev = [], [], []
    for n, day in enumerate(days, start=1):
        h = claim(n, record_id_cd="I", service_from_dt=d(day), service_thru_dt=d(day))
        heads.append(h)
        fac.append({**key_of(h), "ub_type_of_bill_cd": "111", "release_num": 1})
    # an ED outpatient claim on the same day as the inpatient stay of 2020-02-29
    ed = claim(9, record_id_cd="O", service_from_dt=d("2020-02-29"), service_thru_dt=d("2020-02-29"))
    heads.append(ed)
    fac.append({**key_of(ed), "ub_type_of_bill_cd": "131", "release_num": 1})
    rev.append({**key_of(ed), "revenue_cd": "0450", "release_num": 1})
    enrollees = [_enrollee("000000001", program_date=d("2020-02-29"), engagement_date=None, initial_enrollment_date=d("2010-01-01"))]
    folder = warehouse(spark, data_dir, {"claim_headers": heads, "facility_details": fac,
                                         "claim_revenue_lines": rev, "enrollees": enrollees})
    daily = {r.service_from_dt.isoformat(): (r.event_type, r.events_that_day) for r in jobs.one_event_per_day(spark, folder).collect()}
    assert daily["2020-02-29"] == ("IP", 2)
    counts = {r.anchor: (r.ed_count, r.ip_count) for r in jobs.lookback_counts(spark, folder).collect()}
    assert counts["program"] == (0, 2)
    prof = jobs.risk_profile(spark, folder).first()
    assert prof.engagement_risk is None and prof.enrollment_risk == "Low" and prof.program_risk == "High"


def test_final_table_rules(spark, data_dir):
    pid = "000000001"
    dob = d("2019-01-01")
    heads = [
        claim(1, service_from_dt=d("2019-04-01")),  # 90 days after birth: flagged
        claim(2, service_from_dt=d("2019-04-02")),  # 91 days: kept
        claim(3, service_from_dt=d("2016-01-01"), recipient_id="000000002"),  # on the cutoff: kept
        claim(4, service_from_dt=d("2015-12-31"), recipient_id="000000002"),  # a day earlier: dropped
        claim(5, service_from_dt=d("2010-01-01"), recipient_id="999999999"),  # unknown patient: kept
    ]
    for n, delta in zip(range(6, 12), [-31, -30, -1, 0, 29, 30]):
        heads.append(claim(n, service_from_dt=d("2019-06-01").fromordinal(d("2019-06-01").toordinal() + delta)))
    code_lists = [{"list_name": "primary_rules", "group_name": "Prematurity", "code": "P1", "incl_excl": "I"}]
    diags = [{**key_of(heads[0]), "diag_cd": "P1", "release_num": 1}]
    enrollees = [
        _enrollee(pid, dob=dob, program_age=0, initial_release=3, program_date=d("2019-06-01")),
        _enrollee("000000002", initial_release=1),
    ]
    deliveries = [{"release_num": r, "release_date": d(f"2018-0{r}-01")} for r in range(1, 4)]
    folder = warehouse(spark, data_dir, {"claim_headers": heads, "claim_diagnoses": diags, "code_lists": code_lists,
                                         "enrollees": enrollees, "deliveries": deliveries})
    flagged = [int(r.dcn) for r in jobs.flag_premature_claims(spark, folder).collect()]
    assert flagged == [1]
    final = {int(r.dcn): r for r in jobs.total_claims(spark, folder).collect()}
    assert 1 not in final and 2 in final and 3 in final and 4 not in final and 5 in final
    assert final[5].month_window == 0
    assert [final[n].month_window for n in range(6, 12)] == [-2, -1, -1, 0, 0, 1]
