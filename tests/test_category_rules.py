"""Categorization rules on hand-built claims."""

from __future__ import annotations

from carelake.plans import jobs
from carelake.sources import lookups
from tests.tiny import claim, d, key_of, warehouse


def test_shipped_revenue_ranks():
    rows = [(code, rank) for rank, _, spec in lookups.OUTPATIENT_REVENUE_RANKS for code in lookups.expand_code_ranges(spec)]
    assert len(rows) == 170 and len({c for c, _ in rows}) == 170
    counts = {}
    for _, rank in rows:
        counts[rank] = counts.get(rank, 0) + 1
    assert counts == {1: 6, 2: 10, 4: 4, 5: 98, 6: 38, 7: 14}
    assert len(lookups.ROLLUP) == 37 and len({r[:3] for r in lookups.ROLLUP}) == 37


def _fac(h, bill):
    return {**key_of(h), "ub_type_of_bill_cd": bill, "release_num": 1}


def _rev(h, code, hcpcs=""):
    return {**key_of(h), "revenue_cd": code, "revenue_hcpcs_cd": hcpcs, "release_num": 1}


def test_inpatient_and_outpatient_rules(spark, data_dir):
    ip = [claim(n, record_id_cd="I", service_from_dt=d("2019-01-01"), service_thru_dt=d("2019-01-01")) for n in range(1, 7)]
    bills = ["119", "120", "289", "829", "", "211"]
    op = [claim(n, record_id_cd="O") for n in range(11, 17)]
    revenue = [_rev(ip[5], "0450"), _rev(ip[0], "0001"), _rev(ip[0], "0300"), _rev(ip[0], "0300", "X")]
    revenue += [_rev(op[0], "0450", "DME1"), _rev(op[0], "0300")]  # override with a worse rank
    revenue += [_rev(op[2], "0001")]  # one line
    revenue += [_rev(op[3], "0001"), _rev(op[3], "0300")]  # two lines
    revenue += [_rev(op[4], "0001"), _rev(op[4], "0300"), _rev(op[4], "450")]  # three; '450' lost its zero
    revenue += [_rev(op[5], "0300", "OP1")]
    code_lists = [
        {"list_name": "hcpcs_categories", "code": "DME1", "category": "DME_OP"},
        {"list_name": "hcpcs_categories", "code": "OP1", "category": "OUTPATIENT_OP"},
        {"list_name": "hcpcs_categories", "code": "OP1", "category": "AMBULANCE_OP"},
    ]
    tables = {
        "claim_headers": ip + op,
        "facility_details": [_fac(h, b) for h, b in zip(ip, bills)] + [_fac(h, "131") for h in op],
        "claim_revenue_lines": revenue,
        "claim_procedures": [{**key_of(ip[0]), "proc_cd": "", "release_num": 1}, {**key_of(ip[0]), "proc_cd": "", "seq_line_nbr": "2", "release_num": 1}],
        "code_lists": code_lists,
    }
    folder = warehouse(spark, data_dir, tables)
    cats = {int(r.dcn): r for r in jobs.categorize_claims(spark, folder).collect()}
    assert [cats[n].category2 for n in range(1, 6)] == ["INPATIENT", "OTHER", "SNF", "HOSPICE", "OTHER"]
    assert cats[6].category3 == "EMERGENCY_IP" and cats[6].rollup_category is None and cats[6].visit is None
    assert cats[1].category3 == "INPATIENT_IP" and cats[1].rollup_category == "INPATIENT"
    assert cats[1].service_count == 2 and cats[1].procedure_count == 2 and cats[1].visit_inpatient_days == 1
    assert cats[11].category3 == "LABORATORY_OP"  # DME override (rank 9) loses to laboratory (7)
    assert [cats[n].service_count for n in (12, 13, 14, 15)] == [-1, 1, 1, 2]
    assert cats[12].category2 == "UNCLASSIFIED" and cats[12].rollup_category == "OTHER" and cats[12].visit == 1
    assert cats[16].category3 == "AMBULANCE_OP" and cats[16].rollup_category is None  # highest rank of two lists


def test_professional_rules(spark, data_dir):
    procs = ["99441", "ZZZZZ", "H0001", "h0001", "C1", "L1"]
    places = ["A", "A", "B", "B", "B", "K"]
    heads = [claim(n, record_id_cd="M") for n in range(1, 7)]
    code_lists = [
        {"list_name": "procedure_categories", "code": "99441", "category": "OUTPATIENT_VISIT"},
        {"list_name": "procedure_categories", "code": "H0001", "category": "MENTAL_COMMUNITY_HEALTH"},
        {"list_name": "procedure_categories", "code": "h0001", "category": "MENTAL_COMMUNITY_HEALTH"},
        {"list_name": "procedure_categories", "code": "C1", "category": "CONSULTATION"},
        {"list_name": "procedure_categories", "code": "L1", "category": "LABORATORY"},
    ]
    tables = {
        "claim_headers": heads,
        "professional_details": [{**key_of(h), "place_of_service_cd": p, "release_num": 1} for h, p in zip(heads, places)],
        "claim_procedures": [{**key_of(h), "proc_cd": c, "release_num": 1} for h, c in zip(heads, procs)],
        "code_lists": code_lists,
    }
    folder = warehouse(spark, data_dir, tables)
    cats = {int(r.dcn): r.category3 for r in jobs.categorize_claims(spark, folder).collect()}
    assert cats == {
        1: "TELEPHONE_VISIT", 2: "OTHER_PROF", 3: "COMMUNITY_HEALTH_PROF", 4: "MENTAL_HEALTH_PROF",
        5: "INPATIENT_CONSULT", 6: "LABORATORY_PROF",
    }


def test_revenue_lines_that_differ_in_any_field_all_count(spark, data_dir):
    """Two lines with the same code in different fields are two records; a line sent twice is one."""
    key = key_of(claim(1)) | {"release_num": 1, "revenue_cd": "0100"}
    mods = [("A1", None), (None, "A1"), (None, "A1"), (None, None)]
    lines = [key | {"revenue_hcpcs_mod1_cd": a, "revenue_hcpcs_mod2_cd": b} for a, b in mods]
    facility = [key_of(claim(1)) | {"release_num": 1, "ub_type_of_bill_cd": "111"}]
    folder = warehouse(spark, data_dir, {"claim_headers": [claim(1, record_id_cd="I")], "facility_details": facility, "claim_revenue_lines": lines})
    assert [r.service_count for r in jobs.inpatient_service_count(spark, folder).collect()] == [3]
    assert [r.service_count for r in jobs.categorize_claims(spark, folder).collect()] == [3]


def test_events_stage_the_headers_once_and_carry_few_detail_fields(spark, data_dir):
    events = jobs.acute_events(spark, f"{data_dir}/sf0.001")
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [row_number()") == 2  # the headers and the facility rows
    groups = [line.split("], [")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert groups and not any("revenue_total_charge_amt" in g for g in groups)


def test_categories_stage_all_detail_records_together(spark, data_dir):
    """A task joins and sorts the records of a claim once, not once for each detail table."""
    plan = jobs.categorize_claims(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_set(release_num") == 1


def test_only_records_that_a_later_header_follows_are_categorized(spark, data_dir):
    """A record sent in several releases counts once; one after the last header waits for the next."""
    headers = [claim(1, record_id_cd="I", release_num=r) for r in (1, 3)]
    lines = [key_of(claim(1)) | {"revenue_cd": c, "release_num": r} for c, r in (("0100", 2), ("0100", 3), ("0200", 3), ("0300", 4), ("0200", 4))]
    bills = [key_of(claim(1)) | {"ub_type_of_bill_cd": b, "release_num": r} for b, r in (("811", 1), ("111", 2))]
    folder = warehouse(spark, data_dir, {"claim_headers": headers, "facility_details": bills, "claim_revenue_lines": lines})
    assert [(r.category2, r.service_count) for r in jobs.categorize_claims(spark, folder).collect()] == [("HOSPICE", 2)]
