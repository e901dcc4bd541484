"""Staging rules on hand-built claims: first copy, voids, prices, corrections."""

from __future__ import annotations

from decimal import Decimal

from carelake.plans import jobs
from tests.tiny import claim, d, key_of, money, warehouse


def _by_dcn(df, col):
    return {r.dcn: r[col] for r in df.collect()}


def test_first_copy_voids_and_prices(spark, data_dir):
    headers = [
        claim(1, release_num=1, net_liability_amt=money("10.00"), encounter_price_amt=money("20.00")),
        claim(1, release_num=2, net_liability_amt=money("99.00"), encounter_price_amt=money("99.00")),  # re-sent
        claim(2, net_liability_amt=None, encounter_price_amt=money("50.00")),  # net NULL
        claim(3, net_liability_amt=money("1.00"), encounter_price_amt=money("9999.99"), catg_of_service_cd="030"),
        claim(4, net_liability_amt=money("1.00"), encounter_price_amt=money("99999.99"), catg_of_service_cd="30"),
        claim(5, net_liability_amt=money("1.00"), encounter_price_amt=money("9999.99"), catg_of_service_cd="0030"),
        claim(6, net_liability_amt=money("1.00"), encounter_price_amt=money("9999.99"), catg_of_service_cd="001"),
        claim(7, net_liability_amt=money("5.00"), encounter_price_amt=money("5.00")),  # voided and corrected
        claim(8, net_liability_amt=money("5.00"), encounter_price_amt=money("9999.99"), catg_of_service_cd="030"),
        claim(9, net_liability_amt=money("5.00"), encounter_price_amt=money("6.00")),  # corrected to NULL
        claim(10, rejection_status_cd="Y"),  # rejected
        claim(11, net_liability_amt=money("5.00"), encounter_price_amt=money("6.00")),  # two corrections
        claim(12, recipient_id=None),  # NULL key part
        claim(13, net_liability_amt=money("5.00"), encounter_price_amt=money("6.00")),  # stray void letters
    ]

    def adj(n, void, amount, release=2):
        row = {k: v for k, v in key_of(claim(n)).items() if k != "rejection_status_cd"}
        row.update(void_ind=void, corrected_net_liability_amt=amount, release_num=release)
        return row

    adjustments = [
        adj(7, "y", None), adj(7, "", money("3.00")),
        adj(8, "", money("12.00")),
        adj(9, "", None),
        adj(11, "", money("1.00"), 3), adj(11, "", money("2.00"), 3), adj(11, "", money("9.00"), 2),
        adj(13, "N", None), adj(13, "V", None),
    ]
    folder = warehouse(spark, data_dir, {"claim_headers": headers, "adjustments": adjustments})
    staged = jobs.stage_release(spark, folder)
    price = _by_dcn(staged, "adjusted_price_amt")
    release = _by_dcn(staged, "release_num")

    def dcn(n):
        return str(n).zfill(15)

    assert release[dcn(1)] == 1 and price[dcn(1)] == Decimal("20.00")
    assert price[dcn(2)] is None
    assert price[dcn(3)] == 0 and price[dcn(4)] == 0 and price[dcn(5)] == 0
    assert price[dcn(6)] == Decimal("9999.99")
    assert dcn(7) not in price
    assert price[dcn(8)] == Decimal("12.00")
    assert dcn(9) in price and price[dcn(9)] is None
    assert dcn(10) not in price and dcn(12) not in price
    assert price[dcn(11)] == Decimal("2.00")
    assert price[dcn(13)] == Decimal("6.00")
    pks = [r.pk for r in staged.collect()]
    assert len(set(pks)) == len(pks) and all(p > 0 for p in pks)
    voided = jobs.drop_voided(spark, folder).collect()
    assert [(r.dcn, r.void_release) for r in voided] == [(dcn(7), 2)]


def test_detail_waits_for_its_header(spark, data_dir):
    h1 = claim(1, release_num=1)
    h2 = claim(2, release_num=1)
    h2_again = claim(2, release_num=3)
    diag = [
        {**key_of(h1), "diag_cd": "A1", "release_num": 2},  # after its header: never staged
        {**key_of(h2), "diag_cd": "B1", "release_num": 2},  # staged when the header is re-sent
        {**key_of(h2), "diag_cd": "B2", "release_num": 1},
        {**key_of(h2), "diag_cd": "B2", "release_num": 1},  # identical copy
    ]
    folder = warehouse(spark, data_dir, {"claim_headers": [h1, h2, h2_again], "claim_diagnoses": diag})
    staged = {(r.dcn[-1], r.diag_cd): r.release_num for r in jobs.stage_accepted(spark, folder).collect()}
    assert staged == {("2", "B1"): 3, ("2", "B2"): 1}


def test_keys_are_stable_and_grow_with_release(spark, data_dir):
    headers = [claim(n, release_num=1 + n % 3) for n in range(1, 30)]
    folder = warehouse(spark, data_dir, {"claim_headers": headers})
    first = {r.dcn: (r.first_release, r.pk) for r in jobs.assign_claim_keys(spark, folder).collect()}
    again = {r.dcn: (r.first_release, r.pk) for r in jobs.assign_claim_keys(spark, folder).collect()}
    assert first == again
    by_release = sorted(first.values())
    assert [pk for _, pk in by_release] == sorted(pk for _, pk in by_release)
    later = warehouse(spark, data_dir, {"claim_headers": headers + [claim(100, release_num=4)]})
    grown = {r.dcn: (r.first_release, r.pk) for r in jobs.assign_claim_keys(spark, later).collect()}
    assert all(grown[k] == v for k, v in first.items())
    assert grown[str(100).zfill(15)][1] > max(pk for _, pk in first.values())


def test_pharmacy_is_not_zeroed_and_keeps_null_keys(spark, data_dir):
    pharm = [
        {**{k: v for k, v in key_of(claim(1)).items() if k != "rejection_status_cd"},
         "encounter_price_amt": money("9999.99"), "net_liability_amt": money("1.00"), "catg_of_service_cd": "030", "release_num": 1},
        {"dcn": "X", "service_line_nbr": "01", "recipient_id": "000000001", "adjudicated_dt": None, "release_num": 1},
        {"dcn": "X", "service_line_nbr": "01", "recipient_id": "000000001", "adjudicated_dt": None, "release_num": 1},
    ]
    folder = warehouse(spark, data_dir, {"pharmacy_claims": pharm})
    rows = jobs.stage_pharmacy(spark, folder).collect()
    assert len(rows) == 3
    keyed = [r for r in rows if r.adjudicated_dt is not None][0]
    assert keyed.adjusted_price_amt == Decimal("9999.99")
    assert d("2019-01-10") == keyed.adjudicated_dt
