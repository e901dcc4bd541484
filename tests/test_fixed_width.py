"""Fixed-width parsing: blanks, bad values, short lines, and round trips."""

from __future__ import annotations

import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import functions as F

from carelake.sources.fixed_width import parse_lines, render_lines
from carelake.sources.layouts import ADJUSTMENTS, LAYOUTS, MAIN_CLAIMS


def test_layout_widths():
    widths = {name: layout.width for name, layout in LAYOUTS.items()}
    assert widths == {
        "Adjustments": 59, "Main_Claims": 170, "Cornerstone_Immunization": 63, "Lead": 62, "Pharmacy": 274,
        "Recipient_Flags": 11, "Diagnosis": 51, "Institutional": 106, "NIPS": 86,
        "Pharmacy_Prior_Authorization": 60, "Procedure": 69, "Revenue_Codes": 157,
    }
    assert {name: len(layout.fields) for name, layout in LAYOUTS.items()}["Pharmacy"] == 35


def _line(*parts):
    return "".join(parts)


def test_blank_bad_and_short_values(spark):
    good = _line("A".ljust(15), "01", "000000009", "2020-01-31", "12.30".rjust(11), " ".rjust(11), "Y")
    rows = [
        (1, good),
        # bad date, unreadable amounts
        (2, _line("B".ljust(15), "01", "000000009", "2020-02-30", "12.3X".rjust(11), "1,234.50".rjust(11), "")),
        (3, _line("C".ljust(15), "01", "000000009", "11/05/2020")),  # short line
        (4, ""),  # empty line
        (5, good + "TRAILING TEXT"),
    ]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    out = {r.line_no: r for r in parse_lines(lines, ADJUSTMENTS, 36).collect()}
    assert out[1].adjudicated_dt == datetime.date(2020, 1, 31)
    assert out[1].corrected_net_liability_amt == Decimal("12.30")
    assert out[1].delta_net_liability_amt is None
    assert out[1].void_ind == "Y"
    assert out[2].adjudicated_dt is None
    assert out[2].corrected_net_liability_amt is None and out[2].delta_net_liability_amt is None
    assert out[3].adjudicated_dt is None and out[3].void_ind == ""
    assert out[4].dcn == "" and out[4].adjudicated_dt is None and out[4].release_num == 36
    assert out[5] == out[1].__class__(**{**out[1].asDict(), "line_no": 5})


def test_characters_not_bytes(spark):
    # Made-up name with accented letters: widths count characters.
    name = "Ñandú Pérez"
    line = "000000001" + "2020-03-01" + "MMR1" + name.ljust(40)
    lines = spark.createDataFrame([(1, line)], "line_no long, line string")
    row = parse_lines(lines, LAYOUTS["Cornerstone_Immunization"], 36).first()
    assert row.imunz_typ_desc == name and row.immn_typ == "MMR1"


def test_round_trip_main_claims(spark, data_dir):
    # Raw rows whose text fits the layout widths render and parse back unchanged.
    headers = spark.read.parquet(f"{data_dir}/sf0.01/claim_headers.parquet").drop("release_num")
    fits = [F.length(name) <= width for name, _, width, kind in MAIN_CLAIMS.slices() if kind == "s"]
    headers = headers.filter(reduce(lambda a, b: a & b, fits))
    assert headers.count() > 1000
    rendered = render_lines(headers, MAIN_CLAIMS).withColumn("line_no", F.lit(1))
    parsed = parse_lines(rendered, MAIN_CLAIMS, 1).drop("line_no", "release_num")
    assert parsed.exceptAll(headers).count() == 0
    assert headers.exceptAll(parsed).count() == 0
