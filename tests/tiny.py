"""Build tiny warehouses from hand-written rows for boundary-case tests.

Rows are dicts; columns left out take '' for text and NULL otherwise, the
way the feeds deliver blanks.  Schemas are those of the shipped test tables.
"""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

from pyspark.sql import types as T

TABLES = [
    "claim_headers", "claim_diagnoses", "facility_details", "claim_revenue_lines", "claim_procedures",
    "professional_details", "pharmacy_claims", "adjustments", "enrollees", "deliveries", "code_lists", "feed_lines",
]


def d(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def schema_of(spark, data_dir: str, table: str) -> T.StructType:
    return spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").schema


def frame(spark, data_dir: str, table: str, rows: list[dict]):
    schema = schema_of(spark, data_dir, table)
    filled = []
    for row in rows:
        values = []
        for f in schema.fields:
            if f.name in row:
                values.append(row[f.name])
            elif isinstance(f.dataType, T.StringType) and table != "code_lists":
                values.append("")
            else:
                values.append(None)
        filled.append(tuple(values))
    return spark.createDataFrame(filled, schema)


def warehouse(spark, data_dir: str, tables: dict[str, list[dict]], base: str = "sf0.001") -> str:
    """Write a folder of tables: the given rows, and for tables not given,
    empty tables (or the shipped deliveries and code lists)."""
    folder = tempfile.mkdtemp(prefix="carelake-tiny-")
    for t in TABLES:
        if t in tables:
            df = frame(spark, data_dir, t, tables[t])
        elif t in ("deliveries", "code_lists"):
            df = spark.read.parquet(f"{data_dir}/{base}/{t}.parquet")
        else:
            df = spark.createDataFrame([], schema_of(spark, data_dir, t))
        df.coalesce(1).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


KEY = {"dcn": "000000000000001", "service_line_nbr": "01", "recipient_id": "000000001", "adjudicated_dt": d("2019-01-10")}


def claim(n: int, **extra) -> dict:
    """A header key (n distinguishes claims), accepted, from release 1."""
    row = dict(KEY)
    row["dcn"] = str(n).zfill(15)
    row.update({"rejection_status_cd": "N", "release_num": 1})
    row.update(extra)
    return row


def key_of(row: dict) -> dict:
    return {k: row[k] for k in ("dcn", "service_line_nbr", "rejection_status_cd", "recipient_id", "adjudicated_dt")}
