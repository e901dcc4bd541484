"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = [
    "claim_headers", "claim_diagnoses", "facility_details", "claim_revenue_lines", "claim_procedures",
    "professional_details", "pharmacy_claims", "adjustments", "enrollees", "deliveries", "code_lists", "feed_lines",
]


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, f"{decimal.Decimal(v):.6f}")
    if isinstance(v, float):
        return (2, "nan" if math.isnan(v) else f"{v:.6f}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (3, v.isoformat()[:10])
    return (4, str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None):
    columns = columns or spark_df.columns
    got = normalized(tuple(r[c] for c in columns) for r in spark_df.collect())
    want = normalized(duckdb_rows(folder, sql, columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
