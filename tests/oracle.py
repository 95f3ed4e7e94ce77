"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parent.parent / "barrelhouse" / "plans"
RAW = ("liquor_invoices", "temperature_readings", "county_census", "county_crime")


def twin_sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in RAW:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, f"{v:.6e}")
    if isinstance(v, (int, decimal.Decimal)):
        return (3, f"{float(v):030.6f}")
    if isinstance(v, (dt.date, dt.datetime)):
        return (4, v.isoformat())
    return (5, str(v))


def _same(a, b, rel_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-12)
    return a == b


def assert_rows_match(spark_rows, duck_rows_, rel_tol=1e-9, ordered=False):
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows_]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left = sorted(left, key=lambda r: [_key(v) for v in r])
        right = sorted(right, key=lambda r: [_key(v) for v in r])
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i} widths differ"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _same(x, y, rel_tol), f"row {i} column {j}: spark {x!r} vs sql {y!r}\n{a}\n{b}"


def assert_matches_sql(df, name: str, folder: str, rel_tol=1e-9, ordered=False):
    assert_matches_sql_text(df, twin_sql(name), folder, rel_tol, ordered)


def assert_matches_sql_text(df, sql: str, folder: str, rel_tol=1e-9, ordered=False):
    cols, expected = duck_rows(sql, folder)
    assert df.columns == list(cols), f"columns differ: {df.columns} vs {cols}"
    assert_rows_match(df.collect(), expected, rel_tol=rel_tol, ordered=ordered)
