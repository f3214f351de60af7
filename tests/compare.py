"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "embeddings",
    "employees", "employees_backup", "departments", "emp_changes", "grant_log", "access_requests", "accounts",
    "ledger_entries", "products", "invoice_lines", "marks", "intake_forms",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (dt.date, dt.datetime, int, str)):
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def duck_connection(table_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(table_dir: str, sql: str):
    con = duck_connection(table_dir)
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    # DuckDB MAP values come back as dicts; lists as lists.
    return cols, [tuple(norm(x) for x in r) for r in rows]


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    if v is None:
        return ("0",)
    return (type(v).__name__, v)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (float, Decimal, int)) and isinstance(b, (float, Decimal, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) or isinstance(b, float) else a == b
    return a == b


def rows_match(s_rows, d_rows) -> bool:
    if len(s_rows) != len(d_rows):
        return False
    a = sorted(s_rows, key=_coarse)
    b = sorted(d_rows, key=_coarse)
    return all(_close(x, y) for x, y in zip(a, b))


def assert_same(df, table_dir: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(table_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs != cd and not rows_match(s_rows, d_rows):
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} duck {len(d_rows)}\nonly spark: {only_s}\nonly duck: {only_d}"
        )
