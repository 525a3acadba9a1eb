"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("txn_lines", "associate_goals", "store_goals", "secondary_sales", "schedules", "store_hours", "staff_roster")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(dir_: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(dir_, t + '.parquet')}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, digits: int):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int):
    rel = con.execute(sql)
    return [tuple(_norm(x, digits) for x in r) for r in rel.fetchall()], [d[0] for d in rel.description]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def compare(df, con, sql: str, digits: int = 9):
    """Return (ok, message)."""
    s = rows_of_spark(df, digits)
    d, dcols = rows_of_duck(con, sql, digits)
    if list(df.columns) != dcols:
        return False, f"columns differ: spark {df.columns} duck {dcols}"
    if len(s) != len(d):
        return False, f"row counts differ: spark {len(s)} duck {len(d)}"
    ss, dd = sorted(s, key=_key), sorted(d, key=_key)
    for a, b in zip(ss, dd):
        if a != b:
            return False, f"first differing row:\n spark {a}\n duck  {b}"
    return True, f"{len(s)} rows match"
