"""Helpers to compare a Spark job's rows with DuckDB reference SQL over the same parquet tables."""
from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            path = os.path.join(tables_dir, name).replace("'", "''")
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= 1e-9 * max(1.0, abs(fa), abs(fb))
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def compare(spark_df, con, sql, ordered: bool = False) -> str | None:
    """None when equal as multisets (or sequences with ``ordered``), else a description of the first difference."""
    cols = spark_df.columns
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    if duck_cols != cols:
        return f"columns differ: spark {cols} duck {duck_cols}"
    a = spark_rows(spark_df)
    b = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} duck {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            return f"first differing row: spark {ra} duck {rb}"
    return None
