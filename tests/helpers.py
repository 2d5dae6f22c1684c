"""Small helpers for comparing Spark results with DuckDB and with plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["visit_source", "visit_target", "visit_changes", "branches", "stores", "cashiers", "app_users",
          "key_file_lines", "dim_file_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = rows(df), duck_rows(con, sql)
    assert got == want, (f"spark {sum(got.values())} rows, sql {sum(want.values())}; "
                         f"only spark {list((got - want).items())[:3]}; only sql {list((want - got).items())[:3]}")
    cols = con.sql(sql).columns
    assert list(df.columns) == list(cols)
