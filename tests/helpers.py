"""Shared test helpers: row normalisation and DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "wordtide")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, np.datetime64):
        v = pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 9)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_pandas(pdf: pd.DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(sql: str, tables_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return Counter(tuple(_norm(v) for v in r) for r in rows), cols


def read_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, "plans", "sql", f"{name}.sql")) as fh:
        return fh.read()


def assert_matches_sql(df, sql: str, tables_dir: str):
    got = spark_rows(df)
    want, cols = duck_rows(sql, tables_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
