"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    res = con.sql(sql)
    names = res.columns
    out = []
    for row in res.fetchall():
        d = dict(zip(names, row))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def assert_same_rows(spark_rows, duck_rows, context=""):
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    assert len(a) == len(b), f"{context}: {len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        assert x == y, f"{context}: first difference\n spark {x}\n sql   {y}"
