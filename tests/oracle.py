"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables.

Rows are compared as multisets: both sides are sorted on their exact
(non-float) values, then compared pairwise, floats within a relative
tolerance and decimals by value (scale ignored).
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((1, 0, "" if math.isnan(v) else round(v, 6)))
        elif v is None:
            key.append((0, 0, ""))
        else:
            key.append((2, type(v).__name__, v))
    exact = tuple(k for k, v in zip(key, row) if not isinstance(v, float))
    return (exact, tuple(key))


def _close(a, b, rel=1e-9, abs_tol=1e-12):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same(df, con, sql, check_columns=True):
    rel = con.sql(sql)
    if check_columns:
        assert df.columns == rel.columns, (df.columns, rel.columns)
    expected = _rows(rel.fetchall())
    got = _rows(df.collect())
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs duckdb {len(expected)}"
    for g, e in zip(got, expected):
        if not all(_close(a, b) for a, b in zip(g, e)):
            raise AssertionError(f"rows differ:\nspark  {g}\nduckdb {e}")
    return len(got)
