"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from tests.conftest import duck


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(base_dir, sql):
    con = duck(base_dir)
    try:
        res = con.execute(sql)
        names = [d[0] for d in res.description]
        return names, [tuple(_norm(v) for v in r) for r in res.fetchall()]
    finally:
        con.close()


def assert_same(df, base_dir, sql, ordered=False, rel=1e-9):
    names, expected = rows_of_sql(base_dir, sql)
    got = rows_of_spark(df)
    assert df.columns == names, (df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
