"""Row comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(got, want, ordered=False):
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), f"row {i} col {j}: {g} != {w}"
            else:
                assert a == b, f"row {i} col {j}: {g} != {w}"
