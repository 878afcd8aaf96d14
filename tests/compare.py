"""Row-set comparison between a Spark DataFrame and rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns=None):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(_norm(r[i]) for i in idx) for r in rows], names


def assert_same(df, con, sql, columns=None, rel=1e-6):
    expected, names = duck_rows(con, sql, columns)
    columns = columns or names
    assert list(columns) == [c for c in df.columns if c in columns] or set(columns) <= set(df.columns)
    got = spark_rows(df, columns)
    if Counter(got) == Counter(expected):
        return
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    # tolerate tiny float differences by pairing sorted rows
    if len(got) == len(expected) and _close(sorted(got, key=repr), sorted(expected, key=repr), rel):
        return
    raise AssertionError(f"{len(got)} rows vs {len(expected)}; missing {list(missing.items())[:5]} "
                         f"extra {list(extra.items())[:5]}")


def _close(a, b, rel):
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > rel * max(1.0, abs(x), abs(y)):
                    return False
            elif x != y:
                return False
    return True
