"""Service reports without a plain-SQL statement, against brute force in Python."""

import collections
import datetime as dt
import math

import duckdb
import pytest

from tablecairn.plans import questions


def _near_rank(values, p, got, tol=1e-6):
    """True when ``got`` is the value at rank ceil(p * n), give or take one rank."""
    values = sorted(values)
    i = max(1, math.ceil(p * len(values)))
    return any(abs(values[j - 1] - got) <= tol for j in (i - 1, i, i + 1) if 1 <= j <= len(values))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_answer_latency_against_brute_force(spark, folder, request):
    base = request.getfixturevalue(folder)
    routes = questions.routes(spark, base).select("request_id", "route", "received_at").collect()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    done = dict(con.execute(
        f"select request_id, max(executed_at + to_microseconds(elapsed_ms * 1000)) "
        f"from '{base}/execution_log.parquet' group by 1").fetchall())
    groups = collections.defaultdict(lambda: [0, []])
    for r in routes:
        received = r.received_at.replace(tzinfo=dt.timezone.utc) if r.received_at.tzinfo is None else r.received_at
        key = (r.route, received.astimezone(dt.timezone.utc).date())
        groups[key][0] += 1
        if done.get(r.request_id) is not None:
            groups[key][1].append((done[r.request_id] - received).total_seconds())
    got = {(r.route, r.day): r for r in questions.answer_latency(spark, base).collect()}
    assert got.keys() == groups.keys()
    for key, (n, waits) in groups.items():
        row = got[key]
        assert (row.requests, row.answered) == (n, len(waits))
        if waits:
            assert _near_rank(waits, 0.5, row.p50_seconds) and _near_rank(waits, 0.95, row.p95_seconds)
        else:
            assert row.p50_seconds is None and row.p95_seconds is None
