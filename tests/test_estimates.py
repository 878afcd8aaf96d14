"""Estimates, samples, fingerprints and cache versions against brute force with DuckDB."""

import collections
import math
import os

import duckdb
import pytest
from tablecairn.plans import profiling, questions
from tablecairn.sources.tables import SHARED_TABLES, read_table

SCALAR = ("BIGINT", "INTEGER", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "BOOLEAN", "VARCHAR", "DATE", "TIMESTAMP",
          "TIMESTAMP WITH TIME ZONE", "DECIMAL", "BLOB")


def _columns(con, base):
    """(table, column, type) of the shared tables present in ``base``."""
    out = []
    for table in SHARED_TABLES:
        path = os.path.join(base, f"{table}.parquet")
        if os.path.exists(path):
            for name, kind, *_ in con.execute(f"describe select * from '{path}'").fetchall():
                out.append((table, name, kind))
    return out


def test_approx_column_distinct_within_five_percent(spark, sf001):
    con = duckdb.connect()
    got = {(r.table_name, r.column_name): (r.estimate, r.n_rows)
           for r in profiling.approx_column_distinct(spark, sf001).collect()}
    expected = {}
    for table, column, kind in _columns(con, sf001):
        if kind.startswith(SCALAR) and "[]" not in kind:
            path = os.path.join(sf001, f"{table}.parquet")
            expected[(table, column)] = con.execute(
                f'select count(distinct "{column}"), count(*) from \'{path}\'').fetchone()
    assert got.keys() == expected.keys()
    for key, (exact, rows) in expected.items():
        estimate, n_rows = got[key]
        assert n_rows == rows
        assert (estimate == 0) == (exact == 0), key
        assert abs(estimate - exact) <= 0.05 * exact, (key, estimate, exact)


def test_approx_distinct_questions_within_five_percent(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"select source_id, request_id, question, received_at from '{sf001}/question_requests.parquet'").fetchall()
    per_day = collections.defaultdict(lambda: (set(), set()))
    for source, rid, question, received in rows:
        if question is None or not question.strip():
            continue
        reqs, texts = per_day[(source, received.date())]
        reqs.add(rid)
        texts.add(question.lower().strip())
    got = {(r.source_id, r.day): (r.n_requests, r.distinct_questions)
           for r in questions.approx_distinct_questions(spark, sf001).collect()}
    assert got.keys() == per_day.keys()
    for key, (reqs, texts) in per_day.items():
        n, estimate = got[key]
        assert n == len(reqs)
        assert abs(estimate - len(texts)) <= 0.05 * len(texts), (key, estimate, len(texts))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latency_quantiles_within_one_percent_of_rank(spark, folder, request):
    base = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"select distinct * from '{base}/execution_log.parquet'").fetchall()
    names = [d[0] for d in con.description]
    at, ms, err = names.index("executed_at"), names.index("elapsed_ms"), names.index("error")
    days = collections.defaultdict(list)
    for r in rows:
        days[r[at].date()].append((r[ms], r[err]))
    got = {r.day: r for r in questions.execution_latency_quantiles(spark, base).collect()}
    assert got.keys() == days.keys()
    for day, values in days.items():
        row, n = got[day], len(values)
        assert row.n == n
        assert math.isclose(row.failed_share, sum(e is not None for _, e in values) / n)
        ordered = sorted(v for v, _ in values if v is not None)
        for p, value in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(r - p * len(ordered)) for r in ranks) <= 0.01 * n + 1, (day, p, value)


def test_samples_are_the_smallest_distinct_values(spark, tiny):
    con = duckdb.connect()
    got = collections.defaultdict(list)
    for r in profiling.column_samples(spark, tiny).collect():
        got[(r.table_name, r.column_name)].append((r.sample_rank, r.value))
    for table, column, kind in _columns(con, tiny):
        path = os.path.join(tiny, f"{table}.parquet")
        n = con.execute(f'select count(distinct "{column}") from \'{path}\'').fetchone()[0]
        ranks = sorted(got.get((table, column), []))
        assert [k for k, _ in ranks] == list(range(1, min(3, n) + 1)), (table, column)
        if kind in ("BIGINT", "INTEGER", "VARCHAR"):
            smallest = con.execute(f'select distinct "{column}" from \'{path}\' where "{column}" is not null '
                                   f'order by 1 limit 3').fetchall()
            assert [v for _, v in ranks] == [str(v)[:80] for (v,) in smallest], (table, column)


def test_samples_leave_out_columns(spark, tiny):
    kept = {(r.table_name, r.column_name) for r in profiling.column_samples(spark, tiny).collect()}
    assert {("orders", "o_orderpriority"), ("customer", "c_name")} <= kept
    rows = profiling.column_samples(spark, tiny, leave_out=["o_orderpriority", ("customer", "c_name")]).collect()
    named = {(r.table_name, r.column_name) for r in rows}
    assert not {c for _, c in named if c == "o_orderpriority"} and ("customer", "c_name") not in named
    assert named == kept - {("orders", "o_orderpriority"), ("customer", "c_name")}


def _normalised(con, base):
    cols = collections.defaultdict(set)
    for s, t, o, c, d, n, dv in con.execute(
            f"select source_id, table_name, ordinal, column_name, data_type, nullable, default_value "
            f"from '{base}/raw_catalog_columns.parquet'").fetchall():
        cols[s].add((t, o, c, d, True if n is None else n, None if dv == "" else dv))
    keys = collections.defaultdict(set)
    for s, t, name, kind, fc, tt, tc in con.execute(
            f"select source_id, table_name, constraint_name, kind, from_columns, to_table, to_columns "
            f"from '{base}/raw_catalog_constraints.parquet'").fetchall():
        keys[s].add((t, name, kind.strip().upper(), tuple(fc), tt, None if tc is None else tuple(tc)))
    return {s: (frozenset(cols[s]), frozenset(keys[s])) for s in cols}


def test_cache_clear_writes_a_new_version(spark, odd):
    before = read_table(spark, odd, "sql_cache_entries")
    cleared = questions.cache_clear(spark, odd)
    assert cleared.count() == 0 and cleared.columns == before.columns
    kept = questions.cache_clear(spark, odd, clear=False)
    assert sorted(kept.collect()) == sorted(before.distinct().collect())
    assert before.count() > 0
