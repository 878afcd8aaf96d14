"""The repair walk and final outcomes on hand-made logs covering every path."""

import collections
import datetime as dt

import pytest

from tablecairn.operators import questions as q

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _frames(spark):
    # made-up request, reply and execution logs for the test
    routes = spark.createDataFrame(
        [(1, "miss", None), (2, "miss", None), (3, "miss", None), (4, "miss", None), (5, "bypass", None),
         (6, "hit", "select 6"), (7, "hit", "select 7"), (8, "miss", None)],
        "request_id bigint, route string, cached_sql string")
    replies = spark.createDataFrame(
        [(1, 1, "generate", "```sql\nselect 1\n```", None),
         (2, 1, "generate", "select bad", None), (2, 2, "repair", "select 2", None),
         (3, 1, "generate", "select bad", None), (3, 2, "repair", "select bad", None),
         (3, 3, "repair", "select bad", None),
         (4, 1, "generate", "drop table t", None),
         (5, 1, "generate", "select bad", None), (5, 2, "repair", "delete from t", None),
         (8, 1, "generate", None, "timeout after 60 s")],
        "request_id bigint, attempt int, purpose string, reply string, error string"
    ).withColumn("replied_at", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(T0))
    log = spark.createDataFrame(
        [(1, 1, None), (2, 1, "syntax error"), (2, 2, None), (3, 1, "e1"), (3, 2, "e2"), (3, 3, "e3"),
         (3, 3, "e3"), (5, 1, "e1"), (6, 1, None), (7, 1, "relation missing")],
        "request_id bigint, attempt int, error string")
    return routes, replies, log


def test_walk_and_outcomes(spark):
    routes, replies, log = _frames(spark)
    trace = q.repair_trace(routes, replies, log)
    walked = {(r.request_id, r.attempt): (r.outcome, r.error) for r in trace.collect()}
    assert walked[(1, 1)] == ("ok", None)
    assert walked[(2, 1)][0] == "error" and walked[(2, 2)] == ("ok", None)
    assert [walked[(3, a)][0] for a in (1, 2, 3)] == ["error"] * 3
    assert walked[(4, 1)][0] == "blocked" and "DROP" in walked[(4, 1)][1] and (4, 2) not in walked
    assert walked[(5, 2)][0] == "blocked"
    assert walked[(8, 1)] == ("model_failed", "timeout after 60 s")
    final = {r.request_id: (r.status, r.attempts, r.error) for r in q.request_outcomes(routes, trace, log).collect()}
    assert final[1] == ("ok", 1, None)
    assert final[2] == ("ok", 2, None)
    assert final[3] == ("failed", 3, "e3")
    assert final[4][:2] == ("blocked", 1)
    assert final[5][:2] == ("blocked", 2)
    assert final[6] == ("ok", 1, None)
    assert final[7] == ("failed", 1, "relation missing")
    assert final[8] == ("failed", 1, "timeout after 60 s")


def test_cache_merge_twice_equals_once(spark, sf001):
    from tablecairn.plans import questions as jobs
    from tablecairn.sources.tables import read_table
    from pyspark.sql import functions as F
    routes = jobs.routes(spark, sf001)
    outcomes = jobs.outcomes(spark, sf001)
    sources = read_table(spark, sf001, "catalog_sources")
    stamp = F.lit(T0).cast("timestamp")
    once = q.cache_merge(read_table(spark, sf001, "sql_cache_entries"), routes, outcomes, sources, stamp).cache()
    twice = q.cache_merge(once, routes, outcomes, sources, stamp)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() > read_table(spark, sf001, "sql_cache_entries").count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cache_merge_adds_the_expected_entries(spark, folder, request):
    import duckdb
    from pyspark.sql import functions as F
    from tablecairn.plans import questions as jobs
    from tablecairn.sources.tables import read_table
    base = request.getfixturevalue(folder)
    con = duckdb.connect()
    cache = con.execute(f"select distinct source_id, schema_hash, question_key, version "
                        f"from '{base}/sql_cache_entries.parquet'").fetchall()
    current = {s: h for s, h in con.execute(f"select source_id, schema_hash from '{base}/catalog_sources.parquet'")
               .fetchall() if h is not None}
    routes = {r.request_id: r for r in jobs.routes(spark, base).collect()}
    answered = {}
    for o in jobs.outcomes(spark, base).collect():
        r = routes[o.request_id]
        if r.route == "miss" and o.status == "ok" and r.source_id in current:
            key = (r.source_id, r.question_key)
            if key not in answered or o.request_id < answered[key][0]:
                answered[key] = (o.request_id, o.sql)
    present = {(s, k) for s, h, k, _ in cache if current.get(s) == h}
    top = collections.defaultdict(int)
    for s, _, k, v in cache:
        top[(s, k)] = max(top[(s, k)], v)
    expected = {(s, current[s], k, sql, top[(s, k)] + 1) for (s, k), (_, sql) in answered.items()
                if (s, k) not in present}
    merged = q.cache_merge(read_table(spark, base, "sql_cache_entries"), jobs.routes(spark, base),
                           jobs.outcomes(spark, base), read_table(spark, base, "catalog_sources"),
                           F.lit(T0).cast("timestamp"))
    fresh = {(r.source_id, r.schema_hash, r.question_key, r.sql, r.version)
             for r in merged.filter(F.col("stored_at") == F.lit(T0).cast("timestamp")).collect()}
    assert fresh == expected and expected
    assert merged.count() == len(cache) + len(expected)
