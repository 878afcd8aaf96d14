"""The JSON row sink and the statement runner."""

import datetime as dt
import decimal
import json

from tablecairn.operators.query import QueryRunner, lexical_refusal
from tablecairn.operators.sinks import json_rows
from tablecairn.operators.statements import StatementStore, run_attempts
from tablecairn.plans import questions, results
from tablecairn.session import run_folder


def test_json_values(spark):
    df = spark.createDataFrame(
        [(1, decimal.Decimal("12.50"), dt.date(2024, 1, 7), dt.datetime(2024, 1, 7, 0, 0, 0), "x"),
         (2, None, None, dt.datetime(2024, 1, 7, 0, 0, 7, 500000), None)],
        "id int, amount decimal(12,2), d date, t timestamp_ntz, s string")
    rows = {r.id: json.loads(r.row_json) for r in json_rows(df, keep=["id"]).collect()}
    assert rows[1] == {"id": 1, "amount": 12.5, "d": "2024-01-07", "t": "2024-01-07T00:00:00", "s": "x"}
    assert rows[2] == {"id": 2, "amount": None, "d": None, "t": "2024-01-07T00:00:07.500000", "s": None}
    assert list(rows[2]) == ["id", "amount", "d", "t", "s"]


def test_json_results_match_orders(spark, sf001):
    got = {r.o_orderkey: json.loads(r.row_json) for r in results.json_results(spark, sf001).collect()}
    orders = spark.read.parquet(f"{sf001}/orders.parquet").collect()
    assert len(got) == len(orders)
    for o in orders[:500]:
        obj = got[o.o_orderkey]
        assert list(obj) == ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]
        assert obj["o_totalprice"] == float(decimal.Decimal(repr(o.o_totalprice)).quantize(decimal.Decimal("0.01")))
        assert obj["o_orderdate"] == o.o_orderdate.strftime("%Y-%m-%dT%H:%M:%S")


def test_lexical_refusals():
    assert lexical_refusal("select 1;") is None
    assert lexical_refusal("select ';' as x") is None
    assert lexical_refusal("select 1 /* ' */; drop table t /* ' */") == "several statements"
    assert lexical_refusal("select * into t2 from t") is not None
    assert lexical_refusal("select reflect('java.lang.System', 'exit', '0')") is not None
    assert lexical_refusal("select transform(a) using 'cat' from t") is not None
    assert lexical_refusal("select transform(array(1), x -> x + 1) from a join b using (k)") is None


def test_runner_refuses_commands_and_runs_queries(spark, tiny):
    tables = {"orders": spark.read.parquet(f"{tiny}/orders.parquet")}
    runner = QueryRunner(spark, tables)
    run = lambda *statements: {r.sql: (r.run_status, r.row_count) for r in StatementStore(
        runner, run_folder(spark, "test_statements"), rows_of=None).outcomes(
            spark.createDataFrame([(text,) for text in statements], "sql string")).collect()}
    out = run("select count(*) from orders;", "SELECT count(*) FROM orders -- same plan, other comment",
              "set spark.sql.ansi.enabled=false", "cache table orders", "select * from missing_table", "drop table orders",
              "Here is the query: select 1", "select 1; select 2;", "select 1; that is all", "select * into copy from orders",
              "select o_orderkey / (o_custkey - o_custkey) as x from orders",
              "select transform(array(1, 2), x -> x + 1) as x from orders join orders as other using (o_orderkey)",
              "select o_orderkey from orders where false")
    n = tables["orders"].count()
    assert list(out.items()) and out == {
        "select count(*) from orders;": ("ok", 1), "SELECT count(*) FROM orders -- same plan, other comment": ("ok", 1),
        "set spark.sql.ansi.enabled=false": ("refused", None), "cache table orders": ("refused", None),
        "select * from missing_table": ("failed", None), "drop table orders": ("refused", None),
        "Here is the query: select 1": ("invalid", None), "select 1; select 2;": ("refused", None),
        "select 1; that is all": ("invalid", None), "select * into copy from orders": ("refused", None),
        "select o_orderkey / (o_custkey - o_custkey) as x from orders": ("failed", None),
        "select transform(array(1, 2), x -> x + 1) as x from orders join orders as other using (o_orderkey)": ("ok", n),
        "select o_orderkey from orders where false": ("ok", 0)}
    # refused statements never ran: the session's settings and cache are untouched
    assert runner.session.conf.get("spark.sql.ansi.enabled") == spark.conf.get("spark.sql.ansi.enabled")
    assert not runner.session.catalog.isCached("orders")


def test_statement_keys_keep_literals_apart():
    from tablecairn.operators.query import lexical_refusal, statement_key

    assert statement_key("select  1; -- n") == statement_key("select 1") == "select 1"
    assert statement_key("select 'a b'") != statement_key("select 'a  b'")
    assert lexical_refusal(r"select '\'', reflect('java.lang.Math', 'abs', 1)") == "reflective call"
    assert lexical_refusal("select 'x; y into z'") is None


def test_repeated_column_names_keep_both_values(spark):
    from tablecairn.operators.sinks import json_rows

    rows = json_rows(spark.sql("select 1 as a, 2 as a")).collect()
    assert rows[0].row_json == '{"a":1,"a_2":2}'


def test_empty_strings_count_as_a_value(spark):
    from tablecairn.operators.profile import hll_estimate

    df = spark.createDataFrame([("",), (None,)], "s string")
    assert df.agg(hll_estimate(df.s, df.schema["s"].dataType)).first()[0] == 1


def test_attempts_go_on_until_a_statement_runs(spark, tiny):
    runner = QueryRunner(spark, {"nation": spark.read.parquet(f"{tiny}/nation.parquet")})
    #: Made-up replies by request: what follows after each failure.
    replies = {1: ["select 1 as a"], 2: ["select x from nation", "select n_name from nation"], 3: ["no sql", "nor this", "nor that"],
               4: ["select x from nation", None], 5: [None], 6: ["delete from nation"], 7: ["no sql", "set a = 1"],
               8: ["select x from nation", "select y from nation", "select 1 / 0 as z"]}
    of = lambda requests, attempt: spark.createDataFrame(
        [(r, replies[r][attempt - 1], None) for r in requests], "request_id bigint, sql string, model_error string")
    done = run_attempts(of(replies, 1), lambda failed, attempt: of([r.request_id for r in failed.collect()], attempt),
                        StatementStore(runner, run_folder(spark, "test_attempts")), 3)
    rows = {r.request_id: r for r in done.collect()}
    assert {n: (r.status, r.attempts, r.sql, r.row_count) for n, r in rows.items()} == {
        1: ("ok", 1, "select 1 as a", 1), 2: ("ok", 2, "select n_name from nation", 25), 3: ("failed", 3, "nor that", None),
        4: ("failed", 2, "select x from nation", None), 5: ("failed", 1, None, None), 6: ("blocked", 1, "delete from nation", None),
        7: ("blocked", 2, "set a = 1", None), 8: ("failed", 3, "select 1 / 0 as z", None)}
    assert all((r.error is None) == (r.status == "ok") for r in rows.values()) and "DIVIDE_BY_ZERO" in rows[8].error


def test_replayed_answers_keep_their_rows(spark, tiny):
    out = run_folder(spark, "test_replay")
    answers = results.answer_replay(spark, tiny, out_dir=out).collect()
    routes = {r.request_id: r for r in questions.routes(spark, tiny).filter("source_id = 1").collect()}
    assert sorted(r.request_id for r in answers) == sorted(routes)
    runner = QueryRunner(spark, results.read_shared(spark, tiny, results.SHARED_TABLES))
    seen = set()
    for answer in answers:
        assert answer.route == routes[answer.request_id].route and (answer.error is None) == (answer.status == "ok")
        if answer.status == "ok" and answer.sql not in seen and len(seen) < 12:
            seen.add(answer.sql)
            rows = results.answer_rows(spark, out, answer.request_id).collect()
            result = runner.session.sql(answer.sql.strip().rstrip(";"))
            assert len(rows) == answer.row_count == result.count()
            assert not rows or len(json.loads(rows[0].row_json)) == len(result.columns)
    assert len(seen) > 3 and results.answer_rows(spark, out, -1) is None
