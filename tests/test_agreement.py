"""Results of different statements compared as bags of rows."""

import collections

from tablecairn.operators.agreement import comparable_rows, differing_results
from tablecairn.plans import questions, results
from tablecairn.session import run_folder

#: Pairs of made-up results, and whether they hold the same rows.
CASES = [
    ("VALUES (1, 'a'), (2, 'b')", "VALUES (2, 'b'), (1, 'a')", True),
    ("VALUES (1), (1), (2)", "VALUES (1), (2), (2)", False),
    ("VALUES (1, 2)", "VALUES (2, 1)", False),
    ("VALUES (1L), (null)", "VALUES (1.0BD), (null)", True),
    ("VALUES ('1')", "VALUES (1)", False),
    ("VALUES (null, 'a')", "VALUES ('a', null)", False),
    ("VALUES (0.12344999999D)", "VALUES (0.12345000001D)", True),  # on both sides of a border of five digits
    ("VALUES (1.49999999D), (7D)", "VALUES (1.50000001D), (7.00001D)", False),
    ("VALUES (1D, 5), (1.0000000001D, 7)", "VALUES (1.0000000001D, 5), (1D, 7)", True),
    ("VALUES (1D, 5), (1.0000000001D, 7)", "VALUES (1.0000000001D, 5), (1D, 8)", False),
    ("VALUES (0D), (-3D)", "VALUES (-0D), (-3.000001D)", True),
    ("VALUES (0D)", "VALUES (1e-9D)", False),
    ("VALUES (double('NaN')), (double('Infinity'))", "VALUES (float('Infinity')), (float('NaN'))", True),
    ("VALUES (1, 2)", "VALUES (1)", False),
    ("SELECT id, id * 0.1D FROM range(3000)", "SELECT 2999 - id, (2999 - id) / 10 FROM range(3000)", True),
    ("VALUES (array(1, 2), date'2026-01-01')", "VALUES (array(1, 2), date'2026-01-01')", True),
]


def test_known_results(spark):
    rows, pairs = None, []
    for number, (one, other, _) in enumerate(CASES):
        for side, sql in (("a", one), ("b", other)):
            part = comparable_rows(spark.sql(sql)).selectExpr(f"'{number}{side}' AS statement_id", "cells")
            rows = part if rows is None else rows.unionByName(part)
        pairs.append((f"{number}a", f"{number}b"))
    found = differing_results(spark.createDataFrame(pairs, "first string, other string"), rows, run_folder(spark, "test_agreement"))
    assert sorted(r.first for r in found.select("first").collect()) == sorted(f"{n}a" for n, case in enumerate(CASES) if not case[2])


def test_given_questions(spark, tiny):
    found = {r.question_key: r for r in results.answer_agreement(spark, tiny).collect()}
    runs = {r.statement: r.row_count for r in results.run_query(spark, tiny).collect() if r.status == "ok"}
    keys = {r.request_id: r.question_key for r in questions.cache_lookup(spark, tiny).filter("source_id = 1").collect()}
    asked = collections.defaultdict(list)
    for r in questions.clean_sql(spark, tiny).collect():
        if r.request_id in keys and r.sql in runs:
            asked[keys[r.request_id]].append((r.request_id, r.sql))
    assert found.keys() == asked.keys() and found
    for key, answers in asked.items():
        texts = {sql for _, sql in answers}
        counts = {runs[sql] for sql in texts}
        row = found[key]
        assert (row.n_requests, row.n_statements, row.n_row_counts) == (len({n for n, _ in answers}), len(texts), len(counts))
        if len(texts) == 1 or len(counts) > 1:
            assert row.agree == (len(counts) == 1)
