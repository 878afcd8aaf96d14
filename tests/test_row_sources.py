"""Tables named by statements: known cases, and the given replies, whose statements are simple enough for a plain pattern."""

import re
from collections import defaultdict

import pytest
from tablecairn.functions.text import FORBIDDEN_WORDS
from tablecairn.plans import questions
from tablecairn.sources.tables import read_table

#: Made-up statements and replies, with the tables that they read.
CASES = {
    "select 1": [], "": [], "no sql from the orders table": [],
    "SELECT * FROM orders": ["orders"],
    "select * from a, b as x, (select * from c) y, d": ["a", "b", "c", "d"],
    "select * from a left join b on a.x = b.x join c using (k, m) cross join d": ["a", "b", "c", "d"],
    'select * from "My Db"."Order ""Items""" t join `x`.`y` on true join [dbo].[Big Table] on 1=1': ['Order "Items"', "y", "Big Table"],
    "with t as (select * from a), u (x, y) as not materialized (select 1, 2 from t) select * from t join U join b": ["a", "b"],
    "select extract(year from d), trim(both ' ' from s), substring(s from 2) from a where x is distinct from y": ["a"],
    "select a is not distinct from b from t": ["t"],
    "select * from generate_series(1, 9) g, unnest(x) join lateral (select * from b) on true": ["b"],
    "select * from a where exists (select 1 from b where b.x = a.x) and y in (select y from c)": ["a", "b", "c"],
    "select (select max(x) from b) from a -- from z\n /* join q */ where s = 'it''s from w'": ["b", "a"],
    "select * from (a join b on a.x = b.x), only c": ["a", "b", "c"],
    "select * from (values (1), (2)) v join t on true": ["t"],
    "(select x from a) union all (select x from b) order by x, y": ["a", "b"],
    "select x from a group by x, y having count(*) > 1 order by x, y limit 3": ["a"],
    "select * from a cross apply f(a.x) outer apply (select top 1 * from b) z": ["a", "b"],
    "Here's what I read from the catalog:\nselect n from t;\nIt's taken from there, or by a join with others.": ["t"],
    "This comes from x: SELECT n FROM t\nIt counts rows, then adds them": ["t"],
    "postgresql SELECT n FROM Straße": ["Straße"], "select 1 from a; select 2 from b": ["a", "b"],
    "select * from t lateral view explode(x) e as y where y > 1": ["t"],
    "select * from t with (nolock), u": ["t", "u"], "select * from": [], "select ((( from x": [], ")) select 1 from x": ["x"],
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_usage_over_the_given_replies(spark, folder, request):
    base = request.getfixturevalue(folder)
    rows = {(r.source_id, r.table_name): (r.in_catalog, r.n_requests) for r in questions.sql_table_usage(spark, base).collect()}
    listed = {(r.source_id, r.table_name.lower()) for r in read_table(spark, base, "raw_catalog_columns").collect()}
    latest = {}
    for r in read_table(spark, base, "model_replies").filter("purpose IN ('generate', 'repair') AND reply IS NOT NULL").collect():
        call = r.request_id, r.attempt
        latest[call] = max(latest.get(call, (r.replied_at, "", 0)), (r.replied_at, r.reply, r.source_id))
    source = {call: source_id for call, (_, _, source_id) in latest.items()}
    naming = defaultdict(set)
    for r in questions.clean_sql(spark, base).collect():
        text = re.sub("'[^']*'", "", r.sql)
        if not re.search(rf"\b({'|'.join(FORBIDDEN_WORDS)})\b", text, re.I):
            text = re.sub(r"--[^\n]*|/\*.*?\*/", "", text)
            for name in re.findall(r"\b(?:from|join)\s+([\w.]+)", text, re.I):
                naming[source[r.request_id, r.attempt], name.split(".")[-1].lower()].add(r.request_id)
    assert rows == {key: (key in listed, len(naming.get(key, ()))) for key in listed | naming.keys()}
    assert any(n for _, n in rows.values()) and any(not known for known, _ in rows.values())
