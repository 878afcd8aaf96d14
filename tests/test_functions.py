"""Column expressions on small hand-made inputs, including awkward cases."""

import hashlib

import pytest
from pyspark.sql import functions as F
from tablecairn.functions.json_reply import analysis_reply
from tablecairn.functions.text import blocked_word, clean_sql, error_class, question_key

SCREEN_CASES = [
    ("select 1;", None),
    ("drop table t", "DROP"),
    ("select 'drop table t'", None),
    ("select 'it''s a delete'", None),
    ("select created_at, last_update from t", None),
    ("insert into t select 1; drop table t", "DROP"),
    ("execute p", "EXECUTE"),
    ("select replace(a, 'x', 'y') from t", "REPLACE"),
    ('select "update" from t', "UPDATE"),
    ("select 1 -- copy", "COPY"),
    ("select * into t2 from t", None),
    ("set a=1", None),
    ("select 1 /* ' */; drop table t /* ' */", None),
    ("select ÄDROP from t", None),
    (None, None),
]

FENCE_CASES = [
    ("```sql\nselect 1;\n```", "select 1;"),
    ("```SQL select 1```", "select 1"),
    ("\t select 1 \n", "select 1"),
    ("```postgresql\nselect 1```", "postgresql\nselect 1"),
    ("```sqlite\nselect 1```", "ite\nselect 1"),
    ("Try: ```select 1```", "Try: select 1"),
    (" select 1 ", "select 1"),
]

DIALECT_CASES = [
    ("postgres://h/d", "postgresql"), ("postgresql+psycopg2://h/d", "postgresql"),
    ("mariadb://h/d", "mysql"), ("mysql+pymysql://h/d", "mysql"),
    ("sqlite:///f.db", "sqlite"), ("oracle://h/d", "oracle"), ("mssql+pyodbc://h/d", "mssql"),
    ("other://h/d", "other"), ("  PostgreSQL://h/d ", "postgresql"), ("", None), ("   ", None), (None, None),
]

ERROR_CASES = [
    ('relation "orders" does not exist', 'relation "?" does not exist'),
    ('column "a"."b" does not exist', 'column "?"."?" does not exist'),
    ("invalid input syntax for type integer: 'abc'", "invalid input syntax for type integer: '?'"),
    ("value 2147483648 is out of range at position 12", "value N is out of range at position N"),
    ("  division   by\nzero ", "division by zero"),
    ('unterminated "quote', 'unterminated "quote'),
    ("", ""),
    (None, None),
]


@pytest.mark.parametrize("statement,word", SCREEN_CASES)
def test_screen(spark, statement, word):
    got = spark.createDataFrame([(statement,)], "s string").select(blocked_word("s")).first()[0]
    assert got == word


@pytest.mark.parametrize("reply,cleaned", FENCE_CASES)
def test_fences(spark, reply, cleaned):
    assert spark.createDataFrame([(reply,)], "r string").select(clean_sql("r")).first()[0] == cleaned


@pytest.mark.parametrize("error,cls", ERROR_CASES)
def test_error_class(spark, error, cls):
    assert spark.createDataFrame([(error,)], "e string").select(error_class("e")).first()[0] == cls


def test_question_keys(spark):
    stored = "c557557aa10d28023b041b9bb1b15811"
    assert hashlib.md5("how many orders?".encode()).hexdigest() == stored
    questions = ["how many orders?", "\tHOW MANY ORDERS?\n", "how  many orders?", "how many orders",
                 "İstanbul ß"]
    keys = [r[0] for r in spark.createDataFrame([(q,) for q in questions], "q string")
            .select(question_key("q")).collect()]
    assert keys[0] == keys[1] == stored
    assert keys[2] != stored and keys[3] != stored
    assert keys[4] == hashlib.md5("İstanbul ß".lower().strip().encode()).hexdigest()


EXTRACT_CASES = [
    ('Sure:\n```json\n{"inferred_relationships": [{"from": "a", "to": "b", "type": "one_to_many", '
     '"confidence": "high", "reason": "r"}], "table_classifications": [{"table": "a", "category": "lookup", '
     '"color": "purple", "reason": "r"}]}\n```', False, 1, 1),
    ('{"table_classifications": [{"table": "a", "category": "junction", "color": "orange"}]}', False, 0, 1),
    ("no braces here", True, 0, 0),
    ("} then {", True, 0, 0),
    ('{"inferred_relationships": []} {"table_classifications": []}', True, 0, 0),
    ("{'inferred_relationships': []}", True, 0, 0),
    ('{"inferred_relationships": [{"from": "a"', True, 0, 0),
    (None, True, 0, 0),
]


@pytest.mark.parametrize("reply,error,n_links,n_classes", EXTRACT_CASES)
def test_extract_json(spark, reply, error, n_links, n_classes):
    row = spark.createDataFrame([(reply,)], "r string").select(analysis_reply("r").alias("a")).first().a
    assert row.parse_error == error
    assert len(row.inferred) == n_links and len(row.classifications) == n_classes
