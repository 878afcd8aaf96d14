"""Stale cached SQL: known cases, and a plain loop over the given tables."""

import re
from collections import defaultdict
from datetime import datetime

from tablecairn.operators.schema_history import stale_sql
from tablecairn.sources.tables import SERVICE_SCHEMAS

IGNORED = re.compile(r"""("[^"]*"|`[^`]*`)|'[^']*'|--[^\n]*|/\*.*?\*/""", re.S)


def day(n):
    return datetime(2026, 1, n)


def captures(spark, listings):
    return spark.createDataFrame(
        [(1, table, n, column, kind, None, None, day(at)) for at, columns in listings.items()
         for n, (table, column, kind) in enumerate(columns)], SERVICE_SCHEMAS["raw_catalog_captures"])


def cached(spark, *statements, at=2):
    return spark.createDataFrame([(1, "h", f"k{n}", sql, 1, day(at)) for n, sql in enumerate(statements)],
                                 SERVICE_SCHEMAS["sql_cache_entries"])


def found(frame):
    return {r.question_key: (r.lost_tables, r.changed_columns) for r in frame.collect()}


def test_known_changes(spark):
    seen = captures(spark, {
        1: [("Orders", "id", "INT"), ("Orders", "total", "NUMERIC(9, 2)"), ("Orders", "note", "TEXT"), ("old list", "id", "INT")],
        5: [("Orders", "id", "int "), ("Orders", "total", "TEXT"), ("Orders", "extra", "TEXT")]})
    entries = cached(
        spark, "select TOTAL, id from orders", "select note from orders_2", "select 'total' from orders -- note",
        'select id from "old list"', "select id from old", "select note, total from Orders join \"OLD LIST\" using (id)")
    assert found(stale_sql(entries, seen)) == {
        "k0": ([], ["Orders.total"]), "k3": (["old list"], []), "k5": (["old list"], ["Orders.note", "Orders.total"])}
    assert found(stale_sql(cached(spark, "select total from orders", at=6), seen)) == {}
