"""Shared tables under two writers, schema versions, and contexts that are built once."""

from collections import defaultdict

import pytest
from tablecairn.session import run_folder
from tablecairn.sources.versioned import VersionedTable


def test_no_change_is_lost_when_two_are_made_at_a_time(spark):
    path = run_folder(spark, "test_versions")
    table, other = VersionedTable(spark, path), VersionedTable(spark, path)
    numbers = lambda *found: spark.createDataFrame([(n,) for n in found], "n int")
    read = lambda *version: sorted(r.n for r in table.read(*version).collect())
    assert table.version() == 0 and table.read() is None
    calls = []

    def slow(rows):
        calls.append(rows)
        if len(calls) == 1:
            other.change(lambda _: numbers(7))  # another writer finishes first
        return numbers(1) if rows is None else rows.unionByName(numbers(1))

    assert table.change(slow) == 2 and len(calls) == 2
    assert read() == [1, 7] and read(1) == [7]
    assert other.change(lambda _: numbers(3), append=True) == 3 and read() == [1, 3, 7]
    assert table.change(lambda _: None) == 3
    assert table.change(lambda rows: rows.filter("n > 2")) == 4 and read() == [3, 7] and read(3) == [1, 3, 7]
