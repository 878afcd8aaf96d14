"""Column uniqueness on hand-made columns of every settled type, against brute force."""

import datetime as dt
import decimal
from itertools import combinations

import pytest

from tablecairn.operators import profile
from tablecairn.operators.profile import column_uniqueness, composite_keys, repeated_column_sets

SCHEMA = ("i int, wide long, flag boolean, d date, ts timestamp, price decimal(10,2), "
          "big decimal(30,2), name string, same string, x double, lone int, empty int")


def _rows():
    day = dt.date(2026, 1, 1)
    moment = dt.datetime(2026, 3, 29, 0, 30)  # spans a daylight-saving change in many zones
    rows = []
    for k in range(6):
        rows.append((
            k % 3,                                       # narrow range, repeats
            k * 1_000_000_007,                           # wide range, unique
            k == 0,                                      # two values, six rows
            day + dt.timedelta(days=k),                  # unique dates
            moment + dt.timedelta(hours=k),              # unique timestamps
            decimal.Decimal(k) / 100,                    # 0.00 .. 0.05, unique
            decimal.Decimal(k % 2),                      # repeats, too wide for a long
            f"name {k}",                                 # unique text
            "same",                                      # one text value
            [0.0, -0.0, 1.5, 2.5, 3.5, 4.5][k],          # 0.0 and -0.0 are equal
            7 if k == 0 else None,                       # one value
            None,                                        # all null
        ))
    rows.append((None,) * 12)
    return rows


def test_uniqueness_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.column_name: (r.n_present, r.n_null, r.is_unique) for r in column_uniqueness(spark, {"t": df}).collect()}
    for i, field in enumerate(df.schema.fields):
        values = [r[i] for r in rows if r[i] is not None]
        expected = (len(values), len(rows) - len(values), len(values) > 0 and len(set(values)) == len(values))
        assert got[field.name] == expected, field.name


def test_composite_keys_against_all_pairs_of_rows(spark):
    rows = [(1, 1, "a", 0.0, None), (1, 2, "a", 1.0, 1), (2, 1, "A", -0.0, 2), (2, 2, "a ", 1.0, 3)]
    kind = "a int, b int, c string, d double, e int"
    tables = {"t": spark.createDataFrame(rows, kind), "repeated": spark.createDataFrame([*rows, rows[0]], kind),
              "empty": spark.createDataFrame([], kind)}
    names = "abcde"
    expected = set()
    for table, given in (("t", rows), ("repeated", [*rows, rows[0]])):
        for i, j in combinations(range(5), 2):
            one, other = [r[i] for r in given], [r[j] for r in given]
            if (None not in one + other and len(set(one)) < len(given) > len(set(other))
                    and len(set(zip(one, other))) == len(given)):
                expected.add((table, names[i], names[j], len(given)))
    assert expected and {tuple(r) for r in composite_keys(spark, tables).collect()} == expected


def test_many_repeats_are_found_without_counting_the_table(spark, monkeypatch):
    # Two rows agree only beyond the first 20,000, and one of the columns has few values.
    df = spark.range(0, 40_000, 1, 2).selectExpr("id % 2 AS side", "id % 20000 AS place")
    monkeypatch.setattr(profile, "_with_repeats", lambda df, column_sets: pytest.fail(f"counted {column_sets}"))
    assert repeated_column_sets(df, [("side", "place")]) == {("side", "place")}


def test_equal_numbers_have_equal_hashes(spark):
    # Repeats are looked for by hash, so zeros of both signs must share one.
    assert spark.sql("SELECT xxhash64(-0.0D) = xxhash64(0.0D) AND xxhash64(float('-0.0')) = xxhash64(float('0.0')) AS same").first().same
