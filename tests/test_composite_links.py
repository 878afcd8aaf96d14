"""Links of two columns against a comparison of all pairs with all keys."""

from itertools import combinations, permutations

from tablecairn.operators import composite_links as links, profile
from tablecairn.operators.composite_links import composite_links

#: Made-up tables. A shelf is known by hall and number; items refer to it, some without a number or a hall.
SHELVES = [(hall, number, "wood" if number % 2 else "steel") for hall in range(4) for number in range(5)]
ITEMS = [(1, 2, 7, "a"), (3, 4, 8, "b"), (3, None, 9, "b"), (99, None, 7, None), (None, 77, 8, "a"), (0, 0, 9, "A"), (1, 2, 7, "a")]
LOOSE = [(1, 9, None), (2, 1, None)]


def _brute_force(tables):
    def values(table, *names):
        order, rows = tables[table]
        return [tuple(row[order.index(name)] for name in names) for row in rows]

    keys = []
    for table, (order, rows) in tables.items():
        whole = [n for n in sorted(order) if all(v is not None for v, in values(table, n))
                 and len(set(values(table, n))) < len(rows)]
        keys += [(table, *pair) for pair in combinations(whole, 2) if len(set(values(table, *pair))) == len(rows)]
    found = set()
    for parent, *key in keys:
        for table, (order, _) in tables.items():
            for pair in permutations(order, 2) if table != parent else ():
                held = {v for v in values(table, *pair) if None not in v}
                if held and held <= set(values(parent, *key)):
                    found.add((table, *pair, parent, *key, len(held)))
    return found


def test_same_links_as_comparing_everything(spark):
    tables = {"shelves": (["s_hall", "s_number", "s_kind"], SHELVES), "items": (["i_hall", "i_number", "i_size", "i_mark"], ITEMS),
              "loose": (["hall", "number", "nothing"], LOOSE)}
    kinds = {"shelves": "s_hall int, s_number bigint, s_kind string", "items": "i_hall bigint, i_number int, i_size int, i_mark string",
             "loose": "hall int, number int, nothing int"}
    frames = {name: spark.createDataFrame(rows, kinds[name]) for name, (_, rows) in tables.items()}
    rows = composite_links(spark, frames).collect()
    assert {tuple(r)[:-1] for r in rows} == _brute_force(tables)
    assert ("items", "i_hall", "i_number", "shelves", "s_hall", "s_number", 3, True) in {tuple(r) for r in rows}


def test_tables_without_rows_have_no_links(spark):
    frames = {name: spark.createDataFrame([], "a int, b int") for name in ("one", "other")}
    assert composite_links(spark, frames).collect() == []


def test_more_pairs_than_bits_in_a_number(spark):
    counts = [f"c{i}" for i in range(9)]
    tables = {"cells": (["row", "place"], [(row, place) for row in range(6) for place in range(6)]),
              "readings": (counts, [tuple((step * (i + 2) + i) % (6 + i // 8) for i in range(9)) for step in range(20)])}
    frames = {name: spark.createDataFrame(rows, ", ".join(f"{column} int" for column in columns)) for name, (columns, rows) in tables.items()}
    found = {tuple(r)[:-1] for r in composite_links(spark, frames).collect()}
    assert found == _brute_force(tables) and len(found) > 50


def test_tables_are_not_read_again_for_what_is_known(spark, monkeypatch):
    tables = {"shelves": (["hall", "number"], [row[:2] for row in SHELVES]), "boxes": (["b_hall", "b_number"], [row[:2] for row in SHELVES[3:]] * 2),
              "crates": (["c_hall", "c_number"], [row[:2] for row in SHELVES[3:]])}
    frames = {name: spark.createDataFrame(rows, ", ".join(f"{column} int" for column in columns)) for name, (columns, rows) in tables.items()}
    reads, exploded = [], links._exploded
    monkeypatch.setattr(links, "_exploded", lambda frame, entries: reads.append(frame) or exploded(frame, entries))
    monkeypatch.setattr(profile, "_with_repeats", None)  # a count over whole tables would fail; the first look sees them whole
    assert {tuple(r)[:-1] for r in composite_links(spark, frames).collect()} == _brute_force(tables)
    # once for single columns, then by a few rows with two tables' keys in whole, then once for all pairs
    assert len(reads) == 3 + 5 + 3
