"""Joins along links against joins written by hand."""

import itertools
import random

import pytest

from tablecairn.operators.joins import Link, connecting_links, join_tables, links_of

SHOP = [Link("line", ("order",), "order", ("id",)), Link("order", ("customer",), "customer", ("id",)),
        Link("line", ("region", "year"), "price", ("region", "year")), Link("customer", ("nation",), "nation", ("id",)),
        Link("supplier", ("nation",), "nation", ("id",)), Link("line", ("supplier",), "supplier", ("id",))]


def test_fewest_links():
    assert [link.parent for link in connecting_links(SHOP, ["line", "customer"])] == ["order", "customer"]
    assert {link for link in connecting_links(SHOP, ["nation", "line"])} == {SHOP[4], SHOP[5]}
    assert len(connecting_links(SHOP, ["price", "customer", "supplier"])) == 4
    assert connecting_links(SHOP, ["line"]) == [] == connecting_links(SHOP, ["line", "line"])
    with pytest.raises(ValueError, match="alone"):
        connecting_links(SHOP, ["line", "alone"])


def test_no_smaller_tree_exists():
    source = random.Random(5)
    for _ in range(60):
        tables = "abcdefg"
        links = sorted({Link(*sum(((table, ("k",)) for table in source.sample(tables, 2)), ())) for _ in range(8)})
        wanted = source.sample(tables, 3)

        def connects(chosen):
            reached = {wanted[0]}
            for _ in chosen:
                reached |= {t for link in chosen if {link.child, link.parent} & reached for t in (link.child, link.parent)}
            return reached.issuperset(wanted)

        sizes = [n for n in range(len(links) + 1) if any(map(connects, itertools.combinations(links, n)))]
        if sizes:
            found = connecting_links(links, wanted)
            assert len(found) == sizes[0] and connects(found)
        else:
            with pytest.raises(ValueError):
                connecting_links(links, wanted)


def test_links_of_several_columns_join_on_all(spark):
    edges = [dict(from_table="line", from_column=one, to_table="price", to_column=other, name="fk")
             for one, other in (("region", "area"), ("year", "year"))]
    frames = {"line": spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1)], "region string, year int"),
              "price": spark.createDataFrame([("a", 1, 5), ("b", 2, 6)], "area string, year int, amount int")}
    rows = join_tables(frames, links_of(edges, "name"), ["line", "price"], "left").select("line.region", "line.year", "price.amount")
    assert sorted(map(tuple, rows.collect()), key=str) == [("a", 1, 5), ("a", 2, None), ("b", 1, None), (None, 1, None)]
