"""Joins built from known links between tables instead of written by hand."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F, types as T


class Link(NamedTuple):
    """Columns of a child table that hold key values of a parent table, pair by pair."""

    child: str
    child_columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    def matches(self) -> Column:
        """All column pairs are equal, in frames that are aliased by table name."""
        return reduce(and_, (F.col(f"`{self.child}`.`{one}`") == F.col(f"`{self.parent}`.`{other}`")
                             for one, other in zip(self.child_columns, self.parent_columns)))


def links_of(edges: Iterable, key: str | None = None) -> list[Link]:
    """Links from edge rows ``from_table, from_column, to_table, to_column``, in a fixed order.

    Rows with the same value in the column ``key`` are the pairs of one link; without it each row is a link.
    """
    pairs = defaultdict(list)
    for number, edge in enumerate(edges):
        pairs[edge[key] if key else number, edge["from_table"], edge["to_table"]].append((edge["from_column"], edge["to_column"]))
    return sorted(Link(child, tuple(one for one, _ in found), parent, tuple(other for _, other in found))
                  for (_, child, parent), found in pairs.items())


def connecting_links(links: list[Link], tables: list[str]) -> list[Link]:
    """The fewest links that join all ``tables``, other tables between them included, in the order of joining.

    Trees are grown from each table and merged where they meet, for every set of tables at once. The number of sets
    doubles with each table, so this is for the handful that one question names. Of equal trees the first in order wins.
    """
    around = defaultdict(list)
    for link in links:
        if link.child != link.parent:
            around[link.child].append((link.parent, link))
            around[link.parent].append((link.child, link))
    wanted = list(dict.fromkeys(tables))
    # The best tree for each set of wanted tables (as bits) that ends in each table.
    best: dict[int, dict[str, tuple[Link, ...]]] = defaultdict(dict)
    rank = lambda tree: (len(tree), sorted(tree))
    for number, table in enumerate(wanted):
        best[1 << number][table] = ()
    for some in range(1, 1 << len(wanted)):
        trees, part = best[some], (some - 1) & some
        while part:
            for table in best[part].keys() & best[some ^ part].keys():
                merged = tuple(dict.fromkeys(best[part][table] + best[some ^ part][table]))
                trees[table] = min(trees.get(table, merged), merged, key=rank)
            part = (part - 1) & some
        waiting = list(trees)
        while waiting:
            table = waiting.pop(0)
            for neighbour, link in around[table]:
                grown = trees[table] if link in trees[table] else (*trees[table], link)
                if neighbour not in trees or rank(grown) < rank(trees[neighbour]):
                    trees[neighbour] = grown
                    waiting.append(neighbour)
    tree = list(best[(1 << len(wanted)) - 1].get(wanted[0], ()))
    if len(wanted) > 1 and not tree:
        raise ValueError(f"no links connect {', '.join(wanted)}")
    joined, ordered = {wanted[0]}, []
    while tree:
        link = next(link for link in tree if link.child in joined or link.parent in joined)
        tree.remove(link)
        ordered.append(link)
        joined |= {link.child, link.parent}
    return ordered


def join_tables(frames: dict[str, DataFrame], links: list[Link], tables: list[str], how: str = "inner") -> DataFrame:
    """``tables`` joined along the fewest links, starting from the first.

    Each table keeps its name as alias, so columns are addressed as ``table.column``. With ``how="left"`` rows of the
    first table stay without a match.
    """
    joined, seen = frames[tables[0]].alias(tables[0]), {tables[0]}
    for link in connecting_links(links, tables):
        table = link.parent if link.child in seen else link.child
        joined = joined.join(frames[table].alias(table), link.matches(), how)
        seen.add(table)
    return joined


def totals_by_dimensions(frames: dict[str, DataFrame], links: list[Link], start: str, measure: str) -> DataFrame:
    """Rows and the sum of ``measure`` of a table, by every text column that links lead to from child to parent.

    Returns ``path`` (the child columns followed, joined by ``.``), ``column_name``, ``value``, ``n_rows`` and
    ``total``. Rows without a match count under a null value. Before each join rows are summed by the columns that are
    still needed, so a large table is only read and never joined as a whole. Parent keys must be unique; a path
    visits no table twice.
    """
    results = []

    def follow(table: str, rows: DataFrame, path: tuple[str, ...], seen: frozenset[str]) -> None:
        """``rows`` holds the table's columns, with what starts below each row in ``_n`` and ``_sum``."""
        summed = F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum")
        texts = [field.name for field in frames[table].schema if isinstance(field.dataType, T.StringType)]
        if texts:
            values = F.inline(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("value")) for name in texts]))
            results.append(rows.select("_n", "_sum", values).groupBy("column_name", "value").agg(*summed)
                           .select(F.lit(".".join(path)).alias("path"), "column_name", "value",
                                   F.col("_n").alias("n_rows"), F.col("_sum").alias("total")))
        for link in links:
            if link.child == table and link.parent not in seen:
                keys = [f"_k{n}" for n in range(len(link.child_columns))]
                below = rows.groupBy(*[F.col(f"`{name}`").alias(key) for name, key in zip(link.child_columns, keys)]).agg(*summed)
                parent = frames[link.parent]
                matched = reduce(and_, (below[key] == parent[f"`{name}`"] for key, name in zip(keys, link.parent_columns)))
                follow(link.parent, below.join(parent, matched, "left").drop(*keys), (*path, "+".join(link.child_columns)),
                       seen | {link.parent})

    follow(start, frames[start].withColumns({"_n": F.lit(1).cast("long"), "_sum": F.col(f"`{measure}`")}), (), frozenset([start]))
    return reduce(DataFrame.unionByName, results)
