"""Sharing out tables among prompts: every law of the split, on given catalogs and on made-up graphs."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tablecairn.operators.graph import connected_components, table_graph
from tablecairn.operators.prompt_parts import prompt_parts
from tablecairn.plans import analysis, graphs
from tablecairn.sources.tables import read_table


def _check(parts, components, edges, limit):
    """``parts`` is {(source, table): prompt}, ``components`` {(source, table): component}."""
    assert parts.keys() == components.keys()
    sizes, members, inside = Counter((source, prompt) for (source, _), prompt in parts.items()), defaultdict(list), []
    for (source, table), component in components.items():
        members[source, component].append((source, table))
    for source in {source for source, _ in sizes}:
        own = {prompt: n for (of, prompt), n in sizes.items() if of == source}
        assert sorted(own) == list(range(1, len(own) + 1)) and max(own.values()) <= limit
        assert all(a + b > limit for a, b in combinations(own.values(), 2))
    for tables in members.values():
        if len(tables) <= limit:
            assert len({parts[table] for table in tables}) == 1
    for source, a, b in edges:
        if len(members[source, components[source, a]]) > limit:
            inside.append(parts[source, a] == parts[source, b])
    return sum(inside) / len(inside) if inside else 1.0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_given_catalogs(spark, request, scale):
    base = request.getfixturevalue(scale)
    rows = analysis.analysis_prompt_parts(spark, base).collect()
    parts = {(r.source_id, r.table_name): r.prompt_no for r in rows}
    assert len(parts) == len(rows)
    components = {(r.source_id, r.table_name): r.component for r in graphs.schema_components(spark, base).collect()}
    edges = {(r.source_id, *sorted((r.a, r.b))) for r in table_graph(
        *[read_table(spark, base, name) for name in ("raw_catalog_columns", "raw_catalog_constraints")])[1].collect()}
    assert _check(parts, components, edges, 20) >= 2 / 3


def test_made_up_graphs(spark):
    #: Made-up catalogs: a chain, a hub of chains, a grid, and many tables on their own.
    shapes = {1: [(n, n + 1) for n in range(150)], 2: [(0 if n % 7 == 0 else n - 1, n) for n in range(1, 141)],
              3: [(n, n + 1) for n in range(99) if n % 10 < 9] + [(n, n + 10) for n in range(90)], 4: [(500, 501)]}
    tables = {(source, f"t{n}") for source, links in shapes.items() for link in links for n in link} | {(4, f"t{n}") for n in range(45)}
    columns = spark.createDataFrame(sorted(tables), "source_id bigint, table_name string")
    edges = [(source, f"t{a}", f"t{b}") for source, links in shapes.items() for a, b in links]
    constraints = spark.createDataFrame([(source, a, " foreign key", b) for source, a, b in edges],
                                        "source_id bigint, table_name string, kind string, to_table string")
    parts = {(r.source_id, r.table_name): r.prompt_no for r in prompt_parts(columns, constraints, 12).collect()}
    components = {(r.source_id, r.table_name): r.component
                  for r in connected_components(*table_graph(columns, constraints)).collect()}
    assert _check(parts, components, edges, 12) >= 2 / 3
