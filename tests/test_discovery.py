"""Relationship discovery, roles and join paths against known answers and brute force."""

import collections

import duckdb

from tablecairn.operators import roles
from tablecairn.plans import graphs
from tablecairn.sources.tables import read_table

EXPECTED_LINKS = {
    ("nation", "n_regionkey", "region", "r_regionkey", "one_to_many", "high"),
    ("customer", "c_nationkey", "nation", "n_nationkey", "one_to_many", "high"),
    ("supplier", "s_nationkey", "nation", "n_nationkey", "one_to_many", "high"),
    ("orders", "o_custkey", "customer", "c_custkey", "one_to_many", "medium"),
    ("lineitem", "l_orderkey", "orders", "o_orderkey", "one_to_many", "high"),
    ("lineitem", "l_partkey", "part", "p_partkey", "one_to_many", "high"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey", "one_to_many", "medium"),
    ("labels", "doc_id", "documents", "doc_id", "one_to_one", "medium"),
}


def test_join_paths_match_breadth_first_search(spark, sf001):
    rows = graphs.join_path_search(spark, sf001).collect()
    con = duckdb.connect()
    cols = con.execute(f"select distinct source_id, table_name from '{sf001}/raw_catalog_columns.parquet'").fetchall()
    fks = con.execute(f"select distinct source_id, table_name, to_table from '{sf001}/raw_catalog_constraints.parquet' "
                      "where upper(trim(kind)) = 'FOREIGN KEY'").fetchall()
    nodes = collections.defaultdict(set)
    for s, t in cols:
        nodes[s].add(t)
    adj = collections.defaultdict(lambda: collections.defaultdict(set))
    for s, a, b in fks:
        if a != b and a in nodes[s] and b in nodes[s]:
            adj[s][a].add(b)
            adj[s][b].add(a)
    expected = {}
    for s in nodes:
        for a in nodes[s]:
            dist, queue = {a: 0}, [a]
            for x in queue:
                for y in adj[s][x]:
                    if y not in dist:
                        dist[y] = dist[x] + 1
                        queue.append(y)
            expected.update({(s, a, b): h for b, h in dist.items() if a < b})
    assert {(r.source_id, r.table_a, r.table_b): r.hops for r in rows} == expected
    for r in rows:
        path = [r.table_a, *r.via_tables, r.table_b]
        assert len(path) == r.hops + 1
        assert all(path[i + 1] in adj[r.source_id][path[i]] for i in range(r.hops))


def test_table_roles_generalise_to_unseen_sources(spark, sf001):
    columns = read_table(spark, sf001, "raw_catalog_columns")
    constraints = read_table(spark, sf001, "raw_catalog_constraints")
    features = roles.table_features(columns, constraints).cache()
    labels = roles.role_labels(read_table(spark, sf001, "analysis_replies"), columns).cache()
    scores = {r.label: (r.n_labels, r.agreement) for r in roles.held_out_agreement(features, labels).collect()}
    assert scores["all"][0] == labels.count()
    assert scores["all"][1] >= 0.6
    assert all(share >= 0.4 for label, (n, share) in scores.items() if label != "all" and n >= 100), scores
