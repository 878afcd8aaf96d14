"""The declared foreign-key graph of each source: components and shortest join paths.

Both are iterative Spark jobs over edge tables: each round is one join of
the current frontier with the edges, and the frontier is checkpointed to the
shared checkpoint folder so lineage stays short however many rounds a
catalog needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tablecairn.session import checkpoint_root


def table_graph(columns: DataFrame, constraints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes ``(source_id, table_name)`` and undirected edges ``(source_id, a, b)`` in both directions.

    Edges come from FOREIGN KEY constraints between two different tables both
    present in the catalog, matched by exact name.
    """
    nodes = columns.select("source_id", "table_name").distinct()
    fk = (constraints.filter(F.upper(F.trim("kind")) == "FOREIGN KEY")
          .select("source_id", F.col("table_name").alias("a"), F.col("to_table").alias("b"))
          .filter(F.col("a") != F.col("b")).distinct())
    fk = (fk.join(nodes.withColumnRenamed("table_name", "a"), ["source_id", "a"], "left_semi")
          .join(nodes.withColumnRenamed("table_name", "b"), ["source_id", "b"], "left_semi"))
    edges = fk.unionByName(fk.select("source_id", F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    return nodes, edges


def _materialise(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node that each end of an edge ``(a, b)`` can reach.

    Every round offers each node's label to its neighbours and to the nodes that
    these are labelled with, then lets labels follow their own labels. Paths
    shrink by halves, so a long chain takes few rounds. Nodes may be of any
    type that Spark orders, and edges are read in both directions.
    """
    both = _materialise(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .filter("a <> b").distinct())
    labels = _materialise(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")))
    while True:
        known = labels.withColumnRenamed("node", "a").withColumnRenamed("label", "of_a")
        other = labels.withColumnRenamed("node", "b").withColumnRenamed("label", "of_b")
        offers = (both.join(known, "a").join(other, "b").filter("of_b < of_a")
                  .select(F.explode(F.array("a", "of_a")).alias("node"), F.col("of_b").alias("offer"))
                  .groupBy("node").agg(F.min("offer").alias("offer")))
        hooked = labels.join(offers, "node", "left").select(
            "node", F.col("label").alias("before"), F.least("label", "offer").alias("label"))
        onward = hooked.select(F.col("node").alias("label"), F.col("label").alias("onward"))
        labels = _materialise(hooked.join(onward, "label", "left").select(
            "node", "before", F.least("label", "onward").alias("label")))
        settled = labels.filter("label <> before").isEmpty()
        labels = labels.select("node", "label")
        if settled:
            return labels


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The smallest table name of each table's component, and the component's size."""
    linked = smallest_reachable(edges.select(F.struct("source_id", F.col("a").alias("name")).alias("a"),
                                             F.struct("source_id", F.col("b").alias("name")).alias("b")))
    linked = linked.select("node.source_id", F.col("node.name").alias("table_name"), F.col("label.name").alias("component"))
    labels = nodes.join(linked, ["source_id", "table_name"], "left").withColumn(
        "component", F.coalesce("component", "table_name"))
    sizes = labels.groupBy("source_id", "component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, ["source_id", "component"]).select(
        "source_id", "table_name", "component", "component_size")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Fewest hops between every connected pair of tables, with one shortest path.

    Breadth-first from all tables at once: round ``h`` extends the paths first
    reached in round ``h - 1`` by one edge and keeps only pairs not reached
    before; among equal-length paths the smallest list of intermediate tables
    is kept, so the answer is deterministic.
    """
    frontier = _materialise(edges.select(
        "source_id", F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1).alias("hops"),
        F.array().cast("array<string>").alias("via")))
    rounds = [frontier]
    hops = 1
    while True:
        step = (frontier.join(edges.withColumnRenamed("a", "dst"), ["source_id", "dst"])
                .filter(F.col("b") != F.col("src"))
                .select("source_id", "src", F.col("b").alias("dst"), F.lit(hops + 1).alias("hops"),
                        F.concat("via", F.array("dst")).alias("via")))
        seen = reduce(DataFrame.unionByName, [r.select("source_id", "src", "dst") for r in rounds])
        step = step.join(seen, ["source_id", "src", "dst"], "left_anti")
        step = (step.groupBy("source_id", "src", "dst")
                .agg(F.min("hops").alias("hops"), F.min("via").alias("via")))
        frontier = _materialise(step)
        if frontier.limit(1).count() == 0:
            break
        rounds.append(frontier)
        hops += 1
    reached = reduce(DataFrame.unionByName, rounds)
    pairs = reached.filter(F.col("src") < F.col("dst"))
    return pairs.select("source_id", F.col("src").alias("table_a"), F.col("dst").alias("table_b"),
                        F.col("hops").cast("int"), F.col("via").alias("via_tables"))
