"""Jobs over each source's declared foreign-key graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecairn.operators import graph
from tablecairn.sources.tables import read_table


def _graph(spark, base_dir):
    return graph.table_graph(read_table(spark, base_dir, "raw_catalog_columns"),
                             read_table(spark, base_dir, "raw_catalog_constraints"))


def schema_components(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes, edges = _graph(spark, base_dir)
    return graph.connected_components(nodes, edges)


def join_path_search(spark: SparkSession, base_dir: str) -> DataFrame:
    _, edges = _graph(spark, base_dir)
    return graph.shortest_paths(edges)
