"""Profiling jobs over the shared warehouse tables named by its catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecairn.operators import profile
from tablecairn.sources.tables import SHARED_TABLES, read_shared, read_table

# The registry id of the shared warehouse, whose catalog lists the shared tables.
WAREHOUSE_SOURCE_ID = 1


def warehouse_catalog(spark: SparkSession, base_dir: str, source_id: int = WAREHOUSE_SOURCE_ID) -> DataFrame:
    return (read_table(spark, base_dir, "raw_catalog_columns")
            .filter(F.col("source_id") == source_id)
            .dropDuplicates(["source_id", "table_name", "ordinal"]))


def warehouse_table_names(spark: SparkSession, base_dir: str, source_id: int = WAREHOUSE_SOURCE_ID) -> list[str]:
    """Table names the warehouse catalog lists (catalog metadata, a few rows)."""
    names = warehouse_catalog(spark, base_dir, source_id).select("table_name").distinct().collect()
    return sorted(r.table_name for r in names)


def warehouse_frames(spark: SparkSession, base_dir: str, source_id: int = WAREHOUSE_SOURCE_ID):
    return read_shared(spark, base_dir, warehouse_table_names(spark, base_dir, source_id))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.table_row_counts(spark, warehouse_frames(spark, base_dir))


def scan_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open every table the warehouse catalog lists and check its columns and types."""
    return profile.scan_check(spark, warehouse_frames(spark, base_dir), warehouse_catalog(spark, base_dir))


def shared_frames(spark: SparkSession, base_dir: str):
    return {name: df for name, df in read_shared(spark, base_dir, SHARED_TABLES).items() if df is not None}


def column_null_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_null_shares(shared_frames(spark, base_dir))


def approx_column_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.approx_column_distinct(shared_frames(spark, base_dir))


def unique_column_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.unique_column_candidates(spark, shared_frames(spark, base_dir))


def composite_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column pairs that could serve as a table's key, for tables that declare none."""
    return profile.composite_keys(spark, shared_frames(spark, base_dir))


def column_samples(spark: SparkSession, base_dir: str, k: int = 3, leave_out=()) -> DataFrame:
    return profile.column_samples(spark, shared_frames(spark, base_dir), k=k, leave_out=leave_out)
