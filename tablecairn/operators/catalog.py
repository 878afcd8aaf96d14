"""The catalog as tables: raw catalog dumps normalised into tables, columns,
keys, foreign-key edges and indexes, plus the nested schema document.

Every frame is keyed by ``source_id`` so one job covers all registered
databases. Raw dumps may repeat rows; each operator counts a repeated row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tablecairn.functions.dialect import base_type, dialect_of


def _kind(c="kind"):
    return F.upper(F.trim(F.col(c)))


def distinct_columns(raw_columns: DataFrame) -> DataFrame:
    """One raw row per (source_id, table_name, ordinal); copies share that key."""
    return raw_columns.dropDuplicates(["source_id", "table_name", "ordinal"])


def source_dialects(sources: DataFrame) -> DataFrame:
    """``(source_id, dialect)`` for every registered source; the URL is dropped here."""
    return sources.select("source_id", dialect_of("url").alias("dialect"))


def catalog_tables(sources: DataFrame, raw_columns: DataFrame, table_name: str | None = None) -> DataFrame:
    """Every table of every source with the source's dialect, optionally one table."""
    tables = raw_columns.select("source_id", "table_name").distinct()
    if table_name is not None:
        tables = tables.filter(F.col("table_name") == F.lit(table_name))
    return (tables.join(source_dialects(sources), "source_id", "left")
            .select("source_id", "dialect", "table_name"))


def catalog_columns(raw_columns: DataFrame) -> DataFrame:
    """Name, type, nullability (unknown -> true) and default (empty -> null) per column."""
    return distinct_columns(raw_columns).select(
        "source_id", "table_name", "ordinal", "column_name", "data_type",
        F.coalesce("nullable", F.lit(True)).alias("nullable"),
        F.when(F.col("default_value") != "", F.col("default_value")).alias("default_value"),
    )


def _constraints_of(raw_constraints: DataFrame, kind: str) -> DataFrame:
    return raw_constraints.filter(_kind() == kind).dropDuplicates()


def catalog_primary_keys(raw_constraints: DataFrame) -> DataFrame:
    """Primary-key columns in key order; null elements are skipped but keep positions."""
    pk = _constraints_of(raw_constraints, "PRIMARY KEY")
    return (pk.select("source_id", "table_name", F.posexplode("from_columns").alias("pos", "column_name"))
            .filter(F.col("column_name").isNotNull())
            .select("source_id", "table_name", (F.col("pos") + 1).cast("int").alias("key_seq"), "column_name"))


def catalog_foreign_keys(raw_constraints: DataFrame, table_name: str | None = None) -> DataFrame:
    """One directed edge per column pair of each declared foreign key.

    A referred column list that is null or shorter is padded with ``id``;
    ``constraint_name`` and ``key_seq`` tell which pairs form one constraint.
    """
    fk = _constraints_of(raw_constraints, "FOREIGN KEY")
    if table_name is not None:
        fk = fk.filter(F.col("table_name") == F.lit(table_name))
    exploded = fk.select("source_id", "constraint_name", "table_name", "to_table", "to_columns",
                         F.posexplode("from_columns").alias("pos", "from_column"))
    return exploded.select(
        "source_id", "constraint_name",
        (F.col("pos") + 1).cast("int").alias("key_seq"),
        F.col("table_name").alias("from_table"), "from_column", "to_table",
        F.coalesce(F.get(F.col("to_columns"), F.col("pos")), F.lit("id")).alias("to_column"),
        F.lit("foreign_key").alias("type"),
    )


def catalog_indexes(raw_indexes: DataFrame) -> DataFrame:
    """Indexes with columns in position order (expression parts kept as nulls)."""
    rows = raw_indexes.dropDuplicates()
    return (rows.groupBy("source_id", "table_name", "index_name")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "column_name"))).alias("_cols"),
                 F.max(F.coalesce("is_unique", F.lit(False))).alias("is_unique"))
            .select("source_id", "table_name", "index_name",
                    F.transform("_cols", lambda c: c["column_name"]).alias("columns"), "is_unique"))


def sources_by_dialect(sources: DataFrame, raw_columns: DataFrame) -> DataFrame:
    """Registered sources, catalog tables and columns per normalised dialect."""
    dialects = source_dialects(sources)
    per_source = (distinct_columns(raw_columns).groupBy("source_id")
                  .agg(F.count_distinct("table_name").alias("n_tables"), F.count("*").alias("n_columns")))
    return (dialects.join(per_source, "source_id", "left")
            .groupBy("dialect")
            .agg(F.count("*").alias("n_sources"),
                 F.coalesce(F.sum("n_tables"), F.lit(0)).cast("long").alias("n_tables"),
                 F.coalesce(F.sum("n_columns"), F.lit(0)).cast("long").alias("n_columns")))


def column_type_mix(sources: DataFrame, raw_columns: DataFrame) -> DataFrame:
    """Base column types in use per dialect (unregistered sources fall under null)."""
    cols = distinct_columns(raw_columns).select(
        "source_id", F.upper(F.trim(base_type("data_type"))).alias("base_type"))
    return (cols.join(source_dialects(sources), "source_id", "left")
            .groupBy("dialect", "base_type")
            .agg(F.count("*").alias("n_columns"), F.count_distinct("source_id").alias("n_sources")))


def schema_summary(raw_columns: DataFrame, raw_constraints: DataFrame, max_columns: int = 15) -> DataFrame:
    """A compact digest per table: first columns as ``name(basetype)``, keys and FK targets."""
    ranked = distinct_columns(raw_columns).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("source_id", "table_name").orderBy("ordinal")))
    cols = (ranked.filter(F.col("_rank") <= max_columns)
            .groupBy("source_id", "table_name")
            .agg(F.array_sort(F.collect_list(F.struct(
                "ordinal", F.concat("column_name", F.lit("("), base_type("data_type"), F.lit(")")).alias("t"))))
                 .alias("_c"))
            .select("source_id", "table_name", F.transform("_c", lambda c: c["t"]).alias("columns")))
    pk = (catalog_primary_keys(raw_constraints).groupBy("source_id", "table_name")
          .agg(F.array_sort(F.collect_list(F.struct("key_seq", "column_name"))).alias("_p"))
          .select("source_id", "table_name", F.transform("_p", lambda c: c["column_name"]).alias("pk")))
    fk = (catalog_foreign_keys(raw_constraints)
          .groupBy("source_id", F.col("from_table").alias("table_name"))
          .agg(F.array_sort(F.collect_list(F.struct(
              F.col("constraint_name").isNull().alias("_null_name"), "constraint_name", "key_seq",
              F.concat_ws("->", "from_column", "to_table").alias("t")))).alias("_f"))
          .select("source_id", "table_name", F.transform("_f", lambda c: c["t"]).alias("fk")))
    empty = F.array().cast("array<string>")
    return (cols.join(pk, ["source_id", "table_name"], "left")
            .join(fk, ["source_id", "table_name"], "left")
            .select("source_id", "table_name", "columns",
                    F.coalesce("pk", empty).alias("pk"), F.coalesce("fk", empty).alias("fk")))


def schema_fingerprint(raw_columns: DataFrame, raw_constraints: DataFrame) -> DataFrame:
    """An order- and repeat-independent SHA-256 of each source's normalised catalog.

    Each distinct normalised row is hashed on its own; the sorted row hashes of
    a source are hashed together, so equal catalogs give equal fingerprints.
    """
    col_rows = catalog_columns(raw_columns).select(
        "source_id", F.md5(F.to_json(F.struct("table_name", "ordinal", "column_name", "data_type",
                                              "nullable", "default_value"),
                                     {"ignoreNullFields": "false"})).alias("h")).distinct()
    con_rows = raw_constraints.select(
        "source_id", F.md5(F.to_json(F.struct("table_name", "constraint_name", _kind().alias("kind"),
                                              "from_columns", "to_table", "to_columns"),
                                     {"ignoreNullFields": "false"})).alias("h")).distinct()
    col_agg = col_rows.groupBy("source_id").agg(
        F.count("*").alias("n_columns"), F.array_join(F.array_sort(F.collect_list("h")), "").alias("ch"))
    con_agg = con_rows.groupBy("source_id").agg(
        F.count("*").alias("n_constraints"), F.array_join(F.array_sort(F.collect_list("h")), "").alias("kh"))
    return (col_agg.join(con_agg, "source_id", "left")
            .select("source_id",
                    F.sha2(F.concat_ws("|", "ch", F.coalesce("kh", F.lit(""))), 256).alias("fingerprint"),
                    "n_columns", F.coalesce("n_constraints", F.lit(0)).cast("long").alias("n_constraints")))


_EDGE_FIELDS = ["from_table", "from_column", "to_table", "to_column", "type"]


def schema_documents(sources: DataFrame, raw_columns: DataFrame, raw_constraints: DataFrame,
                     raw_indexes: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per source: ``dialect`` and ``document_struct`` holding tables and relationships.

    With ``table_name`` only that table and its outgoing edges are kept.
    """
    cols = catalog_columns(raw_columns)
    if table_name is not None:
        cols = cols.filter(F.col("table_name") == F.lit(table_name))
    keys = ["source_id", "table_name"]
    col_lists = cols.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        "ordinal", F.col("column_name").alias("name"), F.col("data_type").alias("type"),
        "nullable", F.col("default_value").alias("default")))).alias("_c")).select(
        *keys, F.transform("_c", lambda c: c.dropFields("ordinal")).alias("columns"))
    pk_lists = (catalog_primary_keys(raw_constraints).groupBy(*keys)
                .agg(F.array_sort(F.collect_list(F.struct("key_seq", "column_name"))).alias("_p"))
                .select(*keys, F.transform("_p", lambda c: c["column_name"]).alias("primary_keys")))
    edges = catalog_foreign_keys(raw_constraints, table_name)
    fk_lists = (edges.groupBy("source_id", F.col("from_table").alias("table_name"))
                .agg(F.array_sort(F.collect_list(F.struct(
                    F.col("constraint_name").isNull().alias("_n"), "constraint_name", "key_seq",
                    *_EDGE_FIELDS))).alias("_f"))
                .select(*keys, F.transform("_f", lambda e: F.struct(*[e[f].alias(f) for f in _EDGE_FIELDS]))
                        .alias("foreign_keys")))
    idx_lists = (catalog_indexes(raw_indexes).groupBy(*keys)
                 .agg(F.array_sort(F.collect_list(F.struct(
                     F.col("index_name").alias("name"), "columns", F.col("is_unique").alias("unique"))))
                      .alias("indexes")))
    empty_str = F.array().cast("array<string>")
    tables = (col_lists.join(pk_lists, keys, "left").join(fk_lists, keys, "left").join(idx_lists, keys, "left")
              .select("source_id", F.struct(
                  F.col("table_name").alias("name"), "columns",
                  F.coalesce("primary_keys", empty_str).alias("primary_keys"),
                  F.coalesce("foreign_keys", F.array().cast(
                      "array<struct<from_table:string,from_column:string,to_table:string,"
                      "to_column:string,type:string>>")).alias("foreign_keys"),
                  F.coalesce("indexes", F.array().cast(
                      "array<struct<name:string,columns:array<string>,unique:boolean>>")).alias("indexes"),
              ).alias("t")))
    per_source = tables.groupBy("source_id").agg(F.array_sort(F.collect_list("t")).alias("tables"))
    doc = (per_source.join(source_dialects(sources), "source_id", "left")
           .select("source_id", "dialect", "tables",
                   F.flatten(F.transform("tables", lambda t: t["foreign_keys"])).alias("relationships")))
    return doc


def document_json(doc: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Render the document struct columns as JSON text, keeping null values."""
    fields = [F.col("dialect"), F.col("tables"), F.col("relationships")] + [F.col(c) for c in (extra or [])]
    return doc.withColumn("document", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def schema_graph_build(sources: DataFrame, raw_columns: DataFrame, raw_constraints: DataFrame,
                       raw_indexes: DataFrame, table_name: str | None = None) -> DataFrame:
    """The schema document per source, as JSON text, without model analysis."""
    doc = document_json(schema_documents(sources, raw_columns, raw_constraints, raw_indexes, table_name))
    return doc.select("source_id", "dialect", F.size("tables").alias("n_tables"),
                      F.size("relationships").alias("n_relationships"), "document")
