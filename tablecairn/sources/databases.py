"""Reading live databases named by connection URL, through Spark's JDBC source.

The service names a database by a URL of the form
``dialect[+driver]://user:password@host:port/database``. This module turns
such a URL into JDBC options, reads a table in parallel slices of a numeric
column, and reads the standard ``information_schema`` views into the same
raw catalog tables that catalog dumps provide, so that every catalog job
runs unchanged on a live database.

The JDBC driver of the database must be on Spark's class path; none is
bundled. Catalog metadata is small (one row per column or key column), so
those reads use one connection each; only table reads are sliced.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, functions as F

# Per dialect: JDBC URL prefix, default port and driver class of the public JDBC drivers.
JDBC_DIALECTS = {
    "postgresql": ("jdbc:postgresql://", 5432, "org.postgresql.Driver"),
    "mysql": ("jdbc:mysql://", 3306, "com.mysql.cj.jdbc.Driver"),
    "mariadb": ("jdbc:mariadb://", 3306, "org.mariadb.jdbc.Driver"),
    "mssql": ("jdbc:sqlserver://", 1433, "com.microsoft.sqlserver.jdbc.SQLServerDriver"),
    "oracle": ("jdbc:oracle:thin:@//", 1521, "oracle.jdbc.OracleDriver"),
    "sqlite": ("jdbc:sqlite:", None, "org.sqlite.JDBC"),
}

# The schema whose tables a source exposes when the caller names none.
DEFAULT_SCHEMAS = {"postgresql": "public", "mssql": "dbo"}


@dataclass(frozen=True)
class Connection:
    """JDBC settings for one database."""

    dialect: str
    url: str
    properties: dict
    database: str | None

    @property
    def default_schema(self) -> str | None:
        return DEFAULT_SCHEMAS.get(self.dialect, self.database)


def connection(url: str) -> Connection:
    """JDBC URL and properties (user, password, driver) for a service URL."""
    parts = urlsplit(url.strip())
    dialect = parts.scheme.lower().split("+")[0]
    dialect = "postgresql" if dialect == "postgres" else dialect
    if dialect not in JDBC_DIALECTS:
        raise ValueError(f"no JDBC mapping for dialect {dialect!r}")
    prefix, default_port, driver = JDBC_DIALECTS[dialect]
    properties = {"driver": driver}
    if parts.username:
        properties["user"] = unquote(parts.username)
    if parts.password:
        properties["password"] = unquote(parts.password)
    if dialect == "sqlite":
        # sqlite:///relative.db and sqlite:////absolute.db
        path = parts.path[1:] if parts.path.startswith("/") else parts.path
        return Connection(dialect, prefix + path, properties, None)
    database = unquote(parts.path.lstrip("/")) or None
    host = parts.hostname or "localhost"
    address = f"{host}:{parts.port or default_port}"
    if dialect == "mssql":
        jdbc = prefix + address + (f";databaseName={database}" if database else "")
    else:
        jdbc = prefix + address + (f"/{database}" if database else "")
    return Connection(dialect, jdbc, properties, database)


def _read(spark: SparkSession, conn: Connection, table: str, **options) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", conn.url).option("dbtable", table)
    for key, value in {**conn.properties, **options}.items():
        reader = reader.option(key, value)
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str) -> DataFrame:
    """The result of a query that the database runs."""
    return _read(spark, connection(url), f"({query}) result")


def read_db_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  num_partitions: int = 1, fetch_size: int = 10_000) -> DataFrame:
    """Read one table; with ``partition_column`` (numeric, date or timestamp)
    the read is cut into ``num_partitions`` slices read in parallel.

    The slice bounds come from one ``min``/``max`` query; rows outside them
    still land in the first or last slice, so nothing is lost. Filters and
    column selections on the result are pushed into each slice's query.
    """
    conn = connection(url)
    if partition_column is None or num_partitions <= 1:
        return _read(spark, conn, table, fetchsize=fetch_size)
    bounds = _read(spark, conn, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                f"FROM {table}) bounds").first()
    if bounds is None or bounds.lo is None:
        return _read(spark, conn, table, fetchsize=fetch_size)
    return _read(spark, conn, table, fetchsize=fetch_size, partitionColumn=partition_column,
                 lowerBound=str(bounds.lo), upperBound=str(bounds.hi), numPartitions=num_partitions)


def assemble_catalog(source_id: int, schema: str, columns: DataFrame, table_constraints: DataFrame,
                     key_column_usage: DataFrame, referential_constraints: DataFrame) -> dict[str, DataFrame]:
    """Raw catalog tables of one database from its ``information_schema`` views.

    Returns ``raw_catalog_columns`` and ``raw_catalog_constraints`` in the
    layout of catalog dumps. Key columns keep their key order; a foreign key's
    referenced columns are matched through ``position_in_unique_constraint``.
    Constraint names are taken as unique within a schema, as the SQL standard
    requires; a database that repeats one name on several tables cannot tell
    them apart in these views either.
    """
    def in_schema(df: DataFrame, column: str) -> DataFrame:
        return df.filter(F.col(column) == schema)

    raw_columns = in_schema(columns, "table_schema").select(
        F.lit(source_id).cast("long").alias("source_id"), "table_name",
        F.col("ordinal_position").cast("int").alias("ordinal"), "column_name", "data_type",
        (F.upper(F.trim("is_nullable")) == "YES").alias("nullable"),
        F.col("column_default").alias("default_value"), F.current_timestamp().alias("captured_at"))

    keys = in_schema(table_constraints, "table_schema").filter(
        F.upper("constraint_type").isin("PRIMARY KEY", "UNIQUE", "FOREIGN KEY")).select(
        "constraint_schema", "constraint_name", "table_name", F.upper("constraint_type").alias("kind"))
    usage = key_column_usage.select(
        "constraint_schema", "constraint_name", "table_name", "column_name",
        F.col("ordinal_position").cast("int").alias("pos"),
        F.col("position_in_unique_constraint").cast("int").alias("ref_pos"))
    members = keys.join(usage, ["constraint_schema", "constraint_name", "table_name"])
    # MySQL names every primary key PRIMARY; its referential_constraints view
    # also names the referenced table, which then joins too
    by_table = "referenced_table_name" in {c.lower() for c in referential_constraints.columns}
    ref_keys = ["unique_constraint_schema", "unique_constraint_name"] + (["to_table"] if by_table else [])
    rc = referential_constraints.select(
        "constraint_schema", "constraint_name", "unique_constraint_schema", "unique_constraint_name",
        *([F.col("referenced_table_name").alias("to_table")] if by_table else []))
    referenced = rc.join(usage.select(F.col("constraint_schema").alias("unique_constraint_schema"),
                                      F.col("constraint_name").alias("unique_constraint_name"),
                                      F.col("table_name").alias("to_table"),
                                      F.col("column_name").alias("to_column"), F.col("pos").alias("ref_pos")),
                         ref_keys)
    linked = members.join(referenced, ["constraint_schema", "constraint_name", "ref_pos"], "left")
    pairs = F.array_sort(F.collect_list(F.struct("pos", "column_name", "to_column")))
    raw_constraints = (linked.groupBy("table_name", "constraint_name", "kind")
                       .agg(pairs.alias("_pairs"), F.max("to_table").alias("to_table"))
                       .select(F.lit(source_id).cast("long").alias("source_id"), "table_name", "constraint_name",
                               "kind", F.transform("_pairs", lambda p: p["column_name"]).alias("from_columns"),
                               F.when(F.col("kind") == "FOREIGN KEY", F.col("to_table")).alias("to_table"),
                               F.when(F.col("kind") == "FOREIGN KEY",
                                      F.transform("_pairs", lambda p: p["to_column"])).alias("to_columns")))
    return {"raw_catalog_columns": raw_columns, "raw_catalog_constraints": raw_constraints}


def read_db_catalog(spark: SparkSession, url: str, source_id: int, schema: str | None = None) -> dict[str, DataFrame]:
    """The raw catalog tables of a live database, read from its information schema.

    Indexes are not part of the standard information schema; supply them
    as a ``raw_catalog_indexes`` table where they are needed.
    """
    conn = connection(url)
    schema = schema or conn.default_schema
    if schema is None:
        raise ValueError("name the schema whose tables the source exposes")
    views = {name: _read(spark, conn, f"information_schema.{name}")
             for name in ("columns", "table_constraints", "key_column_usage", "referential_constraints")}
    return assemble_catalog(source_id, schema, views["columns"], views["table_constraints"],
                            views["key_column_usage"], views["referential_constraints"])
