"""Table readers.

The shared warehouse tables are read with the schema in their Parquet
footers; the service's log tables are read with declared schemas so that a
file written with a drifting schema fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The fourteen tables of the shared warehouse, in catalog order.
SHARED_TABLES = [
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem",
    "events", "documents", "embeddings", "pages", "benchmark", "labels", "conversations",
]

SERVICE_SCHEMAS = {
    "catalog_sources": "source_id bigint, url string, label string, schema_hash string, "
                       "registered_at timestamp",
    "raw_catalog_columns": "source_id bigint, table_name string, ordinal int, column_name string, "
                           "data_type string, nullable boolean, default_value string, "
                           "captured_at timestamp",
    "raw_catalog_captures": "source_id bigint, table_name string, ordinal int, column_name string, "
                            "data_type string, nullable boolean, default_value string, "
                            "captured_at timestamp",
    "raw_catalog_constraints": "source_id bigint, table_name string, constraint_name string, "
                               "kind string, from_columns array<string>, to_table string, "
                               "to_columns array<string>",
    "raw_catalog_indexes": "source_id bigint, table_name string, index_name string, pos int, "
                           "column_name string, is_unique boolean",
    "question_requests": "request_id bigint, source_id bigint, session_id string, seq bigint, "
                         "question string, explain boolean, use_cache boolean, "
                         "received_at timestamp",
    "model_replies": "request_id bigint, source_id bigint, attempt int, purpose string, "
                     "reply string, error string, replied_at timestamp",
    "execution_log": "request_id bigint, source_id bigint, attempt int, error string, "
                     "elapsed_ms int, executed_at timestamp",
    "sql_cache_entries": "source_id bigint, schema_hash string, question_key string, sql string, "
                         "version bigint, stored_at timestamp",
    "chat_turns": "session_id string, seq bigint, role string, content string, "
                  "event_at timestamp, arrived_at timestamp",
    "analysis_replies": "source_id bigint, requested_at timestamp, reply string, error string",
}


def is_missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, with_file_order: bool = False) -> DataFrame:
    """Read one table; service tables use their declared schema.

    With ``with_file_order`` the frame carries ``_file`` and ``_row`` as in
    :func:`stream_table`.
    """
    reader = spark.read
    if name in SERVICE_SCHEMAS:
        reader = reader.schema(SERVICE_SCHEMAS[name])
    frame = reader.parquet(table_path(base_dir, name))
    if with_file_order:
        frame = frame.selectExpr("*", "_metadata.file_name AS _file", "_metadata.row_index AS _row")
    return frame


def read_shared(spark: SparkSession, base_dir: str, names=None) -> dict[str, DataFrame]:
    """Open each shared table by name; one that does not exist maps to None."""
    frames: dict[str, DataFrame | None] = {}
    for name in names or SHARED_TABLES:
        try:
            frames[name] = spark.read.parquet(table_path(base_dir, name))
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            frames[name] = None
    return frames


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                 with_file_order: bool = False) -> DataFrame:
    """Read a table as a stream of newly arriving files in ``base_dir``.

    Files named ``<name>.parquet`` or ``<name>-<part>.parquet`` belong to the
    table. With ``with_file_order`` the frame carries ``_file`` and ``_row``
    (the row's position in its file), which together give arrival order.
    """
    reader = (spark.readStream.schema(SERVICE_SCHEMAS[name])
              .option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    frame = reader.parquet(base_dir)
    if with_file_order:
        frame = frame.selectExpr("*", "_metadata.file_name AS _file", "_metadata.row_index AS _row")
    return frame
