"""Readers for the shared warehouse tables, the service's own log tables and
live databases named by connection URL."""

from tablecairn.sources.tables import (
    SHARED_TABLES,
    SERVICE_SCHEMAS,
    read_table,
    read_shared,
    stream_table,
)
from tablecairn.sources.databases import assemble_catalog, connection, read_db_catalog, read_db_table
