"""tablecairn: Spark jobs that catalog, profile and annotate relational sources
and answer tables of plain-language questions with generated Spark SQL.

Every public operator takes DataFrames and returns a DataFrame; the job
functions in :mod:`tablecairn.plans` read Parquet tables from a folder and
wire the operators together.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
