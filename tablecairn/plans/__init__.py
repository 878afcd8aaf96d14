"""Jobs: each reads its tables from a folder of Parquet files and returns a DataFrame.

Every job has the signature ``job(spark, base_dir, ...)``. A ``.sql`` file
beside a job's module, named after the job, states the same result in plain
SQL over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of job ``name`` (for DuckDB over the raw tables)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
