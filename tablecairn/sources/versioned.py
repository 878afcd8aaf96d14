"""Tables that many runs share: each change is a new version, and none is lost when two are made at a time."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A Parquet table under ``path`` on any file system that Spark writes to.

    Version n is the file ``log/n``, which lists the folders that hold its rows.
    A writer prepares its folder first and then moves a finished file to the next
    number. The move fails if the number is taken; the change is then made anew on
    what the other writer left. Old versions stay readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        log = self._hadoop.Path(f"{self.path}/log")
        self._files = self._hadoop.FileContext.getFileContext(log.toUri(), spark._jsc.hadoopConfiguration())
        self._system = log.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(log)

    def version(self) -> int:
        """The newest version; 0 before anything is written."""
        names = [status.getPath().getName() for status in self._system.listStatus(self._hadoop.Path(f"{self.path}/log"))]
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _folders(self, version: int) -> list[str]:
        if not version:
            return []
        return json.loads(self.spark.read.text(f"{self.path}/log/{version}", wholetext=True).first().value)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows of a version, by default the newest; None before anything is written."""
        folders = self._folders(self.version() if version is None else version)
        return self.spark.read.parquet(*(f"{self.path}/rows/{folder}" for folder in folders)) if folders else None

    def _commit(self, version: int, folders: list[str]) -> bool:
        draft = self._hadoop.Path(f"{self.path}/log/.{uuid.uuid4().hex}")
        stream = self._system.create(draft)
        stream.write(json.dumps(folders).encode())
        stream.close()
        options = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            self._files.rename(draft, self._hadoop.Path(f"{self.path}/log/{version}"), options)
            return True
        except Exception as error:
            self._system.delete(draft, False)
            if "FileAlreadyExists" in str(error):
                return False
            raise

    def change(self, make: Callable[[DataFrame | None], DataFrame | None], append: bool = False) -> int:
        """Write what ``make`` gives for the newest rows, in their place or with ``append`` beside them.

        ``make`` is called again if another writer comes first. Where it gives None, nothing changes. Returns the
        newest version.
        """
        while True:
            version = self.version()
            folders, rows = self._folders(version), make(self.read(version))
            if rows is None:
                return version
            folder = uuid.uuid4().hex
            rows.write.parquet(f"{self.path}/rows/{folder}")
            if self._commit(version + 1, [*folders, folder] if append else [folder]):
                return version + 1
