"""Opening a folder of stored tables (``<name>.parquet`` per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hoopcast import schemas, session
from hoopcast.sources.tables import TableStore, scan_table


class Tables:
    """Typed, schema-checked reads of the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = session.prepare(spark)
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """The table, its schema checked on first use (the folder is read-only)."""
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.path(name), schemas.TABLES[name])
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)

    def store(self, label: str) -> TableStore:
        """A writable store seeded with these tables, in a fresh shared folder."""
        root = session.new_work_dir(self.spark, label)
        return TableStore(self.spark, f"{root}/store", seed=self.folder)

    def work_dir(self, label: str) -> str:
        return session.new_work_dir(self.spark, label)
