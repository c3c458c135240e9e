"""Stored tables: typed scans, appends by column name, snapshot publishing.

The store is a set of append-only Parquet tables, one folder (or file) per
table.  :class:`TableStore` reads a table as the union of an optional
read-only seed (for example, tables shipped from another system) and the
folder it appends to, so loading on top of existing data never copies it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast import schemas


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return [(f.name, f.dataType.simpleString()) for f in a.fields] == \
            [(f.name, f.dataType.simpleString()) for f in b.fields]
    return a.simpleString() == b.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    """Raise :class:`SchemaMismatch` unless the columns and types agree exactly."""
    got = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = [n for n in want if n not in got]
    extra = [n for n in got if n not in want]
    wrong = [f"{n}: {got[n].simpleString()} (declared {want[n].simpleString()})"
             for n in want if n in got and not _same_type(got[n], want[n])]
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"{path}: missing {missing}, unexpected {extra}, mistyped {wrong}")


ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
"""URI schemes that PyArrow knows under another name."""


def arrow_file(uri: str) -> tuple[fs.FileSystem, str]:
    """PyArrow's file system for ``uri`` and the path there; ValueError if it has none."""
    scheme, colon, rest = uri.partition("://")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}{colon}{rest}")


def _footer_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's column names, or null where PyArrow cannot open it: its store may be one that only Spark reads."""
    for batch in batches:
        found = []
        for uri in batch.column(0).to_pylist():
            try:
                store, path = arrow_file(uri)
                found.append(pq.read_schema(path, filesystem=store).names)
            except (OSError, ValueError, NotImplementedError):
                found.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["path", "columns"])


def _lacking(spark: SparkSession, files: list[str], names: list[str]) -> str | None:
    """One of ``files`` whose footer lacks one of ``names``, if there is any.

    Tasks read the footers.  Those that only Spark can open are read by Spark,
    several at a time.
    """
    listed = spark.createDataFrame([(f,) for f in files], "path string").repartition(min(len(files), 64))
    footers = listed.mapInArrow(_footer_columns, "path string, columns array<string>")
    wanted = F.array(*[F.lit(n) for n in names])
    suspect = footers.where(F.col("columns").isNull() | (F.size(F.array_except(wanted, "columns")) > 0)).collect()
    for r in suspect:
        if r["columns"] is not None:
            return r["path"]
    with ThreadPoolExecutor(16) as readers:
        found = readers.map(lambda r: spark.read.parquet(r["path"]).columns, suspect)
        return next((r["path"] for r, columns in zip(suspect, found) if not set(names) <= set(columns)), None)


def check_files(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every file under ``path`` has the declared schema.

    The first footer tells of most mistakes.  Tasks then merge the footers of
    a folder, which shows columns of another type or name in any file, and
    look for files that lack a column, which a merge would fill with nulls.
    ``path`` may be in any store that Spark reads.
    """
    first = spark.read.parquet(path)
    check_schema(first.schema, schema, path)
    files = first.inputFiles()
    if len(files) < 2:
        return
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as error:
        if "MERGE" not in str(error).upper():
            raise
        raise SchemaMismatch(f"{path}: files of different types") from error
    check_schema(merged, schema, path)
    if short := _lacking(spark, files, schema.names):
        raise SchemaMismatch(f"{short}: a column is missing")


def scan_table(spark: SparkSession, path: str | list[str],
               schema: T.StructType) -> DataFrame:
    """Read Parquet with its declared schema, failing on a mismatch.

    Every file's columns and types are compared with the declared ones before
    any row is read, so a table that departs from them makes the read fail
    instead of being coerced.  Folders this library appends to are always
    written with the declared schema.
    """
    paths = [path] if isinstance(path, str) else list(path)
    for p in paths:
        check_files(spark, p, schema)
    return spark.read.schema(schema).parquet(*paths)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    if fs.isFile(hadoop_path):
        return True
    statuses = fs.listStatus(hadoop_path)
    return any(s.getPath().getName().endswith(".parquet") for s in statuses)


ROWS_PER_FILE = 2_000_000
"""Target rows per appended file when the caller knows the row count."""


def _sized(df: DataFrame, rows: int | None) -> DataFrame:
    if rows is None:
        return df
    return df.coalesce(max(1, math.ceil(rows / ROWS_PER_FILE)))


def append_table(df: DataFrame, path: str, schema: T.StructType,
                 rows: int | None = None) -> None:
    """Append rows to a Parquet table by column name, creating it if missing.

    Columns are matched by name and cast to the declared types; columns the
    table does not have are dropped.  Appending the same rows twice stores
    them twice; callers anti-join first when a load must be idempotent.
    Given the row count, the delta is written as few files of a bounded
    size, so nightly appends do not leave the table in many tiny files.
    """
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    _sized(df.select(*columns), rows).write.mode("append").parquet(path)


def publish(df: DataFrame, path: str, fmt: str = "parquet", rows: int | None = None) -> None:
    """Replace the snapshot at ``path`` (and only there) with ``df``."""
    _sized(df, rows).write.mode("overwrite").format(fmt).save(path)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared folder.

    The result no longer depends on its lineage: reading tables that are
    appended to later cannot change it, and a lost executor recomputes
    nothing.  The eager checkpoint computes and writes in one job.
    """
    return df.checkpoint(eager=True)


class TableStore:
    """Append-only tables under ``root``, optionally layered on a read-only seed.

    ``seed`` is a folder holding ``<name>.parquet`` for each table; reads
    return the seed's rows plus everything appended under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self._seed_paths: dict[str, str | None] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def seed_path(self, name: str) -> str | None:
        if self.seed is None:
            return None
        return os.path.join(self.seed, f"{name}.parquet")

    def _checked_seed(self, name: str) -> str | None:
        """The seed path of ``name`` if it exists, its schema checked once.

        The seed is read-only, so one check per store is enough.
        """
        if name not in self._seed_paths:
            seed = self.seed_path(name)
            if seed is not None and table_exists(self.spark, seed):
                check_files(self.spark, seed, schemas.TABLES[name])
            else:
                seed = None
            self._seed_paths[name] = seed
        return self._seed_paths[name]

    def read(self, name: str) -> DataFrame:
        """The table's rows with its declared schema (empty if it has none yet).

        Rows appended here were cast to the declared schema when written, so
        only the seed is checked against it.
        """
        schema = schemas.TABLES[name]
        paths = [p for p in (self._checked_seed(name),) if p is not None]
        if table_exists(self.spark, self.path(name)):
            paths.append(self.path(name))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def given(self, name: str) -> DataFrame:
        """The seed's rows."""
        schema, path = schemas.TABLES[name], self._checked_seed(name)
        return self.spark.createDataFrame([], schema) if path is None else self.spark.read.schema(schema).parquet(path)

    def appended(self, name: str) -> DataFrame:
        """The rows stored on top of the seed."""
        schema = schemas.TABLES[name]
        if not table_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def append(self, name: str, df: DataFrame, rows: int | None = None) -> None:
        append_table(df, self.path(name), schemas.TABLES[name], rows)
