"""What the text operators share: work folders, row addresses, filtering by address.

A row of a frame read from files is addressed by its file, as the 64-bit hash
of the path, and its position in that file.  Addresses stay the same however
often Spark reads the rows, and they tell apart rows that repeat a ``doc_id``
or have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast import session
from hoopcast.operators.joins import bounded_broadcast

FILE, ROW = "row_file_", "row_index_"
"""Names of the address columns in the operators' own tables."""
ADDRESS_BYTES, BROADCAST_BYTES = 16, 32 << 20
"""Size of an address, and of all that are sent to every task."""


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table ``<folder>/<table>.parquet``, in a session prepared for the library's jobs."""
    return session.prepare(spark).read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back: computed once, safe from lost executors."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def on_files(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` itself if its rows have addresses, else a copy written to ``folder``.

    A frame that was read from files and at most filtered or projected since
    has them.  Write a join of several such frames yourself before passing it.
    """
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        return saved(docs, f"{folder}/rows")


def located(docs: DataFrame, *columns) -> DataFrame:
    """The ``columns`` and the row address of a frame that ``on_files`` returned."""
    meta = docs.metadataColumn("_metadata")
    return docs.select(*columns, F.xxhash64(meta["file_path"]).alias(FILE), meta["row_index"].alias(ROW))


def at(rows: DataFrame, addresses: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined with the row addresses in ``addresses``, without its other columns.

    The addresses are broadcast up to ``BROADCAST_BYTES`` (their number is
    checked), so wide rows stay where they are; beyond it both sides shuffle.
    """
    few = bounded_broadcast(addresses.select(FILE, ROW), BROADCAST_BYTES // ADDRESS_BYTES)
    return rows.join(few, [FILE, ROW], how)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with all its columns, less the rows at the addresses in ``dropped``."""
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc_")
    return at(located(docs, whole), dropped, "left_anti").select("doc_.*")


def texts(batch: pa.RecordBatch, column: str = "text", rows: int = 256) -> Iterator[tuple[int, list[str]]]:
    """The texts of ``batch`` in slices of ``rows``, each with its first row; null counts as empty."""
    values = batch.column(batch.schema.get_field_index(column))
    for start in range(0, len(values), rows):
        yield start, [t or "" for t in values.slice(start, rows).to_pylist()]
