"""Exact deduplication as a stateful stream of digests.

Documents pass a stream that keeps, per digest of the normalised text and
without expiry, the identifier and the address of the row that stays and the
number of copies.  The state lives in RocksDB, on disk and in the checkpoint,
so its size is not bound by memory and a restarted stream goes on where it
stopped.  Texts never enter the stream: a digest that was hit sends its rows
back to their addresses, where the full bytes are compared.

Copies are counted map-side before each shuffle, so a text that makes up a
third of all rows costs no more than another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm import frames
from hoopcast.llm.frames import FILE, ROW

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else every partition reserves space for logs
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def keeper() -> list[Column]:
    """Of a group of rows: the one that stays, and how many there are."""
    return [F.max(F.struct("doc_id", FILE, ROW)).alias("keeper"), F.count(F.lit(1)).alias("copies")]


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def stream_digests(spark: SparkSession, landed: str, state: str, files_per_batch: int = 10_000) -> DataFrame:
    """Run the digests in the files under ``landed`` through the stream kept in ``state``.

    Calling it again after more files have landed takes up only those.  Returns
    per digest ``keeper`` (doc_id and address of the row that stays: the
    largest doc_id, then address) and ``copies``.
    """
    schema = spark.read.parquet(landed).schema
    groups = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landed)
              .groupBy("digest").agg(*keeper()))

    def record(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/changes/batch={batch}")

    with _settings(spark, STATE_SETTINGS):
        query = (groups.writeStream.outputMode("update").foreachBatch(record)
                 .option("checkpointLocation", f"{state}/stream").trigger(availableNow=True).start())
        query.awaitTermination()
    changes = spark.read.schema(groups.schema).parquet(f"{state}/changes/batch=*")
    return changes.groupBy("digest").agg(F.max_by("keeper", "copies").alias("keeper"), F.max("copies").alias("copies"))


def copies(docs: DataFrame, work: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: its digest, its group's keeper and size, and whether it stays.

    Columns: doc_id, the row's address, digest, keep_id, group_size, kept.  Of
    equal texts the row with the largest ``doc_id`` stays (a null one is the
    smallest; rows that repeat it: the last by address).  ``docs`` must have
    row addresses, see ``frames.on_files``.  No rows give no rows.
    """
    spark, text = docs.sparkSession, normalised(F.col("text"))
    landed = frames.saved(frames.located(docs, "doc_id", digest(text).alias("digest")), f"{work}/digests")
    if landed.isEmpty():
        return landed.selectExpr("*", "doc_id keep_id", "1L group_size", "true kept")
    groups = frames.saved(stream_digests(spark, f"{work}/digests", work), f"{work}/groups")

    def fetched(digests: DataFrame) -> DataFrame:
        """The rows under these digests with their full normalised text."""
        rows = landed.join(digests, "digest", "left_semi")
        return frames.at(frames.located(docs, "doc_id", text.alias("same")), rows).withColumn("digest", digest(F.col("same")))

    counted = fetched(groups.where("copies > 1").select("digest")).groupBy("digest", "same").count()
    unequal = frames.saved(counted.groupBy("digest").count().where("count > 1").select("digest"), f"{work}/unequal")
    found = landed.join(groups, "digest")
    if not unequal.isEmpty():
        rows = fetched(unequal)
        exact = rows.groupBy("digest", "same").agg(*keeper())
        found = (found.join(unequal, "digest", "left_anti")
                 .unionByName(rows.join(exact, ["digest", "same"]).select(found.columns)))
    return found.select("doc_id", FILE, ROW, "digest", F.col("keeper.doc_id").alias("keep_id"),
                        F.col("copies").alias("group_size"),
                        (F.struct("doc_id", FILE, ROW) == F.col("keeper")).alias("kept"))


def deduplicate(docs: DataFrame, work: str) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    docs = frames.on_files(docs, work)
    return frames.without(docs, copies(docs, work).where("not kept"))
