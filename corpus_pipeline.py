"""From raw documents to packed training sequences, in five stages.

Toxic documents go; of equal and then of nearly equal texts one stays;
documents that hold a benchmark passage go; the rest is packed.  Each stage's
result is written before the next one reads it, so a lost executor costs at
most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast import session
from hoopcast.llm import decontamination, exact_dedup, frames, queries, simhash, toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.acceptable(docs, toxicity.learn(docs, frames.read(spark, folder, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.deduplicate(docs, session.new_work_dir(spark, "exact"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.deduplicate(docs, session.new_work_dir(spark, "simhash"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.clean(docs, frames.read(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return queries.packed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces that all stages make of the ``documents`` table in ``folder``."""
    docs, work = frames.read(spark, folder, "documents"), session.new_work_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = frames.saved(stage(spark, docs, folder), f"{work}/stage-{k}")
    return docs
