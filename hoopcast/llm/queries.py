"""The operators applied to a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast import session
from hoopcast.llm import (decontamination, exact_dedup, frames, language_id, learning, packing, passages, quality,
                          sharding, simhash, surrogates, token_files, toxicity, wordpieces)

SHARDS = [f"shard-{k:03d}" for k in range(128)]
END_ID = 1


def _held_out(predicted: DataFrame, folds: int, fold: int) -> DataFrame:
    """``held_out`` marks documents of the fold that was not learned from; those without a ``doc_id`` are not in it."""
    return predicted.withColumn("held_out", F.coalesce(learning.remainder(F.col("doc_id"), folds) == fold, F.lit(False)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from its text alone; every fourth document is held out from learning."""
    docs = frames.read(spark, folder, "documents")
    predicted = language_id.predict(docs, language_id.learn(docs, 4, 2))
    return _held_out(predicted, 4, 2).select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's slot and output shard."""
    docs = frames.read(spark, folder, "documents").select("doc_id")
    return sharding.place(docs, F.col("doc_id"), SHARDS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document and benchmark item that share a passage, with the passage's place and length in words."""
    return decontamination.overlaps(frames.read(spark, folder, "documents"), frames.read(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and tell where each one lies and its ids' checksum."""
    target = session.new_work_dir(spark, "tokens")
    token_files.write(frames.read(spark, folder, "documents"), target, wordpieces.vocabulary("word_bpe_49k.json"),
                      "dropped", END_ID)
    return token_files.documents(spark, target)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens, with each piece's checksum."""
    return packed(frames.read(spark, folder, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """``packing.pack`` for 2048-token sequences, its ids as a checksum."""
    pieces = packing.pack(docs, wordpieces.vocabulary("byte_bpe_50k.json"), "kept", END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; every fifth document is held out from learning."""
    docs = frames.read(spark, folder, "documents")
    network = toxicity.learn(docs, frames.read(spark, folder, "labels"), 5, 0)
    scored = _held_out(toxicity.predict(docs, network), 5, 0)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    work = session.new_work_dir(spark, "simhash")
    found = simhash.groups(frames.on_files(frames.read(spark, folder, "documents"), work), work)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' texts with personal data and secrets replaced by surrogates.

    The key comes from the environment variable SURROGATE_KEY; without it, a
    random one is drawn, so surrogates are consistent within this run only.
    """
    work = session.new_work_dir(spark, "surrogates")
    docs = frames.on_files(frames.read(spark, folder, "documents"), work)
    return surrogates.replace(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(32), work).select("doc_id", "text", "replaced")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality; every fourth document is held out from learning."""
    docs = frames.read(spark, folder, "documents")
    machine = quality.learn(docs, frames.read(spark, folder, "labels"), 4, 2)
    scored = _held_out(quality.predict(docs, machine), 4, 2)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts: the one that stays, the group's size, and the text's SHA-256."""
    work = session.new_work_dir(spark, "exact")
    found = exact_dedup.copies(frames.on_files(frames.read(spark, folder, "documents"), work), work)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, how many of them stand in passages that earlier documents have, and a digest of the rest."""
    found = passages.without_repeats(frames.read(spark, folder, "documents"), session.new_work_dir(spark, "passages"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
