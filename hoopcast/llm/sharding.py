"""Stable placement of documents on shards through a permutation-filled table.

Every shard ranks the slots of a prime-sized table by a permutation of its
own and, turn by turn, claims its best free slot.  All shards so hold equal
shares, and when a shard is added or removed few other slots change hands.
A row's slot is the hash of its key modulo the table size; the table is
broadcast, so a placement is one lookup and moves no data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537
"""Table size: a prime, many times the number of shards; also the bound of what is broadcast."""


def fill(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (as its index in ``shards``) that holds each slot."""
    def rank(name: str, part: str, below: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{part}:{name}".encode()).digest()[:8], "big") % below

    if not 0 < len(shards) <= slots:
        raise ValueError(f"{len(shards)} shards do not fit {slots} slots")
    at = [rank(name, "offset", slots) for name in shards]
    skip = [1 + rank(name, "skip", slots - 1) for name in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def lookup(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The table as (slot, shard)."""
    held = F.split(F.lit(",".join(map(str, fill(shards, slots)))), ",").cast("array<int>")
    return spark.range(1).select(F.posexplode(held).alias("slot", "at")).select(
        "slot", F.element_at(F.array(*map(F.lit, shards)), F.col("at") + 1).alias("shard"))


def place(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``; equal keys share a shard, null keys go by an empty one.

    A column of ``rows`` with one of these names is replaced.
    """
    kept = rows.drop("slot", "shard")
    placed = kept.withColumn("slot", F.pmod(F.xxhash64(F.coalesce(key.cast("string"), F.lit(""))), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(lookup(rows.sparkSession, shards, slots)), "slot").select(
        *[F.col(f"`{c}`") for c in kept.columns], "slot", "shard")
