"""Numbering rows 1, 2, 3, ... across a whole table without one task.

A plain ``row_number()`` over an unpartitioned window moves every row into
a single task.  Two ways avoid that:

* :func:`numbered` groups rows into ordered buckets (a key that never
  decreases along the sort order, such as the UTC day of a tip-off or
  ``game_id`` divided by a width); one small aggregate counts each bucket,
  a running sum gives each bucket's offset, and rows are numbered within
  their bucket.  It is cheap and suits bounded inputs such as one night's
  new games, but a bucket holding a large share of the rows is one task.
* :func:`ranked` range-partitions on the sort order itself, so partitions
  are balanced by sampling whatever the distribution of buckets, then
  counts each partition and numbers within it.  Use it for whole tables.

In both, the only single-task step works on one row per bucket or
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.operators.joins import bounded_broadcast
from hoopcast.sources.tables import materialize


def numbered(df: DataFrame, bucket: Column, order: list[Column], name: str = "position",
             start: Column | int = 1) -> DataFrame:
    """``df`` plus ``name``: the gap-free rank in ``order``, from ``start``.

    ``bucket`` must not decrease along ``order``; ``order`` must be total
    for the numbers to be repeatable.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0))
                            .alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (keyed.join(bounded_broadcast(offsets), "_bucket")
            .withColumn(name, (start_col + F.col("_offset") + within - 1))
            .drop("_bucket", "_offset"))


ROWS_PER_RANGE = 100_000
"""Target rows per range partition of :func:`ranked`."""


def ranked(df: DataFrame, order: list[Column], name: str = "position",
           start: Column | int = 1) -> DataFrame:
    """``df`` plus ``name``: the gap-free rank in the total ``order``.

    Rows are range-partitioned on ``order``, materialised once with their
    partition number (so the counts and the numbering see the same
    partitioning), counted per partition and numbered within it.
    """
    rows = df.count()
    parts = max(1, -(-rows // ROWS_PER_RANGE))
    split = materialize(df.repartitionByRange(parts, *order)
                        .withColumn("_part", F.spark_partition_id()))
    counts = split.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0))
                            .alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (split.join(F.broadcast(offsets), "_part")
            .withColumn(name, (start_col + F.col("_offset") + within - 1))
            .drop("_part", "_offset"))


def id_bucket(col: str, width: int = 1 << 16) -> Column:
    """A bucket key for numbering by an integer id: ``floor(id / width)``."""
    return F.floor(F.col(col) / width)
