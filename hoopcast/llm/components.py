"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest node it can see, first among its
larger neighbours, then among its smaller ones; the number of rounds grows
with the logarithm of the longest chain.  A round is two grouped minima and
two joins on the node, written to the work folder before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm import frames


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                          F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.*")


def _large_star(links: DataFrame) -> DataFrame:
    near = _both_ways(links)
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return near.where("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("b").agg(F.min("a").alias("m"))
    joined = links.join(least, "b")
    moved = joined.select(F.explode(F.array(F.struct(F.col("m").alias("a"), F.col("a").alias("b")),
                                            F.struct(F.col("m").alias("a"), F.col("b").alias("b")))).alias("e"))
    return moved.select("e.*").where("a < b")


def components(links: DataFrame, work: str, most_rounds: int = 100) -> DataFrame:
    """(node, root) for every node in ``links`` (a < b): its component's smallest node.

    Nodes without links have no row; no links give no rows.
    """
    stars, before = links, None
    for k in range(most_rounds):
        stars = frames.saved(_small_star(_large_star(stars)).distinct(), f"{work}/round-{k}")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                stars.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        before = now
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")
