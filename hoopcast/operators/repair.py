"""Repairing a store: one id for each game, and its result if any page or id has one.

Loads only insert, so a store can hold a game under several ids, a result under
one of them only, or no result although a page had it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.schemas import KEY, SCORE_FIELDS
from hoopcast.sources.tables import materialize

TOTALS_FIRST = ["hscore", "ascore", *[f for f in SCORE_FIELDS if f not in ("hscore", "ascore")]]


@dataclass
class Repaired:
    """The repaired tables, and ``report``: one row per game with what was done to it."""

    games: DataFrame
    scores: DataFrame
    predictions: DataFrame
    report: DataFrame


def repair(results: DataFrame, games: DataFrame, scores: DataFrame, predictions: DataFrame,
           loaded_at: Column) -> Repaired:
    """Merge the ids of each (game_date, home, away) into the lowest, and fill in missing results.

    Of a game's stored results the one loaded last stays (a null ``loaded_at`` is
    the earliest; then the higher totals).  A game without any takes the last of
    ``results``, valid rows of results pages, stamped ``loaded_at``.  Each distinct
    forecast stays once.  Scores and forecasts of ids that are in no game stay as
    they are.  Repairing a repaired store changes nothing.
    """
    merged = materialize(games.groupBy(*KEY).agg(F.min(F.struct("game_id", "loaded_at")).alias("first"),
                                                 (F.count_distinct("game_id") - 1).alias("merged_ids")))
    kept = merged.select(F.col("first.game_id").alias("game_id"), *KEY, F.col("first.loaded_at").alias("loaded_at"), "merged_ids")
    renamed = games.join(kept.select(F.col("game_id").alias("kept_id"), *KEY), KEY).select("game_id", "kept_id").distinct()

    stored = (scores.join(renamed, "game_id").groupBy(F.col("kept_id").alias("game_id"))
              .agg(F.max(F.struct("loaded_at", *TOTALS_FIRST)).alias("own")).withColumn("score_from", F.lit("store")))
    without = kept.join(stored, "game_id", "left_anti").select("game_id", *KEY)
    landed = (results.join(without, KEY).groupBy("game_id")
              .agg(F.max(F.struct("fetched_at", "page_id", "row_no", *TOTALS_FIRST)).alias("last"))
              .select("game_id", F.struct(loaded_at.alias("loaded_at"),
                                          *[F.col(f"last.{f}").alias(f) for f in TOTALS_FIRST]).alias("own"),
                      F.lit("page").alias("score_from")))
    found = materialize(stored.unionByName(landed))

    forecasts = materialize(predictions.join(renamed, "game_id")
                            .select(F.col("kept_id").alias("game_id"), "run_date", "win_pred").distinct())
    alone = lambda rows: rows.join(renamed, "game_id", "left_anti")
    repaired_scores = found.join(kept.select("game_id", *KEY), "game_id").select("game_id", *KEY, "own.*")
    counted = forecasts.groupBy("game_id").agg(F.count(F.lit(1)).alias("forecasts"))
    report = (kept.join(found, "game_id", "left").join(counted, "game_id", "left")
              .select("game_id", *KEY, "merged_ids", "own.hscore", "own.ascore", "score_from",
                      F.coalesce("forecasts", F.lit(0)).cast("long").alias("forecasts")))
    return Repaired(kept.drop("merged_ids"), repaired_scores.unionByName(alone(scores)),
                    forecasts.unionByName(alone(predictions).select(forecasts.columns)), report)
