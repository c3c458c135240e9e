"""The two published reports and the steps behind them.

*Forecast board*: the newest forecast of every upcoming game, in display
form.  *Accuracy report*: the hit rate of the newest forecast of each
scored game over the most recent 50, 100 and 200 games, where "most
recent" means the highest ``game_id`` (insertion order, not game time).

"Newest per game" is a grouped ``max`` over a struct of the ordering keys,
which Spark aggregates partially before the shuffle, so a game with very
many versions never has them all in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.functions import cells as C
from hoopcast.functions import formats as FMT
from hoopcast.functions import labels as LB
from hoopcast.functions.time import as_instant, format_game_time, local_day, to_day
from hoopcast.operators.forecast import upcoming
from hoopcast.operators.ranking import id_bucket, numbered
from hoopcast.sources.tables import materialize

HORIZONS = [50, 100, 200]
"""Trailing horizons of the accuracy report, in games."""

RECENT_OUTCOMES = 1000
"""How many of the most recent scored games the accuracy report reads."""


def predictions_with_games(predictions: DataFrame, games: DataFrame) -> DataFrame:
    """Every forecast version joined to its game (inner join on game_id)."""
    return predictions.join(games.select("game_id", "game_date", "home", "away"), "game_id") \
        .select("game_id", "run_date", "win_pred", "game_date", "home", "away")


def latest_prediction(predictions: DataFrame, games: DataFrame, as_of: str) -> DataFrame:
    """The newest forecast of each upcoming game (latest run_date, then higher win_pred).

    Games are filtered to upcoming ones before the join, so old versions
    are never ranked.
    """
    joined = predictions_with_games(predictions, upcoming(games, as_of))
    best = (joined.groupBy("game_id")
            .agg(F.max(F.struct("run_date", "win_pred", "game_date", "home", "away"))
                 .alias("b")))
    return best.select("game_id", "b.run_date", to_day(F.col("b.run_date")).alias("run_day"),
                       "b.game_date", "b.home", "b.away", "b.win_pred")


def board_order(latest: DataFrame) -> DataFrame:
    """``latest`` with ``position``: rank by game_id ascending, from 1."""
    ranked = numbered(latest, id_bucket("game_id"), [F.col("game_id")])
    return ranked.withColumn("position", F.col("position").cast("int"))


def forecast_board(predictions: DataFrame, games: DataFrame, as_of: str) -> DataFrame:
    """The board: position, game_id, local tip-off text, trimmed names, percentage."""
    latest = latest_prediction(predictions, games, as_of)
    kept = latest.where(local_day(F.col("game_date")) >= to_day(as_instant(as_of)))
    ranked = board_order(kept)
    return ranked.select(
        "position", "game_id",
        format_game_time(F.col("game_date")).alias("game_date"),
        C.trim_unicode(F.col("home")).alias("home"),
        C.trim_unicode(F.col("away")).alias("away"),
        FMT.format_probability(F.col("win_pred")).alias("win_pred"))


OUTCOME_COLUMNS = ["predict_date", "game_date", "game_id", "home", "hscore", "ascore",
                   "away", "win_pred", "game_result", "predicted_winner",
                   "correct_prediction"]


def prediction_outcomes(games: DataFrame, predictions: DataFrame,
                        scores: DataFrame) -> DataFrame:
    """Every forecast version of a scored game with the result and whether it was right."""
    g = games.select("game_id", "game_date", "home", "away")
    p = predictions.select("game_id", F.col("run_date").alias("predict_date"), "win_pred")
    s = scores.select("game_id", "hscore", "ascore")
    joined = g.join(p, "game_id").join(s, "game_id")
    result = LB.home_win(F.col("hscore"), F.col("ascore"))
    predicted = LB.predicted_winner(F.col("win_pred"))
    return joined.select(
        "predict_date", "game_date", "game_id", "home", "hscore", "ascore", "away",
        "win_pred", result.alias("game_result"), predicted.alias("predicted_winner"),
        LB.correct(predicted, result).alias("correct_prediction"))


def latest_outcome(games: DataFrame, predictions: DataFrame, scores: DataFrame,
                   pregame_only: bool = False) -> DataFrame:
    """One row per scored game: its newest forecast (then higher win_pred, hscore, ascore).

    Forecast versions and score rows are each reduced to one per game before
    they meet, so a game with many of both costs no more than their number.
    With ``pregame_only`` forecasts made at or after tip-off are dropped first.
    """
    if pregame_only:
        predictions = (predictions.join(games.select("game_id", "game_date"), "game_id")
                       .where(F.col("run_date") < F.col("game_date")))
    newest = predictions.groupBy("game_id").agg(F.max(F.struct("run_date", "win_pred")).alias("b"))
    result = scores.groupBy("game_id").agg(F.max(F.struct("hscore", "ascore")).alias("b"))
    return prediction_outcomes(games, newest.select("game_id", "b.*"), result.select("game_id", "b.*"))


def recent_outcomes(latest: DataFrame, n: int = RECENT_OUTCOMES) -> DataFrame:
    """The ``n`` outcomes with the highest game_id, with ``position`` from 1."""
    top = latest.orderBy(F.col("game_id").desc()).limit(n)
    position = F.row_number().over(Window.orderBy(F.col("game_id").desc())).cast("int")
    return top.select(position.alias("position"), "game_id", "game_date", "win_pred",
                      "game_result", "predicted_winner", "correct_prediction")


def trailing_accuracy(recent: DataFrame, horizons=tuple(HORIZONS), by=()) -> DataFrame:
    """Per horizon N: hits among positions 1..N+1, hits / N, and the exact share of 1..N.

    The N+1 cut reproduces the inclusive slice of the original report, so
    51 right of 51 reads as 102%; ``exact_accuracy`` is the true share.
    ``by`` names columns that tell several reports apart.
    """
    aggs = []
    for n in horizons:
        aggs.append(F.sum(F.when(F.col("position") <= n + 1, F.col("correct_prediction")))
                    .alias(f"hits_{n}"))
        aggs.append(F.avg(F.when(F.col("position") <= n, F.col("correct_prediction"))
                          .cast("double")).alias(f"exact_{n}"))
    totals = recent.groupBy(*by).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f"Last {n} Games").alias("description"),
                 F.lit(n).cast("int").alias("game_count"),
                 F.coalesce(F.col(f"hits_{n}"), F.lit(0)).cast("long").alias("hits"),
                 F.col(f"exact_{n}").alias("exact_accuracy"))
        for n in horizons])).alias("r")
    out = totals.select(*by, rows).select(*by, "r.*")
    return out.select(*by, "description", "game_count", "hits",
                      (F.col("hits") / F.col("game_count")).alias("accuracy"),
                      "exact_accuracy")


def format_accuracy(trailing: DataFrame) -> DataFrame:
    """``trailing`` with ``accuracy_text``: whole percent, half to even."""
    return trailing.withColumn("accuracy_text", FMT.format_accuracy(F.col("accuracy")))


def recent_outcome_ids(games: DataFrame, predictions: DataFrame, scores: DataFrame,
                       n: int = RECENT_OUTCOMES, pregame_only: bool = False) -> DataFrame:
    """The ``n`` highest ids of games with a score and a (pre-game) forecast.

    Only id columns are joined, each made distinct before its shuffle, so
    the report never pairs every forecast version with every score.
    """
    if pregame_only:
        forecast_ids = predictions.select("game_id", "run_date") \
            .join(games.select("game_id", "game_date"), "game_id") \
            .where(F.col("run_date") < F.col("game_date")).select("game_id")
    else:
        forecast_ids = predictions.select("game_id")
    ids = (games.select("game_id").distinct()
           .join(forecast_ids.distinct(), "game_id", "left_semi")
           .join(scores.select("game_id").distinct(), "game_id", "left_semi"))
    return ids.orderBy(F.col("game_id").desc()).limit(n)


def recent_from_tables(games: DataFrame, predictions: DataFrame, scores: DataFrame,
                       n: int = RECENT_OUTCOMES, pregame_only: bool = False) -> DataFrame:
    """:func:`recent_outcomes` straight from the tables.

    The ``n`` games are picked from id columns first (at most ``n`` rows,
    broadcast); only their forecasts and scores are joined in full.
    """
    ids = F.broadcast(recent_outcome_ids(games, predictions, scores, n, pregame_only))
    latest = latest_outcome(games.join(ids, "game_id", "left_semi"),
                            predictions.join(ids, "game_id", "left_semi"),
                            scores.join(ids, "game_id", "left_semi"), pregame_only)
    return recent_outcomes(latest, n)


def accuracy_report(games: DataFrame, predictions: DataFrame, scores: DataFrame,
                    pregame_only: bool = False) -> DataFrame:
    """description, game_count, accuracy (display text), exact_accuracy."""
    recent = recent_from_tables(games, predictions, scores, pregame_only=pregame_only)
    trailing = trailing_accuracy(recent)
    return trailing.select("description", "game_count",
                           FMT.format_accuracy(F.col("accuracy")).alias("accuracy"),
                           "exact_accuracy")


BLOCK_DAYS = 32
"""Days over which :func:`accuracy_history` follows a game before its place is decided anew."""


def _highest(rows: DataFrame, by: str, n: int) -> DataFrame:
    """The ``n`` rows with the highest game_id per value of ``by``, with their position from 1."""
    order = Window.partitionBy(by).orderBy(F.col("game_id").desc())
    return rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)


def _reported_games(since: DataFrame, first: Column, last: Column, n: int, block_days: int) -> DataFrame:
    """(day, game_id, position): the ``n`` highest ids of the games known by each day from ``first`` to ``last``.

    ``since`` has each game and the day it became known.  Days are taken in
    blocks: only the ``n`` highest ids of all earlier blocks go on into one,
    so a game is repeated for the days of a block, not for all later days.
    """
    block = F.floor(F.datediff("since", first) / block_days)
    known = materialize(_highest(since.where(F.col("since") <= last), "since", n)
                        .select("game_id", "since", block.alias("block")))
    final = F.floor(F.datediff(last, first) / block_days)
    later = (_highest(known, "block", n).where(F.col("block") < final)
             .select("game_id", F.explode(F.sequence(F.col("block") + 1, final)).alias("block")))
    start = F.date_add(first, (F.col("block") * block_days).cast("int"))
    carried = _highest(later, "block", n).select("game_id", start.alias("since"), "block")
    end = F.least(last, F.date_add(start, block_days - 1))
    days = known.unionByName(carried).select("game_id", F.explode(F.sequence("since", end)).alias("day"))
    return _highest(days, "day", n)


def accuracy_history(games: DataFrame, predictions: DataFrame, scores: DataFrame,
                     block_days: int = BLOCK_DAYS) -> DataFrame:
    """The accuracy report as it stood at the end of every day since the first forecast.

    A day's report knows the forecasts run and the scores loaded by that day
    (a score without a load stamp was always there).  A game can enter a
    report only if it is among the highest ids that became known on its own
    day, so at most that many games per day are followed, however many are
    stored; what meets the days is bound by the calendar.
    """
    longest = max(HORIZONS) + 1
    always = F.lit("0001-01-01").cast("date")
    forecasts = (predictions.groupBy("game_id", F.to_date("run_date").alias("known"))
                 .agg(F.max(F.struct("run_date", "win_pred")).alias("forecast")))
    results = (scores.groupBy("game_id", F.coalesce(F.to_date("loaded_at"), always).alias("known"))
               .agg(F.max(F.struct("hscore", "ascore")).alias("result")))
    first, last = predictions.agg(F.to_date(F.min("run_date")), F.to_date(F.max("run_date"))).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")

    since = (forecasts.groupBy("game_id").agg(F.min("known").alias("forecast_on"))
             .join(results.groupBy("game_id").agg(F.min("known").alias("scored_on")), "game_id")
             .join(games.select("game_id"), "game_id", "left_semi")
             .select("game_id", F.greatest("forecast_on", "scored_on").alias("since")))
    reported = materialize(_reported_games(since, first, last, longest, block_days))

    def as_known(rows: DataFrame, versions: DataFrame, value: str) -> DataFrame:
        """``rows`` with the greatest ``value`` that was known on their day."""
        return (rows.join(versions, "game_id").where(F.col("known") <= F.col("day"))
                .groupBy(*rows.columns).agg(F.max(value).alias(value)))

    outcomes = as_known(as_known(reported, forecasts, "forecast"), results, "result")
    right = LB.correct(LB.predicted_winner(F.col("forecast.win_pred")),
                       LB.home_win(F.col("result.hscore"), F.col("result.ascore")))
    days = predictions.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    recent = days.join(outcomes.select("day", "position", right.alias("correct_prediction")), "day", "left")
    trailing = trailing_accuracy(recent, by=("day",))
    return trailing.select("day", "description", "game_count",
                           FMT.format_accuracy(F.col("accuracy")).alias("accuracy"), "exact_accuracy")


CALIBRATION_BUCKETS = 10
"""Equal-width probability buckets of the calibration table."""


def forecast_calibration(latest: DataFrame, buckets: int = CALIBRATION_BUCKETS) -> DataFrame:
    """Newest forecasts of scored games bucketed by probability.

    Per bucket ``[low, high)`` (the last one includes 1): the number of
    games, the mean forecast and the observed home-win share.  A calibrated
    model has the two close in every bucket.
    """
    bucket = F.least(F.floor(F.col("win_pred") * buckets), F.lit(buckets - 1)).cast("int")
    rows = latest.where(F.col("win_pred").isNotNull()).withColumn("bucket", bucket)
    return (rows.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.avg("win_pred").alias("mean_forecast"),
                 F.avg(F.col("game_result").cast("double")).alias("home_win_share"))
            .select("bucket", (F.col("bucket") / buckets).alias("low"),
                    ((F.col("bucket") + 1) / buckets).alias("high"),
                    "games", "mean_forecast", "home_win_share"))
