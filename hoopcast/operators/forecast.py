"""Forecasting upcoming games from stored results.

:func:`prepare` builds everything one model run needs: the training rows
(the latest window of distinct results, or all of them), the team
statistics over those rows, and the fitted stack.  :func:`forecast` scores
the target games with it and stamps every forecast of the run with the
same instant, ``as_of``; the clock is never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.time import as_instant, to_day
from hoopcast.operators import features as FT
from hoopcast.operators import model as M
from hoopcast.operators.joins import fits_broadcast
from hoopcast.sources.tables import materialize

FORECAST_COLUMNS = ["run_date", "game_id", "game_date", "home", "away", "win_pred"]


def upcoming(games: DataFrame, as_of: str) -> DataFrame:
    """Games whose UTC date is on or after as_of's, including those already played."""
    return games.where(to_day(F.col("game_date")) >= to_day(as_instant(as_of)))


@dataclass
class ModelRun:
    stats: DataFrame
    train: DataFrame
    forecaster: M.Forecaster
    small_stats: bool = True


def prepare(scores: DataFrame, window_rows: int | None = FT.WINDOW_ROWS) -> ModelRun:
    """Training window, team statistics and fitted stack over ``scores``.

    With ``window_rows=None`` every distinct stored result is used.  Features
    depend only on who met whom, so results are then reduced once to a row
    per pairing and winner, which is trained on with its games as weight.
    """
    history = FT.distinct_rows(scores)
    if window_rows is None:
        pairs = materialize(FT.pairings(history))
        stats = materialize(FT.paired_stats(pairs))
        small = fits_broadcast(stats)
        train = FT.with_features(pairs.withColumn("weight", F.col("games").cast("double")), stats, small)
        return ModelRun(stats, train, M.fit(train, weight_col="weight"), small)
    window = materialize(FT.training_window(history, window_rows))
    stats = materialize(FT.team_stats(window))
    small = fits_broadcast(stats)
    train = FT.training_matrix(window, stats, small)
    return ModelRun(stats, train, M.fit(train), small)


def score(run: ModelRun, targets: DataFrame, as_of: str) -> DataFrame:
    """Forecast rows for ``targets`` (game_id, game_date, home, away)."""
    rows = FT.scoring_matrix(targets.select("game_id", "game_date", "home", "away"),
                             run.stats, run.small_stats)
    scored = run.forecaster.predict(rows)
    return scored.select(as_instant(as_of).alias("run_date"), "game_id", "game_date",
                         "home", "away", "win_pred")


def forecast(scores: DataFrame, targets: DataFrame, as_of: str,
             window_rows: int | None = FT.WINDOW_ROWS) -> DataFrame:
    """Fit on ``scores`` and give each target game its home-win probability."""
    return score(prepare(scores, window_rows), targets, as_of)
