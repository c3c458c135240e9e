"""Forecasts for many leagues, each from its own latest results.

Leagues are not stored; they follow from who met whom.  Two teams belong to
one league if a chain of meetings joins them, so the leagues are the connected
components of the meetings.  One window over all results would leave each of
many leagues few rows, so every league has a window and a model of its own.

Meetings are reduced to distinct pairs of teams before anything else, a window
keeps at most its own size of rows per league in each partition before the
shuffle, and every model is fitted in its own task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.operators import backtest as BT
from hoopcast.operators import features as FT
from hoopcast.operators.joins import bounded_broadcast
from hoopcast.sources.tables import materialize


def _seen_from_both(pairs: DataFrame) -> DataFrame:
    """Each pair once per team: (team, other)."""
    ends = F.array(F.struct(F.col("home").alias("team"), F.col("away").alias("other")),
                   F.struct(F.col("away").alias("team"), F.col("home").alias("other")))
    return pairs.select(F.explode(ends).alias("e")).select("e.*").distinct()


def team_leagues(*tables: DataFrame) -> DataFrame:
    """(team, league) of every team in ``tables`` (home, away); a league is named by its first team.

    Every team starts with its own name and takes the least name among its
    opponents and itself, then the name which that one has taken.  The second
    step doubles the reach of a name each time, so long chains settle soon.
    Names are compared exactly, in code point order; a null name is no team.
    """
    pairs = reduce(DataFrame.unionByName, [t.select("home", "away") for t in tables]).distinct()
    one_sided = pairs.select(F.coalesce("home", "away").alias("home"), F.coalesce("away", "home").alias("away"))
    meetings = materialize(_seen_from_both(one_sided.where("home is not null")))
    named = meetings.groupBy("team").agg(F.least(F.col("team"), F.min("other")).alias("league"))
    while True:
        named = materialize(named)
        near = (meetings.join(named.select(F.col("team").alias("other"), "league"), "other")
                .groupBy("team").agg(F.min("league").alias("near")))
        least = named.join(near, "team").select("team", "league", F.least("league", "near").alias("least"))
        further = named.select(F.col("team").alias("least"), F.col("league").alias("jump"))
        found = materialize(least.join(further, "least").select(
            "team", F.least("least", "jump").alias("league"), (F.least("least", "jump") < F.col("league")).alias("moved")))
        named = found.select("team", "league")
        if found.where("moved").isEmpty():
            return named


def with_league(rows: DataFrame, leagues: DataFrame) -> DataFrame:
    """``rows`` with the ``league`` of their teams (null if neither is known)."""
    team = F.coalesce("home", "away")
    return (rows.withColumn("_team", team)
            .join(bounded_broadcast(leagues.withColumnRenamed("team", "_team")), "_team", "left").drop("_team"))


def league_forecasts(scores: DataFrame, games: DataFrame, targets: DataFrame,
                     window_rows: int = FT.WINDOW_ROWS) -> DataFrame:
    """Each target game's home-win chance by the model of its own league.

    The leagues come from all ``games`` and ``scores``.  ``training_rows`` is
    the size of the league's window, its latest ``window_rows`` distinct
    results; ``win_pred`` is null if those rows cannot train a model or lack
    one of the teams on its side.
    """
    found = team_leagues(games, scores)
    numbers = found.select("league").distinct().withColumn("model_id", F.row_number().over(Window.orderBy("league")).cast("long"))
    leagues = materialize(found.join(numbers, "league"))

    newest = Window.partitionBy("model_id").orderBy(*FT.window_order())
    history = with_league(FT.labelled(FT.distinct_rows(scores)), leagues).where("model_id is not null")
    window = materialize(history.withColumn("position", F.row_number().over(newest))
                         .where(F.col("position") <= window_rows))
    stats = materialize(BT.side_stats(window))
    train = BT.with_model_features(window, stats).select("model_id", "home_win", *FT.FEATURES)
    sizes = window.groupBy("model_id").agg(F.count(F.lit(1)).alias("training_rows"))
    models = materialize(BT.fit_windows(train).join(sizes, "model_id"))

    rows = with_league(targets.select("game_id", "game_date", "home", "away"), leagues)
    scored = BT.with_model_features(rows, stats).join(bounded_broadcast(models), "model_id", "left")
    return scored.select("game_id", "game_date", "home", "away", "league",
                         F.coalesce("training_rows", F.lit(0)).cast("long").alias("training_rows"),
                         BT.win_pred().alias("win_pred"))
