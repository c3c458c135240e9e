"""Leagues found from meetings, and their own forecasts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hoopcast.operators import forecast as FC
from hoopcast.operators import leagues as LG

AS_OF = "2024-02-10 05:30:00"


def brute_force(pairs):
    """Team -> first team that a chain of meetings reaches."""
    league = {t: t for p in pairs for t in p if t is not None}
    for _ in league:
        for a, b in pairs:
            if a is not None and b is not None:
                league[a] = league[b] = min(league[a], league[b])
    return league


def test_leagues_are_chains_of_meetings(spark):
    rng = random.Random(5)
    chain = [(f"c{k:02d}", f"c{k + 1:02d}") for k in range(40)]
    rng.shuffle(chain)
    scattered = [(f"t{rng.randrange(60)}", f"t{rng.randrange(60)}") for _ in range(35)]
    odd = [("Owls", "owls "), ("Élan", "Zebras"), (None, "alone"), ("alone too", None), (None, None), ("self", "self")]
    pairs = chain + scattered + odd
    half = len(pairs) // 2
    found = LG.team_leagues(*[spark.createDataFrame(p, "home string, away string") for p in (pairs[:half], pairs[half:])])
    rows = found.collect()
    assert len(rows) == len({r.team for r in rows})
    assert {r.team: r.league for r in rows} == brute_force(pairs)


def renamed(df, mark):
    return df.withColumn("home", F.concat(F.lit(mark), "home")).withColumn("away", F.concat(F.lit(mark), "away"))


def test_each_league_is_forecast_from_its_own_results(spark, sf001):
    """One league twice under other names, the second with fewer results: each forecasts as if it were alone."""
    scores = spark.read.parquet(f"{sf001}/scores.parquet")
    games = spark.read.parquet(f"{sf001}/games.parquet")
    joined = spark.createDataFrame([(t.home, "Hub") for t in games.select("home").distinct().collect()], "home string, away string")
    link = games.limit(1).drop("home", "away").withColumn("game_id", F.lit(-1).cast("long")) \
        .withColumn("game_date", F.lit("2020-01-01").cast("timestamp")).crossJoin(joined).select(games.columns)
    games = games.unionByName(link)
    fewer = scores.where("game_id % 3 > 0")
    both_games = renamed(games, "A ").unionByName(renamed(games, "B "))
    both_scores = renamed(scores, "A ").unionByName(renamed(fewer, "B "))
    found = LG.league_forecasts(both_scores, both_games, FC.upcoming(both_games, AS_OF), 60).collect()
    assert len({r.league for r in found}) == 2 and {r.training_rows for r in found} == {60}
    for mark, own in (("A ", scores), ("B ", fewer)):
        want = {r.game_id: r.win_pred for r in FC.forecast(own, FC.upcoming(games, AS_OF), AS_OF, 60).collect()}
        got = {r.game_id: r.win_pred for r in found if r.home.startswith(mark)}
        assert set(got) == set(want) and any(p is not None for p in got.values())
        for game_id, p in want.items():
            assert got[game_id] == (None if p is None else pytest.approx(p, abs=1e-5))


def test_a_league_without_results_has_no_forecast(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/scores.parquet")
    games = spark.createDataFrame([("Newcomers", "Debutants")], "home string, away string").selectExpr(
        "1L game_id", "timestamp'2024-03-20' game_date", "home", "away")
    row, = LG.league_forecasts(scores, games, games).collect()
    assert (row.league, row.training_rows, row.win_pred) == ("Debutants", 0, None)
    row, = LG.league_forecasts(scores.limit(0), games, games).collect()
    assert (row.league, row.training_rows, row.win_pred) == ("Debutants", 0, None)
