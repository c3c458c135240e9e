"""Repairing a small store, and forecasts cut to their table; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.functions.time import as_instant
from hoopcast.operators import repair as RP
from hoopcast.plans import jobs

import pagegen as G

TIP = dt.datetime(2024, 1, 11, 19, 0)
EARLY, LATE = dt.datetime(2024, 1, 12), dt.datetime(2024, 1, 13)


def _score(game_id, home, away, hscore, ascore, loaded_at):
    return game_id, TIP, home, hscore, None, 1, 1, 1, away, ascore, 1, 1, 1, 1, loaded_at


def test_repair_merges_ids_and_fills_results_once(spark):
    games = spark.createDataFrame([(5, TIP, "A", "B", None), (3, TIP, "A", "B", EARLY), (4, TIP, "C", "D", EARLY), (6, TIP, "E", "F", EARLY)],
                                  schemas.GAMES)
    scores = spark.createDataFrame([_score(5, "A", "B", 70, 60, None), _score(3, "A", "B", 80, 60, EARLY), _score(5, "A", "B", 81, 59, EARLY),
                                    _score(99, "X", "Y", 1, 2, LATE), _score(99, "X", "Y", 1, 2, LATE)], schemas.SCORES)
    forecasts = spark.createDataFrame([(3, EARLY, 0.6), (5, EARLY, 0.6), (5, LATE, 0.6), (99, LATE, 0.5)], schemas.PREDICTIONS)
    page = "fetched_at timestamp, page_id long, row_no int, game_date timestamp, home string, away string, " + \
        ", ".join(f"{f} int" for f in schemas.SCORE_FIELDS)
    results = spark.createDataFrame([(when, p, 1, TIP, home, away, h, 1, 1, 1, 1, 50, 1, 1, 1, 1) for when, p, home, away, h in
                                     ((LATE, 1, "C", "D", 77), (EARLY, 2, "C", "D", 66), (LATE, 3, "A", "B", 99))], page)
    done = RP.repair(results, games, scores, forecasts, as_instant("2024-01-14 06:00:00"))
    report = sorted((r.game_id, r.merged_ids, r.hscore, r.ascore, r.score_from, r.forecasts) for r in done.report.collect())
    assert report == [(3, 1, 81, 59, "store", 2), (4, 0, 77, 50, "page", 0), (6, 0, None, None, None, 0)]
    assert done.scores.where("game_id = 99").count() == 2 and done.scores.count() == 4 and done.predictions.count() == 3
    again = RP.repair(results, done.games, done.scores, done.predictions, as_instant("2024-01-15 06:00:00"))
    assert sorted((r.game_id, r.merged_ids, r.hscore, r.ascore, r.score_from, r.forecasts) for r in again.report.collect()) == [
        (3, 0, 81, 59, "store", 2), (4, 0, 77, 50, "store", 0), (6, 0, None, None, None, 0)]
    for name in ("games", "scores", "predictions"):
        before, after = getattr(done, name), getattr(again, name)
        assert before.exceptAll(after.select(before.columns)).count() == 0 and before.count() == after.count()


def test_model_inputs_are_ordered_and_null_forecasts_are_not_stored(spark):
    """A team without results has no features: its inputs are null and its forecast is left out of the table's rows."""
    seed, _ = G.seeded_league(spark, dt.datetime(2024, 1, 10, 6, 0))
    soon = dt.datetime(2024, 3, 20, 19, 0)
    spark.createDataFrame([(900, soon, "Mesa Foxes", "River Hawks", None), (901, soon, "Unknown", "Mesa Foxes", None)],
                          schemas.GAMES).write.mode("append").parquet(f"{seed}/games.parquet")
    stored = jobs.project_table_rows(spark, seed)
    assert stored.columns == ["game_id", "run_date", "win_pred"] and [r.game_id for r in stored.collect()] == [900]
    features = {(r.set, r.row_id): r.features for r in jobs.assemble_features(spark, seed).collect()}
    assert features["score", 901] is None and sum(k[0] == "train" for k in features) == 24
    matrix = {r.game_id: r for r in jobs.scoring_matrix(spark, seed).collect()}
    classes = {(r.set, r.row_id): r.nb_class for r in jobs.stack_nb_class(spark, seed).collect()}
    expected = [matrix[900][c] for c in jobs.FT.FEATURES] + [classes["score", 900]]
    assert features["score", 900] == [float(x) for x in expected]
