"""Incremental loads into a store layered over a small seed made up here."""

from __future__ import annotations

import datetime as dt
import subprocess

import pytest
from pyspark.sql import functions as F

from hoopcast.operators import ingest as IG
from hoopcast.operators import ranking
from hoopcast.plans import nightly as N
from hoopcast.sources.tables import TableStore

import pagegen as G

LOADED = dt.datetime(2024, 1, 10, 6, 0)
AS_OF = "2024-01-11 06:00:00"


def fresh_store(spark, seed):
    root = subprocess.check_output(["mktemp", "-d", "/tmp/run-XXXXXX"], text=True).strip()
    return TableStore(spark, f"{root}/store", seed=seed)


def scenario(spark):
    seed, past = G.seeded_league(spark, LOADED)
    t1 = dt.datetime(2024, 1, 10, 23, 0)
    t2 = dt.datetime(2024, 1, 11, 1, 0)
    soon = dt.datetime(2024, 1, 12, 0, 30)
    old_tip, old_home, old_away, _, _ = past[0]
    results = G.page([
        G.row(old_tip, old_home, old_away, score=G.box(130, 60)),   # stored score stays
        G.row(t1, "Harbor Owls", "Pine Bears", score=G.box(101, 99)),
        G.row(t1, "Harbor Owls", "Pine Bears", score=G.box(50, 40)),  # repeat: first wins
        G.row(t2, "AB", "C", score=G.box(90, 80)),
        G.row(t2, "A", "BC", score=G.box(80, 90)),
        G.row(old_tip + dt.timedelta(hours=1), old_home, old_away, score=G.box(99, 98)),
        G.row(t2, "Mesa Foxes", "River Hawks", score=G.box(99, 98), esd="x"),
    ], results=True)
    again = G.page([G.row(t1, "Harbor Owls", "Pine Bears", score=G.box(70, 71))], results=True)
    schedule = G.page([
        G.row(soon, "Mesa Foxes", "River Hawks"),
        G.row(soon, "Pine Bears", "Harbor Owls", status="Postp."),
        G.row(soon + dt.timedelta(hours=2), "River Hawks", "Harbor Owls"),
        G.row(soon + dt.timedelta(hours=3), "Pine Bears", "Mesa Foxes", cells=30),
    ], results=False)
    pages = G.landed(spark, [
        (1, G.RESULTS_URL, dt.datetime(2024, 1, 11, 5, 0), results),
        (2, G.RESULTS_URL, dt.datetime(2024, 1, 11, 5, 10), again),
        (3, G.SCHEDULE_URL, dt.datetime(2024, 1, 11, 5, 1), schedule),
        (4, G.RESULTS_URL, dt.datetime(2024, 1, 9, 5, 0), results),   # before the last load
    ])
    sd, gs = G.season_tables(spark)
    return seed, pages, sd, gs


def even_forecasts(monkeypatch):
    """Forecast 0.5 for every game: fitting the model takes long, and some tests do not need its numbers."""
    def even(model, targets, as_of):
        return targets.select("game_id", *IG.KEY, F.to_timestamp(F.lit(as_of)).alias("run_date"), F.lit(0.5).alias("win_pred"))

    monkeypatch.setattr(IG, "prepare", lambda scores: None)
    monkeypatch.setattr(IG, "score", even)


def test_daily_run_loads_once_and_repeats_nothing(spark):
    seed, pages, sd, gs = scenario(spark)
    store = fresh_store(spark, seed)
    first = N.daily_run(store, pages, sd, gs, AS_OF, f"{store.root}/pub")
    assert first["new_games_from_results"] == 4
    assert first["new_scores"] == 4
    assert first["new_games_from_schedule"] == 2
    assert first["new_game_forecasts"] == 2
    assert first["rejects"] == 2
    games = store.read("games").where(F.col("game_id") > 24).orderBy("game_id").collect()
    # ids continue after the highest stored id, in (game_date, home, away) order
    assert [g.game_id for g in games] == [25, 26, 27, 28, 29, 30]
    # a moved tip-off is a new game; 'AB' v 'C' and 'A' v 'BC' are two games
    assert [(g.home, g.away) for g in games] == [
        ("Harbor Owls", "Mesa Foxes"), ("Harbor Owls", "Pine Bears"), ("A", "BC"),
        ("AB", "C"), ("Mesa Foxes", "River Hawks"), ("River Hawks", "Harbor Owls")]
    scores = {r.game_id: (r.hscore, r.ascore) for r in store.read("scores").collect()}
    assert scores[1] != (130, 60)
    assert scores[26] == (101, 99) and scores[27] == (80, 90) and scores[28] == (90, 80)
    assert first["refreshed_forecasts"] == 2
    assert store.read("rejects").select("reason").distinct().count() == 2
    second = N.daily_run(store, pages, sd, gs, AS_OF, f"{store.root}/pub")
    assert [second[s] for s in N.WRITE_STEPS] == [0] * 5
    assert store.read("games").count() == 30


def test_a_stop_between_writes_heals_on_rerun(spark):
    seed, pages, sd, gs = scenario(spark)
    store = fresh_store(spark, seed)
    batch = IG.open_batch(pages, sd, gs, store, AS_OF)
    IG.NightlyLoad(store, batch, AS_OF).ingest_results()
    assert store.read("predictions").count() == 0
    counts = N.daily_run(store, pages, sd, gs, AS_OF, f"{store.root}/pub")
    assert counts["new_games_from_results"] == 0 and counts["new_scores"] == 0
    assert counts["refreshed_forecasts"] > 0
    assert store.read("games").count() == 30
    assert store.read("predictions").select("game_id", "run_date").distinct().count() == \
        store.read("predictions").count()


def test_no_new_score_means_no_refresh(spark):
    seed, _, sd, gs = scenario(spark)
    schedule = G.page([G.row(dt.datetime(2024, 1, 12, 0, 30), "Mesa Foxes", "Pine Bears")],
                      results=False)
    pages = G.landed(spark, [(9, G.SCHEDULE_URL, dt.datetime(2024, 1, 11, 5, 0), schedule)])
    store = fresh_store(spark, seed)
    counts = N.daily_run(store, pages, sd, gs, AS_OF, f"{store.root}/pub")
    assert counts["refreshed_forecasts"] == 0
    assert counts["new_games_from_schedule"] == 1 and counts["new_game_forecasts"] == 1


def test_change_counts_write_nothing(spark):
    seed, pages, sd, gs = scenario(spark)
    store = fresh_store(spark, seed)
    load = IG.NightlyLoad(store, IG.open_batch(pages, sd, gs, store, AS_OF), AS_OF)
    counts = {r.step: r.row_count for r in load.change_counts().collect()}
    assert counts == {"new_games_from_results": 4, "new_scores": 4,
                      "new_games_from_schedule": 2, "upcoming_games": 2, "rejects": 2}
    assert store.read("games").count() == 24


@pytest.mark.parametrize("only_schedule", [False, True])
def test_a_stop_before_the_forecasts_heals_on_rerun(spark, monkeypatch, only_schedule):
    seed, pages, sd, gs = scenario(spark)
    if only_schedule:
        pages = pages.where(F.col("url") == G.SCHEDULE_URL)

    def stored(store):
        return [sorted(tuple(r) for r in store.read(name).select(*columns).collect()) for name, columns in
                (("games", ["game_id", *IG.KEY]), ("scores", ["game_id", "hscore", "ascore"]),
                 ("predictions", ["game_id", "run_date"]))]

    whole, appended, append = fresh_store(spark, seed), [], TableStore.append

    def counted(store, name, df, rows=None):
        append(store, name, df, rows)
        appended.append(name)
        if len(appended) == stop:
            raise InterruptedError(name)

    monkeypatch.setattr(TableStore, "append", counted)
    stop = 0
    N.daily_run(whole, pages, sd, gs, AS_OF, f"{whole.root}/pub")
    steps, expected = appended[:-1], stored(whole)
    assert "predictions" in steps
    last_games = len(steps) - steps[::-1].index("games")
    for k in range(1, len(steps) + 1) if only_schedule else [last_games]:
        store, stop = fresh_store(spark, seed), k
        appended.clear()
        with pytest.raises(InterruptedError):
            N.daily_run(store, pages, sd, gs, AS_OF, f"{store.root}/pub")
        stop = 0
        N.daily_run(store, pages, sd, gs, AS_OF, f"{store.root}/pub")
        assert stored(store) == expected, steps[:k]


def test_ids_of_one_evening_are_numbered_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 100)
    keys = spark.range(1000).selectExpr("timestamp'2024-01-01 19:00:00' game_date", "lpad(id, 4, '0') home", "'x' away")
    rows = IG.assign_game_ids(keys, 7).withColumn("task", F.spark_partition_id()).orderBy("home").collect()
    assert [r.game_id for r in rows] == list(range(7, 1007))


def test_a_stopped_replay_goes_on_where_it_was(spark, monkeypatch):
    seed, pages, sd, gs = scenario(spark)
    bad = G.page([G.row(None, "Mesa Foxes", "River Hawks", score=G.box(99, 98), esd="x")], results=True)
    late = G.page([G.row(dt.datetime(2024, 1, 12, 23, 0), "Pine Bears", "River Hawks", score=G.box(88, 77))], results=True)
    pages = pages.unionByName(G.landed(spark, [(11, G.RESULTS_URL, dt.datetime(2024, 1, 12, 5, 0), bad),  # stores no game
                                               (12, G.RESULTS_URL, dt.datetime(2024, 1, 13, 5, 0), late)]))
    days = dt.date(2024, 1, 11), dt.date(2024, 1, 13)

    def replay(store):
        return sorted(tuple(r) for r in N.replay_backlog(store, pages, sd, gs, *days, f"{store.root}/pub").collect())

    expected = replay(fresh_store(spark, seed))
    assert len(expected) == 3 * len(N.DAILY_STEPS)
    assert (dt.date(2024, 1, 12), "rejects", 1) in expected and (dt.date(2024, 1, 12), "new_games_from_results", 0) in expected
    store, record, done = fresh_store(spark, seed), IG.record_load, []

    def stopping(store, as_of):
        record(store, as_of)
        done.append(as_of)
        if len(done) == 2:  # the second day is complete but not logged
            raise InterruptedError(as_of)

    monkeypatch.setattr(IG, "record_load", stopping)
    with pytest.raises(InterruptedError):
        replay(store)
    assert replay(store) == expected
    assert len(done) == 4


def test_a_stopped_load_is_finished_by_the_next_night(spark, monkeypatch):
    """Stopped after its first or second games append, a night is left without scores or forecasts; the next one
    leaves what two unbroken nights do."""
    seed, pages, sd, gs = scenario(spark)
    late = G.page([G.row(dt.datetime(2024, 1, 11, 20, 0), "Pine Bears", "River Hawks", score=G.box(88, 77)),
                   G.row(None, "Mesa Foxes", "River Hawks", score=G.box(99, 98), esd="x")], results=True)
    pages = pages.unionByName(G.landed(spark, [(12, G.RESULTS_URL, dt.datetime(2024, 1, 12, 5, 0), late)]))
    nights, appended, append = (AS_OF, "2024-01-12 06:00:00"), [], TableStore.append

    def counted(store, name, df, rows=None):
        append(store, name, df, rows)
        appended.append(name)
        if len(appended) == stop:
            raise InterruptedError(name)

    def run(store, night):
        N.daily_run(store, pages, sd, gs, night, f"{store.root}/pub")

    even_forecasts(monkeypatch)
    monkeypatch.setattr(N, "publish_reports", lambda store, *_: spark.createDataFrame(
        [("board", 0), ("accuracy", 0)], "report string, row_count long"))

    def stored(store):
        found = [sorted(map(tuple, store.read(name).collect()), key=str) for name in ("games", "scores", "rejects")]
        return found, sorted((r.game_id, r.run_date, round(r.win_pred, 6)) for r in store.read("predictions").collect())

    monkeypatch.setattr(TableStore, "append", counted)
    whole, stop = fresh_store(spark, seed), 0
    run(whole, nights[0])
    steps = list(appended)
    run(whole, nights[1])
    expected = stored(whole)
    assert steps[0] == "started_loads" and steps[-1] == "loads" and {"games", "scores", "predictions", "rejects"} <= set(steps)
    for k in (k for k, name in enumerate(steps, start=1) if name == "games"):
        store, stop = fresh_store(spark, seed), k
        appended.clear()
        with pytest.raises(InterruptedError):
            run(store, nights[0])
        stop = 0
        run(store, nights[1])
        assert stored(store) == expected, steps[:k]
