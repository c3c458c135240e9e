"""Forecasts of games in progress, on pages and results made up for the tests."""

from __future__ import annotations

import datetime as dt
import subprocess

import numpy as np
import pytest

from hoopcast import schemas
from hoopcast.plans import jobs
from hoopcast.sources import pages as P
from hoopcast.streaming import live as LV
from pagegen import RESULTS_URL, SCHEDULE_URL, page, row, season_tables
from test_model import newton

TIP = dt.datetime(2024, 1, 20, 19, 30)
NOW = dt.datetime(2024, 1, 20, 21, 0)


def playing(home: str, hq, aq, total=None, **kw) -> str:
    """A listing whose quarters are cell texts; later ones are empty."""
    score = total or (sum(int(q) for q in hq if q.strip().isdigit()), sum(int(q) for q in aq if q.strip().isdigit()))
    return row(TIP, home, "Guests", ((score[0], hq), (score[1], aq)), status="Q3 4:10", **kw)


PAGES = [
    [playing("one", [" 25 ", "", "", ""], ["20", "", " ", ""]),
     playing("three", ["25", "20", "30", ""], ["20", "31", "30", ""], total=(80, 85)),
     playing("finished", ["25", "20", "30", "20"], ["20", "31", "30", "21"]),
     playing("gap", ["25", "", "30", ""], ["20", "", "30", ""]),
     playing("one side", ["25", "20", "", ""], ["20", "", "", ""]),
     playing("no total", ["25", "", "", ""], ["20", "", "", ""], total=("NA", 20)),
     playing("no time", ["25", "", "", ""], ["20", "", "", ""], esd="soon"),
     playing("not begun", ["", "", "", ""], ["", "", "", ""], total=(0, 0))],
    [playing("two", ["25", "20", "", ""], ["20", "31", "", ""])],
]
WANTED = {("one", 1, 5), ("three", 3, -5), ("two", 2, -6)}


@pytest.fixture
def landing(spark):
    """Three landed files: two results pages, a schedule page that lists the same games, and a failed fetch."""
    folder = subprocess.check_output(["mktemp", "-d", "/tmp/run-XXXXXX"], text=True).strip()
    rows = [(1, RESULTS_URL, NOW, page(PAGES[0], True)), (2, RESULTS_URL, NOW, page(PAGES[1], True)),
            (3, SCHEDULE_URL, NOW, page(PAGES[0], True)), (4, RESULTS_URL, NOW, None)]

    def land(*ids: int) -> str:
        for r in rows:
            if r[0] in ids:
                (spark.createDataFrame([r], schemas.TABLES["landed_pages"]).coalesce(1)
                 .write.mode("append").parquet(f"{folder}/pages"))
        return f"{folder}/pages"

    return folder, land


MODELS = {1: (0.1, 0.2), 2: None, 3: (0.0, 0.1)}


def test_only_games_in_progress_are_forecast(spark, landing):
    folder, land = landing
    found = LV.run(spark, land(1, 2, 3, 4), season_tables(spark)[1], MODELS, f"{folder}/whole").collect()
    assert {(r.home, r.quarters, r.lead) for r in found} == WANTED and len(found) == 3
    chances = {r.home: r.win_pred for r in found}
    assert chances["two"] is None
    assert chances["one"] == pytest.approx(1 / (1 + np.exp(-1.1)))
    assert chances["three"] == pytest.approx(1 / (1 + np.exp(0.5)))
    assert {(r.game_date, r.fetched_at, r.away) for r in found} == {(TIP, NOW, "Guests")}


def test_batches_and_restarts_lose_and_repeat_nothing(spark, landing, monkeypatch):
    folder, land = landing
    sources = season_tables(spark)[1]
    first = LV.run(spark, land(1), sources, MODELS, f"{folder}/parts", 1)
    assert {r.home for r in first.collect()} == {"one", "three"}
    path, chances = land(2, 3, 4), LV.with_chances

    def broken(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(LV, "with_chances", broken)
    with pytest.raises(Exception, match="stopped for the test"):
        LV.run(spark, path, sources, MODELS, f"{folder}/parts", 1)
    monkeypatch.setattr(LV, "with_chances", chances)
    for _ in range(2):  # the second run finds nothing new
        found = LV.run(spark, path, sources, MODELS, f"{folder}/parts", 1).collect()
        assert {(r.home, r.quarters, r.lead) for r in found} == WANTED and len(found) == 3


def test_pages_in_a_single_file(spark, sf001):
    """The named job reads a landing file like a folder; each forecast game is listed once."""
    found = jobs.live_forecast(spark, sf001).collect()
    listed = LV.live_games(P.pages_with_kind(spark.read.parquet(f"{sf001}/landed_pages.parquet"),
                                             spark.read.parquet(f"{sf001}/game_source.parquet"), ("html",))
                           .where("kind = 'results'")).collect()
    assert found and sorted((r.page_id, r.row_no) for r in found) == sorted((r.page_id, r.row_no) for r in listed)


def test_lead_models_match_a_direct_fit(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/scores.parquet")
    found = LV.lead_models(scores.unionByName(scores))
    results = scores.drop("loaded_at").distinct().toPandas()
    for k, (intercept, weight) in found.items():
        quarters = results[[f"{side}q{q}" for side in "ha" for q in range(1, k + 1)]]
        full = quarters.notna().all(axis=1)
        lead = quarters[full].iloc[:, :k].sum(axis=1) - quarters[full].iloc[:, k:].sum(axis=1)
        won = (results.hscore > results.ascore)[full].astype(float)
        want = newton(lead.to_numpy(float)[:, None], won.to_numpy())
        assert (intercept, weight) == pytest.approx(tuple(want), abs=1e-5)


def test_results_of_one_class_give_no_model(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/scores.parquet")
    assert LV.lead_models(scores.where("hscore > ascore")) == {1: None, 2: None, 3: None}
    assert LV.lead_models(scores.limit(0)) == {1: None, 2: None, 3: None}
