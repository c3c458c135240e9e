"""The walk-forward backtest against a direct pandas/NumPy computation."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hoopcast.operators import backtest as BT
from hoopcast.operators import features as FT
from hoopcast.operators import forecast as FC
from test_model import newton

SCORE_ORDER = ["hscore", "ascore", "hq1", "hq2", "hq3", "hq4", "aq1", "aq2", "aq3", "aq4"]


def features_of(window: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    y = (window.hscore > window.ascore).astype(int)
    home = window.assign(pf=window.hscore, pa=window.ascore, y=y, team=window.home)
    away = window.assign(pf=window.ascore, pa=window.hscore, y=y, team=window.away)
    out = rows.copy()
    for side, frame, names in [
            ("home", home, ["home_points_for", "home_points_against", "home_win_rate"]),
            ("away", away, ["away_points_for", "away_points_against", "away_loss_rate"])]:
        g = frame.groupby("team").agg(pf=("pf", "sum"), pa=("pa", "sum"), y=("y", "sum"),
                                      n=("hq1", "count"))
        n = g.n.replace(0, np.nan)
        stats = pd.DataFrame({names[0]: g.pf / n, names[1]: g.pa / n, names[2]: g.y / n})
        out = out.join(stats, on=side)
    return out


def nb_class(x: np.ndarray, y: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Class of ``rows`` under Gaussian naive Bayes trained on ``x`` and ``y``."""
    joint = []
    for c in (0, 1):
        own = pd.DataFrame(x[y == c])
        variance = own.var(ddof=0) + 1e-9 * x.var(axis=0).max()
        density = -((rows - own.mean().to_numpy()) ** 2 / variance.to_numpy() + np.log(2 * np.pi * variance.to_numpy())) / 2
        joint.append(density.sum(axis=1) + np.log((y == c).mean()))
    return (joint[1] > joint[0]).astype(float)


def brute_force(results: pd.DataFrame, window_rows: int) -> dict:
    results = results.copy()
    results["day"] = results.game_date.dt.normalize()
    preds = {}
    for day in sorted(results.day.unique()):
        prior = results[results.game_date < day].sort_values(
            ["game_date", "game_id", *SCORE_ORDER, "home", "away"],
            ascending=[False, False] + [False] * 10 + [True, True], na_position="last")
        window = prior.head(window_rows)
        targets = results[results.day == day]
        if window.empty:
            preds.update({g: None for g in targets.game_id})
            continue
        train = features_of(window, window).dropna(subset=FT.FEATURES)
        y = (train.hscore > train.ascore).astype(int).to_numpy()
        scored = features_of(window, targets)
        if len(set(y)) < 2:
            preds.update({g: None for g in targets.game_id})
            continue
        x = train[FT.FEATURES].to_numpy(float)
        w = newton(np.column_stack([x, nb_class(x, y, x)]), y)
        for _, r in scored.iterrows():
            f = r[FT.FEATURES].to_numpy(float)
            if np.isnan(f).any():
                preds[r.game_id] = None
                continue
            z = w[0] + f @ w[1:7] + w[7] * nb_class(x, y, f[None, :])[0]
            preds[r.game_id] = 1 / (1 + np.exp(-z))
    return preds


def test_walk_forward_matches_brute_force(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    results = FT.distinct_rows(spark.read.parquet(f"{folder}/scores.parquet"))
    got = BT.walk_forward(results, window_rows=40).collect()
    pdf = results.toPandas()
    pdf["game_date"] = pd.to_datetime(pdf.game_date)
    want = brute_force(pdf, 40)
    assert len(got) == len(pdf)
    for r in got:
        expected = want[r.game_id]
        if expected is None:
            assert r.win_pred is None
        else:
            assert abs(r.win_pred - expected) < 1e-6
        assert r.correct == (None if r.win_pred is None
                             else int((r.win_pred >= 0.5) == bool(r.home_win)))
    assert isinstance(got[0].day, dt.date)


def test_a_day_agrees_with_the_nightly_forecast(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/scores.parquet")
    results = FT.distinct_rows(scores)
    day = dt.date(2024, 2, 10)
    day = results.where(F.to_date("game_date") >= F.lit(day)).agg(F.min(F.to_date("game_date"))).first()[0]
    got = {r.game_id: r.win_pred for r in BT.walk_forward(results).where(F.col("day") == F.lit(day)).collect()}
    want = FC.forecast(scores.where(F.to_date("game_date") < F.lit(day)),
                       results.where(F.to_date("game_date") == F.lit(day)), str(day)).collect()
    assert got and {r.game_id for r in want} == set(got)
    for r in want:
        assert (got[r.game_id] is None) == (r.win_pred is None)
        assert r.win_pred is None or abs(got[r.game_id] - r.win_pred) < 1e-5


def test_models_are_compared_on_the_same_games(spark, sf001):
    results = FT.distinct_rows(spark.read.parquet(f"{sf001}/scores.parquet"))
    found = {r.model: r for r in BT.compare_models(results).collect()}
    rows = BT.walk_forward(results).where("win_pred is not null").toPandas()
    assert set(found) == {"stacked", "logistic", "naive_bayes", "home_share"}
    assert {r.games for r in found.values()} == {len(rows)}
    assert abs(found["stacked"].hit_rate - rows.correct.mean()) < 1e-12
    assert abs(found["stacked"].brier - ((rows.win_pred - rows.home_win) ** 2).mean()) < 1e-9
    none = {r.model: r for r in BT.compare_models(results.limit(0)).collect()}
    assert len(none) == 4 and {(r.games, r.hit_rate, r.brier) for r in none.values()} == {(0, None, None)}


def test_backtest_accuracy_adds_up(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    results = FT.distinct_rows(spark.read.parquet(f"{folder}/scores.parquet"))
    rows = BT.walk_forward(results).toPandas()
    summary = {r.period: r for r in BT.backtest_accuracy(BT.walk_forward(results)).collect()}
    total = summary.pop("all")
    assert total.games == len(rows)
    assert total.forecasts == rows.win_pred.notna().sum()
    assert total.hits == rows.correct.sum()
    assert sum(r.games for r in summary.values()) == total.games
    assert sum(r.hits for r in summary.values()) == total.hits
    months = pd.to_datetime(rows.day).dt.strftime("%Y-%m")
    assert set(summary) == set(months)
