"""The stacked model against direct NumPy computations, and its null rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopcast.operators import features as FT
from hoopcast.operators import model as M


def synthetic(n=400, seed=7):
    """Random team features and outcomes, made up for the tests."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(108, 5, n), rng.normal(106, 4, n), rng.normal(105, 5, n),
                         rng.normal(108, 4, n), rng.uniform(0, 1, n), rng.uniform(0, 1, n)])
    z = 0.05 * (x[:, 0] - x[:, 1]) + 1.5 * (x[:, 4] - x[:, 5]) + 0.2
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-z))).astype(int)
    return x, y


def frame(spark, x, y):
    rows = [tuple(float(v) for v in xi) + (int(yi),) for xi, yi in zip(x, y)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FT.FEATURES)
                                 + ", home_win int")


def newton(a, y):
    a = np.hstack([np.ones((len(a), 1)), a])
    w = np.zeros(a.shape[1])
    pen = np.eye(a.shape[1])
    pen[0, 0] = 0
    for _ in range(200):
        p = 1 / (1 + np.exp(-a @ w))
        g = a.T @ (p - y) + pen @ w
        h = (a * (p * (1 - p))[:, None]).T @ a + pen
        step = np.linalg.solve(h, g)
        t = 1.0
        while t > 1e-10:
            cand = w - t * step
            f_new = 0.5 * cand[1:] @ cand[1:] + np.sum(np.logaddexp(0, a @ cand) - y * (a @ cand))
            f_old = 0.5 * w[1:] @ w[1:] + np.sum(np.logaddexp(0, a @ w) - y * (a @ w))
            if f_new <= f_old:
                break
            t /= 2
        w = cand
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_naive_bayes_parameters_and_stacked_logistic(spark):
    x, y = synthetic()
    fitted = M.fit(frame(spark, x, y))
    assert fitted.fitted and fitted.labels == [0, 1]
    nb = {(r.label, r.feature): r for r in fitted.nb_parameters(spark).collect()}
    eps = 1e-9 * np.var(x, axis=0).max()
    for c in (0, 1):
        xc = x[y == c]
        for j, name in enumerate(FT.FEATURES):
            r = nb[(c, name)]
            assert r.prior == pytest.approx(len(xc) / len(x), rel=1e-12)
            assert r.mean == pytest.approx(xc[:, j].mean(), rel=1e-10)
            assert r.variance == pytest.approx(xc[:, j].var() + eps, rel=1e-8)
    # the stacked class is the class with the larger log joint (ties to 0)
    joint = []
    for c in (0, 1):
        xc = x[y == c]
        var = xc.var(axis=0) + eps
        joint.append(np.log(len(xc) / len(x)) - 0.5 * np.sum(np.log(2 * np.pi * var))
                     - 0.5 * np.sum((x - xc.mean(axis=0)) ** 2 / var, axis=1))
    nb_class = (joint[1] > joint[0]).astype(float)
    w = newton(np.column_stack([x, nb_class]), y)
    coef = {r.term: r.coefficient for r in fitted.coefficients(spark).collect()}
    got = np.array([coef["intercept"]] + [coef[t] for t in M.STACKED])
    assert np.abs(got - w).max() < 1e-5
    scored = fitted.predict(frame(spark, x, y)).select("win_pred").toPandas()["win_pred"]
    a = np.hstack([np.ones((len(x), 1)), x, nb_class[:, None]])
    assert np.abs(scored.to_numpy() - 1 / (1 + np.exp(-a @ w))).max() < 1e-7


def test_grouped_rows_fit_like_the_rows_they_replace(spark):
    x, y = synthetic(200, seed=3)
    x = np.repeat(np.round(x[:40], 1), 5, axis=0)
    y = np.repeat(y[:40], 5)
    plain = M.fit(frame(spark, x, y))
    rows = frame(spark, x, y).groupBy(*FT.FEATURES, "home_win").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    grouped = M.fit(rows, weight_col="weight")
    a = {r.term: r.coefficient for r in plain.coefficients(spark).collect()}
    b = {r.term: r.coefficient for r in grouped.coefficients(spark).collect()}
    assert grouped.n == plain.n == 200
    for term in a:
        assert a[term] == pytest.approx(b[term], abs=1e-6)


def test_missing_features_and_one_class(spark):
    x, y = synthetic(100)
    rows = frame(spark, x, y)
    fitted = M.fit(rows)
    holes = rows.limit(3).withColumn("home_win_rate", F.lit(None).cast("double"))
    assert [r.win_pred for r in fitted.predict(holes).collect()] == [None] * 3
    assert [r.nb_class for r in fitted.with_nb_class(holes).collect()] == [None] * 3
    wins_only = M.fit(rows.where("home_win = 1"))
    assert not wins_only.fitted and wins_only.only_label == 1
    assert {r.win_pred for r in wins_only.predict(rows).collect()} == {None}
    assert {r.nb_class for r in wins_only.with_nb_class(rows).collect()} == {1}
    assert wins_only.coefficients(spark).count() == 0
    empty = M.fit(rows.where("home_win = 2"))
    assert not empty.fitted and empty.only_label is None


def test_team_statistics_quirks(spark):
    cols = "game_id long, home string, away string, hscore int, ascore int, hq1 int"
    rows = spark.createDataFrame([
        # a team that lost three of four away games: away loss rate 0.75
        (1, "A", "Z", 100, 90, 25), (2, "B", "Z", 100, 90, 25), (3, "C", "Z", 100, 90, 25),
        (4, "D", "Z", 80, 90, 20),
        # two home games of 100 points, one with no first quarter: 200 per game
        (5, "H", "Y", 100, 99, None), (6, "H", "Y", 100, 99, 30),
    ], cols)
    stats = {(r.side, r.team): r for r in FT.team_stats(rows).collect()}
    assert stats[("away", "Z")].rate == 0.75
    assert stats[("home", "H")].points_for_avg == 200.0
    assert stats[("home", "H")].played == 1
    assert stats[("home", "A")].rate == 1.0


def test_one_class_has_parameters_of_its_own(spark):
    x, _ = synthetic(50)
    rows = {r.feature: r for r in M.fit(frame(spark, x, np.ones(50))).nb_parameters(spark).collect()}
    assert set(rows) == set(FT.FEATURES)
    for k, name in enumerate(FT.FEATURES):
        assert (rows[name].label, rows[name].prior) == (1, 1.0)
        assert np.isclose(rows[name].mean, x[:, k].mean()) and np.isclose(rows[name].variance, x[:, k].var(), rtol=1e-6)
