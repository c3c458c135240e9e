"""Team ratings against the exact solution of their normal equations."""

from __future__ import annotations

import numpy as np
import pytest

from hoopcast.operators import ratings as RT


def exact(rows):
    teams = sorted({t for h, a, *_ in rows for t in (h, a)})
    x = np.zeros((len(rows), len(teams) + 1))
    x[:, -1] = 1
    for i, (home, away, *_) in enumerate(rows):
        x[i, teams.index(home)] += 1
        x[i, teams.index(away)] -= 1
    penalty = np.diag([1.0] * len(teams) + [0.0])
    margin = np.array([h - a for *_, h, a in rows], float)
    solved = np.linalg.lstsq(x.T @ x + penalty, x.T @ margin, rcond=None)[0]
    return dict(zip(teams, solved)), solved[-1]


def league(seed: int, games: int):
    """Random results of six teams in two groups that never meet, made up for the test."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(games):
        home, away = rng.choice(3, 2, replace=False) + 3 * rng.integers(2)
        rows.append((f"T{home}", f"T{away}", int(rng.integers(80, 130)), int(rng.integers(80, 130))))
    return rows


@pytest.mark.parametrize("rows", [league(1, 60), league(2, 3), [("A", "B", 90, 80)], [("A", "B", 90, 80), ("B", "A", 90, 80)],
                                  [("A", "B", 99, 80), ("A", "B", 90, 95), ("C", "C", 70, 60)]])
def test_ratings_solve_the_ridge_regression(spark, rows):
    found = RT.team_ratings(spark.createDataFrame(rows, "home string, away string, hscore int, ascore int")).collect()
    ratings, edge = exact(rows)
    assert {r.team for r in found} == set(ratings)
    for r in found:
        assert r.rating == pytest.approx(ratings[r.team], abs=1e-3)
        assert r.home_edge == pytest.approx(edge, abs=1e-3)
        assert r.games == sum(r.team in row[:2] for row in rows)


def test_margins_need_both_ratings(spark):
    results = spark.createDataFrame(league(3, 40), "home string, away string, hscore int, ascore int")
    ratings = RT.team_ratings(results)
    games = spark.createDataFrame([(1, None, "T0", "T1"), (2, None, "T1", "T0"), (3, None, "T0", "new")],
                                  "game_id long, game_date timestamp, home string, away string")
    margin = {r.game_id: r.expected_margin for r in RT.expected_margins(games, ratings).collect()}
    assert margin[3] is None
    assert margin[1] + margin[2] == pytest.approx(2 * ratings.first().home_edge)


def test_no_results_give_no_ratings(spark):
    assert RT.team_ratings(spark.createDataFrame([], "home string, away string, hscore int, ascore int")).collect() == []
