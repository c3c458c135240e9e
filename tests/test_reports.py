"""Board and accuracy report rules on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from hoopcast.plans import jobs
from hoopcast.operators import reports as R

GAMES = "game_id long, game_date timestamp, home string, away string"
PREDS = "game_id long, run_date timestamp, win_pred double"
SCORES = "game_id long, hscore int, ascore int"


def tables(spark, games, preds, scores):
    return (spark.createDataFrame(games, GAMES), spark.createDataFrame(preds, PREDS),
            spark.createDataFrame(scores, SCORES))


def report(spark, games, preds, scores, **kw):
    g, p, s = tables(spark, games, preds, scores)
    return {r.description: r for r in R.accuracy_report(g, p, s, **kw).collect()}


def test_inclusive_cut_counts_one_game_too_many(spark):
    day = dt.datetime(2024, 1, 1)
    games = [(i, day + dt.timedelta(hours=i), "H", "A") for i in range(1, 52)]
    preds = [(i, day, 0.9) for i in range(1, 52)]
    scores = [(i, 100, 90) for i in range(1, 52)]
    got = report(spark, games, preds, scores)
    assert [got[f"Last {n} Games"].accuracy for n in (50, 100, 200)] == ["102%", "51%", "26%"]
    assert {got[d].exact_accuracy for d in got} == {1.0}
    assert [got[f"Last {n} Games"].game_count for n in (50, 100, 200)] == [50, 100, 200]


def test_no_outcomes(spark):
    got = report(spark, [(1, dt.datetime(2024, 1, 1), "H", "A")], [], [])
    assert [r.accuracy for r in got.values()] == ["0%"] * 3
    assert {r.exact_accuracy for r in got.values()} == {None}


def test_pregame_only_drops_forecasts_after_tip_off(spark):
    tip = dt.datetime(2024, 1, 10, 20, 0)
    games = [(1, tip, "H", "A")]
    preds = [(1, tip - dt.timedelta(hours=5), 0.2), (1, tip + dt.timedelta(hours=1), 0.8)]
    scores = [(1, 101, 99)]
    assert report(spark, games, preds, scores)["Last 50 Games"].exact_accuracy == 1.0
    assert report(spark, games, preds, scores,
                  pregame_only=True)["Last 50 Games"].exact_accuracy == 0.0


def test_recency_is_insertion_order(spark):
    day = dt.datetime(2024, 1, 1)
    # game 2000 is the oldest game but was stored last, so it ranks first
    games = [(i, day + dt.timedelta(days=i), "H", "A") for i in range(1, 1001)]
    games.append((2000, day - dt.timedelta(days=400), "H", "A"))
    preds = [(g[0], day, 0.7) for g in games]
    scores = [(g[0], 100, 90) for g in games]
    g, p, s = tables(spark, games, preds, scores)
    recent = R.recent_outcomes(R.latest_outcome(g, p, s)).collect()
    assert len(recent) == 1000
    first = min(recent, key=lambda r: r.position)
    assert (first.position, first.game_id) == (1, 2000)
    assert 1 not in {r.game_id for r in recent}


def test_latest_outcome_tie_breaks_and_ties(spark):
    tip = dt.datetime(2024, 1, 10, 20, 0)
    run = tip - dt.timedelta(days=1)
    games = [(1, tip, "H", "A")]
    preds = [(1, run, 0.4), (1, run, 0.6), (1, run - dt.timedelta(days=1), 0.9)]
    scores = [(1, 100, 100), (1, 100, 100)]
    g, p, s = tables(spark, games, preds, scores)
    latest = R.latest_outcome(g, p, s).collect()
    assert len(latest) == 1
    r = latest[0]
    # a tie scores as a home loss; 0.6 predicts a home win
    assert (r.win_pred, r.game_result, r.predicted_winner, r.correct_prediction) == (0.6, 0, 1, 0)


def test_board_filters_by_utc_then_eastern_date(spark):
    as_of = "2024-01-25 05:30:00"
    games = [(1, dt.datetime(2024, 1, 25, 2, 0), " Harbor Owls\t", "Mesa Foxes "),
             (2, dt.datetime(2024, 1, 25, 6, 0), "B", "C"),
             (3, dt.datetime(2024, 1, 24, 23, 0), "D", "E"),
             (4, dt.datetime(2024, 1, 26, 0, 30), "F", "G")]
    run = dt.datetime(2024, 1, 24, 5, 30)
    preds = [(1, run, 0.8887), (2, run, 0.392), (2, run - dt.timedelta(days=1), 0.9),
             (3, run, 0.5), (4, run, 0.61), (4, run, 0.1)]
    g, p, _ = tables(spark, games, preds, [])
    latest = {r.game_id: r for r in R.latest_prediction(p, g, as_of).collect()}
    assert sorted(latest) == [1, 2, 4]
    assert latest[2].win_pred == 0.392 and latest[4].win_pred == 0.61
    board = R.forecast_board(p, g, as_of).orderBy("position").collect()
    assert [(r.position, r.game_id, r.game_date, r.home, r.away, r.win_pred) for r in board] == [
        (1, 2, "2024-01-25 01:00", "B", "C", "39.2%"),
        (2, 4, "2024-01-25 19:30", "F", "G", "61.0%")]


def test_trailing_accuracy_divides_first(spark):
    day = dt.datetime(2024, 1, 1)
    games = [(i, day, "H", "A") for i in range(1, 202)]
    preds = [(i, day, 0.9 if i > 86 else 0.1) for i in range(1, 202)]
    scores = [(i, 100, 90) for i in range(1, 202)]
    g, p, s = tables(spark, games, preds, scores)
    tr = {r.description: r for r in R.trailing_accuracy(
        R.recent_outcomes(R.latest_outcome(g, p, s))).collect()}
    assert tr["Last 200 Games"].hits == 115
    assert R.format_accuracy(R.trailing_accuracy(R.recent_outcomes(R.latest_outcome(
        g, p, s)))).where("game_count = 200").collect()[0] \
        .accuracy_text == "57%"


def test_named_jobs_answer_for_another_date(spark, sf001):
    early = "2024-01-10 05:30:00"
    due = {r.game_id for r in jobs.filter_upcoming(spark, sf001, as_of=early).collect()}
    assert due > {r.game_id for r in jobs.filter_upcoming(spark, sf001).collect()}
    assert {r.game_id for r in jobs.forecast(spark, sf001, as_of=early).collect()} == due
    assert jobs.forecast_board(spark, sf001, early).count() > jobs.forecast_board(spark, sf001).count()


def test_history_repeats_each_day_s_report(spark):
    """A game a day and late scores over 70 days, reported in blocks of 7, 32 and 100 days."""
    first = dt.datetime(2024, 1, 1, 12)
    day = dt.timedelta(days=1)
    ids = [(i * 37) % 211 for i in range(1, 211)]
    games = [(i, first, "H", "A") for i in ids]
    preds = [(i, first + (k // 3) * day, 0.2 + 0.6 * (i % 2)) for k, i in enumerate(ids)]
    preds += [(i, first + (k // 3 + 9) * day, 0.9) for k, i in enumerate(ids) if i % 5 == 0 and k < 180]
    scores = [(i, 100, 90 + i % 20, None if i % 7 == 0 else first + (k // 3 + i % 4) * day) for k, i in enumerate(ids)]
    g, p, _ = tables(spark, games, preds, [])
    s = spark.createDataFrame(scores, f"{SCORES}, loaded_at timestamp")
    found = {n: {tuple(r) for r in R.accuracy_history(g, p, s, n).collect()} for n in (7, 32, 100)}
    assert found[7] == found[32] == found[100] and len(found[7]) == 3 * 70
    for k in (0, 6, 7, 31, 32, 50, 69):
        end = (first + k * day).date()
        known = R.accuracy_report(g, p.where(f"date(run_date) <= '{end}'"),
                                  s.where(f"loaded_at is null or date(loaded_at) <= '{end}'"))
        assert {tuple(r) for r in known.collect()} == {r[1:] for r in found[7] if r[0] == end}
