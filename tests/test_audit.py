"""Checks of pages and store against each other, on a small league made up for the tests."""

from __future__ import annotations

import datetime as dt

from hoopcast.operators import audit as AU
from hoopcast.operators import ingest as IG
from hoopcast.sources import pages as P

import pagegen as G

TIP = dt.datetime(2024, 1, 10, 19, 0)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def test_coverage_counts_pages_and_gaps(spark):
    good = G.page([G.row(TIP, "A", "B", score=G.box(90, 80)), G.row(TIP, "C", "D", score=G.box(90, 80), esd="x")], results=True)
    pages = G.landed(spark, [
        (1, G.RESULTS_URL, dt.datetime(2024, 1, 2, 5), good), (2, G.RESULTS_URL, dt.datetime(2024, 1, 2, 6), None),
        (3, G.RESULTS_URL, dt.datetime(2024, 1, 3, 5), "<html>sorry</html>"),
        (4, G.RESULTS_URL, dt.datetime(2024, 1, 5, 5), G.page([], results=True)),  # only a header still is a listing
        (5, G.RESULTS_URL + "/", dt.datetime(2024, 1, 4, 5), good)])
    rows = AU.source_coverage(pages, *G.season_tables(spark)).collect()
    found = {(r.kind, r.day.day): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows) == 8
    assert found["results", 2] == (2, 1, 0, 1, 1, 0)
    assert found["results", 3] == (1, 0, 1, 0, 0, 1)
    assert found["results", 4] == (0, 0, 0, 0, 0, 2)
    assert found["results", 5] == (1, 0, 0, 1, 0, 0)
    assert [found["schedule", d][-1] for d in (2, 3, 4, 5)] == [1, 2, 3, 4]


def test_withdrawn_games_follow_the_last_page_before_tip_off(spark):
    def page(number, before, rows):
        return number, G.SCHEDULE_URL, TIP - before, G.page(rows, results=False)

    pages = G.landed(spark, [
        page(1, 3 * DAY, [G.row(TIP, "A", "B"), G.row(TIP, "C", "D", status="Postp."), G.row(TIP, "E", "F")]),
        page(2, 2 * DAY, [G.row(TIP, "A", "B", status="Postp."), G.row(TIP, "C", "D"),
                          G.row(TIP + 5 * HOUR, "E", "F"), G.row(TIP - 5 * HOUR, "E", "F"), G.row(TIP + 25 * HOUR, "G", "H")]),
        page(3, -HOUR, [G.row(TIP, "C", "D", status="Postp.")])])
    games = spark.createDataFrame([(k, TIP, h, a) for k, (h, a) in enumerate(["AB", "CD", "EF", "GH", "AB"])],
                                  "game_id long, game_date timestamp, home string, away string")
    rows = AU.withdrawn_games(pages, games).collect()
    assert {r.game_id: (r.reason, r.new_date, r.seen_at) for r in rows} == {
        0: ("postponed", None, TIP - 2 * DAY), 4: ("postponed", None, TIP - 2 * DAY),
        2: ("moved", TIP - 5 * HOUR, TIP - 2 * DAY)}


def test_corrections_settle_after_one_run(spark):
    first = G.page([G.row(TIP, "A", "B", score=G.box(90, 80)), G.row(TIP, "C", "D", score=G.box(70, 60))], results=True)
    final = G.page([G.row(TIP, "A", "B", score=G.box(90, 95))], results=True)
    pages = G.landed(spark, [(1, G.RESULTS_URL, TIP + 2 * HOUR, first), (2, G.RESULTS_URL, TIP + 3 * HOUR, final)])
    batch = IG.Batch.parse(P.pages_with_kind(pages, G.season_tables(spark)[1], extra=("html",)))

    def stored(game_id, home, away, h, a):
        (hs, hq), (as_, aq) = G.box(h, a)
        return game_id, TIP, home, hs, *hq, away, as_, *aq, None

    names = [(1, "A", "B"), (2, "C", "D"), (3, "E", "F")]
    folder = G.write_seed(spark, [(k, TIP, h, a, None) for k, h, a in names],
                          [stored(1, "A", "B", 90, 80), stored(1, "A", "B", 90, 80), stored(2, "C", "D", 70, 60), stored(3, "E", "F", 1, 2)])
    games, scores = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("games", "scores"))
    out = AU.corrected_results(batch.results(), games, scores)
    assert {(r.game_id, r.hscore, r.ascore, r.corrected, r.winner_changed) for r in out.collect()} == {
        (1, 90, 95, True, True), (2, 70, 60, False, False)}
    mended = AU.with_corrections(scores, out)
    assert sorted((r.game_id, r.ascore) for r in mended.collect()) == [(1, 95), (2, 60), (3, 2)]
    again = AU.corrected_results(batch.results(), games, mended).collect()
    assert len(again) == 2 and not any(r.corrected or r.winner_changed for r in again)
