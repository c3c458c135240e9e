"""Standings and listing histories of a few games, and single listing steps; all pages are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hoopcast.operators import ingest as IG
from hoopcast.operators import listing as L
from hoopcast.operators import seasons as SE
from hoopcast.sources.pages import pages_with_kind

import pagegen as G

TIP, DAY = dt.datetime(2024, 1, 11, 19, 0), dt.timedelta(days=1)
SEEN = [dt.datetime(2024, 1, 10, 6, 0) + k * DAY for k in range(6)]


def season(spark):
    game = lambda score=None, **more: G.row(TIP, "Pine Bears", "Mesa Foxes", score=score, **more)
    other = G.row(TIP + DAY, "Mesa Foxes", "Harbor Owls", score=G.box(80, 80))
    corrected = G.page([game(G.box(90, 85)), other], results=True)
    bad = [G.row(None, "Pine Bears", "River Hawks", score=G.box(70, 60), esd=""), G.row(TIP, "A", "B", score=((70, [1, "x", 2, 3]), (60, [1] * 4)))]
    return G.landed(spark, [
        (1, G.SCHEDULE_URL, SEEN[0], G.page([game()], results=False)),
        (2, G.SCHEDULE_URL, SEEN[1], G.page([game(status="Postp."), game(status="Postp.")], results=False)),
        (3, G.RESULTS_URL, SEEN[4], corrected),
        (4, G.RESULTS_URL, SEEN[3], G.page([game(G.box(84, 85)), *bad], results=True)),  # lands after a later fetch
        (5, G.RESULTS_URL, SEEN[5], corrected),
        (6, "https://scores.test/unknown", SEEN[5], corrected)])


def test_standings_take_the_last_result_of_each_game(spark):
    _, source = G.season_tables(spark)
    source = source.union(source)  # stored twice
    found = SE.standings(L.classified_rows(pages_with_kind(season(spark), source, extra=("html",))), source)
    assert {r.team: tuple(r)[1:] for r in found.collect()} == {
        "Pine Bears": (1, "Pine Bears", 1, 1, 0, 1.0, 90, 85), "Mesa Foxes": (2, "Mesa Foxes", 2, 0, 1, 0.0, 165, 170),
        "Harbor Owls": (2, "Harbor Owls", 1, 0, 0, 0.0, 80, 80)}


def test_history_joins_listings_that_say_the_same(spark):
    _, source = G.season_tables(spark)
    found = SE.history(SE.listed_pages(season(spark), source)).where("home = 'Pine Bears'").orderBy("version").collect()
    assert [tuple(r)[3:7] + (r.listings,) for r in found] == [
        (1, "unplayed", None, None, 1), (2, "postponed", None, None, 2), (3, "scored", 84, 85, 1), (4, "scored", 90, 85, 2)]
    local = spark.createDataFrame([(t,) for t in SEEN], "t timestamp").collect()
    seen = [r.t for r in local]
    assert [r.first_seen for r in found] == [seen[0], seen[1], seen[3], seen[4]] and found[3].last_seen == seen[5]
    assert [r.replaced_at for r in found] == [seen[1], seen[3], seen[4], None]


def test_single_listing_steps(spark):
    """The first results row goes even if it is a game; separators go; cells are named as they stand."""
    head = '<html><body><div class="content">'
    first = head + G.row(TIP, "Pine Bears", "Mesa Foxes", score=G.box(9, 8)) + G.row(TIP, "A", "B", score=G.box(7, 6)) + "</div></body></html>"
    parted = head + G.row(TIP, "A", "B") + '<div class="clear sep"><span>Friday</span></div>' + G.row(TIP, "C", "D") + "</div></body></html>"
    pages = spark.createDataFrame([(1, first), (2, parted)], "page_id long, html string")
    rows = L.clean_rows(pages)
    assert [r.row_no for r in L.drop_header_row(rows.where("page_id = 1")).collect()] == [1]
    assert sorted(r.row_no for r in L.drop_empty_rows(rows.where("page_id = 2")).collect()) == [0, 2]
    named = L.name_cells(rows).where("page_id = 1 and row_no = 0").first().asDict()
    assert named == {"page_id": 1, "row_no": 0, "esd": TIP.strftime("%Y%m%d%H%M%S"), "status": "FT", "home": " Pine Bears\t",
                     "hscore": "9", "hq1": "2", "hq2": "2", "hq3": "2", "hq4": "3", "away": "\nMesa Foxes ", "ascore": "8",
                     "aq1": "2", "aq2": "2", "aq3": "2", "aq4": "2"}


def test_reasons_for_rejects(spark):
    _, source = G.season_tables(spark)
    found = L.rejects(L.classified_rows(pages_with_kind(season(spark), source, extra=("html",))))
    assert sorted((r.page_id, r.row_no, r.reason) for r in found.collect()) == [(4, 2, "missing_esd"), (4, 3, "bad_score")]


def test_rejects_of_odd_rows(spark):
    """The first reason counts, and only the ten score cells of a results row must be integers."""
    def listed(page, kind, row_no, esd="20240111190000", cells=29, **texts):
        found = [""] * cells
        for name, text in {**dict.fromkeys(L.SCORE_CELLS, " +7\u00a0" if kind == "results" else ""), **texts}.items():
            if L.CELL_POSITIONS[name] < cells:
                found[L.CELL_POSITIONS[name]] = text
        return page, kind, row_no, esd, found, cells

    rows = spark.createDataFrame([
        listed(1, "results", 1), listed(2, "results", 0, cells=1), listed(3, "results", 1, cells=0), listed(4, "schedule", 0, cells=0),
        listed(5, "schedule", 1, cells=30), listed(6, "results", 1, home="12a"), listed(7, "results", 1, aq4="12a"),
        listed(8, "results", 1, hq2=None), listed(9, "results", 1, hscore=None), listed(10, "results", 1, ascore="2147483648"),
        listed(11, "results", 1, hscore="None", aq1="x"), listed(12, "schedule", 1, aq1="x"), listed(13, "results", 1, esd=None, aq1="x"),
        listed(14, "schedule", 1, esd="20240231190000"), listed(15, "schedule", 1, esd=None, status="Postp."), listed(16, "results", 1, hq1="1 2")],
        "page_id long, kind string, row_no int, esd string, cells array<string>, cell_count int")
    assert {r.page_id: r.reason for r in L.rejects(L.classify_rows(rows)).collect()} == {
        3: "cell_count", 5: "cell_count", 7: "bad_score", 8: "bad_score", 10: "bad_score", 13: "missing_esd", 14: "bad_esd", 16: "bad_score"}


def test_rejects_clean_the_cells_a_few_times_only(spark):
    """The plan names the cleaned cells for the status, the scores and the result, not once for every score."""
    _, source = G.season_tables(spark)
    found = L.rejects(L.classified_rows(pages_with_kind(season(spark), source, extra=("html",))))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("transform(") <= 6


def test_rows_get_every_id_of_their_game(spark):
    games = spark.createDataFrame([(1, TIP, "A", "B"), (2, TIP, "A", "B"), (3, TIP, "AB", "")],
                                  "game_id long, game_date timestamp, home string, away string")
    rows = spark.createDataFrame([(7, TIP, "A", "B"), (8, TIP, "A", "C")], "row_no long, game_date timestamp, home string, away string")
    found = IG.attach_game_ids(rows, games).select("row_no", "game_id").collect()
    assert sorted(map(tuple, found), key=str) == [(7, 1), (7, 2), (8, None)]


def test_first_row_per_game_counts_its_copies(spark):
    rows = spark.createDataFrame([(SEEN[k], p, 1, TIP, "A", "B") for k, p in ((2, 5), (1, 9), (1, 8))],
                                 "fetched_at timestamp, page_id long, row_no int, game_date timestamp, home string, away string")
    (found,) = IG.first_per_key(rows).withColumn("late", F.col("fetched_at") > F.col("first_seen")).collect()
    assert (found.seen, found.page_id, found.late) == (3, 8, False)
