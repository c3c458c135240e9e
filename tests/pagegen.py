"""Listing pages and a small stored league, made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import subprocess

TEAMS = ["Harbor Owls", "Mesa Foxes", "Pine Bears", "River Hawks"]
SEASON = ("lg-regular", dt.date(2024, 1, 1), dt.date(2024, 1, 31))
SCHEDULE_URL = "https://scores.test/lg/schedule"
RESULTS_URL = "https://scores.test/lg/results"


def row(tip: dt.datetime | None, home: str, away: str, score=None, status=None,
        esd: str | None = None, cells: int = 29) -> str:
    c = [""] * max(cells, 29)
    c[2] = status or ("FT" if score else "7:30 PM ET")
    c[3], c[17] = f" {home}\t", f"\n{away} "
    if score:
        (hs, hq), (as_, aq) = score
        c[5], c[19] = str(hs), str(as_)
        for i, q in enumerate(hq):
            c[9 + i] = "" if q is None else str(q)
        for i, q in enumerate(aq):
            c[23 + i] = str(q)
    stamp = esd if esd is not None else tip.strftime("%Y%m%d%H%M%S")
    attr = "" if stamp == "" else f' data-esd="{stamp}"'
    return f'<div class="row clear"{attr}>' + "".join(f"<div>{x}</div>" for x in c[:cells]) \
        + "</div>"


def page(rows: list[str], results: bool) -> str:
    head = '<div class="clear"><div>Results</div></div>' if results else \
        '<div class="clear sep"><span>Today</span></div>'
    return f'<html><body><div class="content">{head}{"".join(rows)}</div></body></html>'


def box(h: int, a: int):
    """A box score whose quarters add up to the totals."""
    hq = [h // 4, h // 4, h // 4, h - 3 * (h // 4)]
    aq = [a // 4, a // 4, a // 4, a - 3 * (a // 4)]
    return (h, hq), (a, aq)


def history(start: dt.datetime):
    """Two rounds of every pairing, with both home wins and home losses."""
    games = []
    for k, (home, away) in enumerate(itertools.permutations(TEAMS, 2)):
        for r in range(2):
            tip = start + dt.timedelta(hours=6 * (2 * k + r))
            h = 95 + (7 * k + 11 * r) % 23
            a = 95 + (5 * k + 13 * r) % 21
            games.append((tip, home, away, h, a))
    return games


def write_seed(spark, games, scores, predictions=()):
    folder = subprocess.check_output(["mktemp", "-d", "/tmp/run-XXXXXX"], text=True).strip()
    spark.createDataFrame(games, "game_id long, game_date timestamp, home string, "
                          "away string, loaded_at timestamp") \
        .write.parquet(f"{folder}/games.parquet")
    spark.createDataFrame(scores, "game_id long, game_date timestamp, home string, "
                          "hscore int, hq1 int, hq2 int, hq3 int, hq4 int, away string, "
                          "ascore int, aq1 int, aq2 int, aq3 int, aq4 int, "
                          "loaded_at timestamp").write.parquet(f"{folder}/scores.parquet")
    spark.createDataFrame(list(predictions), "game_id long, run_date timestamp, win_pred double") \
        .write.parquet(f"{folder}/predictions.parquet")
    return folder


def seeded_league(spark, loaded_at: dt.datetime):
    """A store of 24 scored games and the season tables; returns (folder, games)."""
    past = history(dt.datetime(2024, 1, 2, 0, 0))
    games, scores = [], []
    for i, (tip, home, away, h, a) in enumerate(past, start=1):
        games.append((i, tip, home, away, loaded_at))
        (hs, hq), (as_, aq) = box(h, a)
        scores.append((i, tip, home, hs, *hq, away, as_, *aq, loaded_at))
    return write_seed(spark, games, scores), past


def season_tables(spark):
    sd = spark.createDataFrame([SEASON], "category string, start_date date, end_date date")
    gs = spark.createDataFrame([(SEASON[0], SCHEDULE_URL, RESULTS_URL)],
                               "category string, page string, results string")
    return sd, gs


def landed(spark, pages):
    return spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, "
                                 "html string")
