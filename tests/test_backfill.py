"""Rebuilding games and scores from landed pages into an empty store."""

from __future__ import annotations

import datetime as dt
import subprocess

from hoopcast.plans import nightly as N
from hoopcast.sources.tables import TableStore

from test_ingest import scenario


def test_backfill_numbers_keys_and_keeps_first_scores(spark):
    _, pages, sd, gs = scenario(spark)
    root = subprocess.check_output(["mktemp", "-d", "/tmp/run-XXXXXX"], text=True).strip()
    store = TableStore(spark, f"{root}/store")
    games = N.backfill_store(store, pages, sd, gs, "2024-01-11 06:00:00").orderBy("game_id")
    rows = games.collect()
    keys = [(r.game_date, r.home, r.away) for r in rows]
    assert [r.game_id for r in rows] == list(range(1, len(rows) + 1))
    assert keys == sorted(keys)
    by_key = {(r.home, r.away, r.game_date): r for r in rows}
    t1 = dt.datetime(2024, 1, 10, 23, 0)
    # page 4 was fetched first, so its copy of the game wins
    first = by_key[("Harbor Owls", "Pine Bears", t1)]
    assert (first.hscore, first.ascore) == (101, 99)
    assert first.first_seen == dt.datetime(2024, 1, 9, 5, 0)
    scheduled = by_key[("Mesa Foxes", "River Hawks", dt.datetime(2024, 1, 12, 0, 30))]
    assert scheduled.hscore is None and scheduled.aq4 is None
    assert store.read("games").count() == len(rows)
    assert store.read("scores").count() == sum(1 for r in rows if r.hscore is not None)
    assert {r.reason for r in store.read("rejects").collect()} == {"bad_esd", "cell_count"}
