"""The streaming load stores the same games and scores however it is batched."""

from __future__ import annotations

import os
import subprocess

import pytest

from pyspark.sql import functions as F

from hoopcast.plans import jobs
from hoopcast.sources.tables import TableStore
from hoopcast.streaming import refresh as ST

from test_ingest import even_forecasts, scenario


def scratch() -> str:
    return subprocess.check_output(["mktemp", "-d", "/tmp/run-XXXXXX"], text=True).strip()


def stored(store):
    games = sorted((r.game_date, r.home, r.away) for r in store.read("games").collect())
    scores = sorted((r.game_date, r.home, r.away, r.hscore, r.ascore)
                    for r in store.read("scores").collect())
    return games, scores


def run_stream(spark, seed, pages, sd, gs, pages_per_batch, stop_after=None):
    root = scratch()
    store = TableStore(spark, f"{root}/store", seed=seed)
    loaded, load_batch = [], ST.load_batch

    def counted(store, batch, *tables):
        loaded.append(sorted(r.page_id for r in batch.select("page_id").collect()))
        return load_batch(store, batch, *tables)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ST, "load_batch", counted)
        if stop_after is not None:
            ST.run(pages.where(f"page_id <= {stop_after}"), store, sd, gs, f"{root}/progress", pages_per_batch)
        ST.run(pages, store, sd, gs, f"{root}/progress", pages_per_batch)
        ST.run(pages, store, sd, gs, f"{root}/progress", pages_per_batch)  # nothing is left to load
    assert sum(loaded, []) == [1, 2, 3, 4] and max(map(len, loaded)) <= pages_per_batch
    return stored(store), sorted(tuple(r) for r in ST.changes(store).collect())


def test_batching_and_restart_do_not_change_the_result(spark, monkeypatch):
    even_forecasts(monkeypatch)
    seed, pages, sd, gs = scenario(spark)
    whole = run_stream(spark, seed, pages.orderBy("fetched_at"), sd, gs, 100)
    one_by_one = run_stream(spark, seed, pages, sd, gs, 1)
    restarted = run_stream(spark, seed, pages, sd, gs, 2, stop_after=2)
    assert whole == one_by_one == restarted
    changes = whole[1]
    assert len(changes) == 6
    assert sum(1 for c in changes if c[3]) == 6          # all six keys were new
    assert sum(1 for c in changes if c[4]) == 4          # four of them were scored


def test_pages_in_one_file_or_many_give_the_same_changes(spark, sf0001, monkeypatch):
    """The named job on the smallest tables, their pages once as one file and once as a folder of files."""
    even_forecasts(monkeypatch)
    root = scratch()
    for name in os.listdir(sf0001):
        if name != "landed_pages.parquet":
            os.symlink(f"{sf0001}/{name}", f"{root}/{name}")
    spark.read.parquet(f"{sf0001}/landed_pages.parquet").repartition(3).write.parquet(f"{root}/landed_pages.parquet")
    whole, split = ({tuple(r) for r in jobs.incremental_refresh(spark, folder).collect()} for folder in (sf0001, root))
    assert whole and whole == split
    monkeypatch.setattr(ST.run, "__defaults__", (40,))
    assert {tuple(r) for r in jobs.incremental_refresh(spark, root).collect()} == whole


def test_changes_leave_out_keys_that_were_scored_before(spark, monkeypatch):
    """A game stored under two ids, one of them scored: the load scores the other, which is no news of the game."""
    even_forecasts(monkeypatch)
    seed, pages, sd, gs = scenario(spark)
    game = spark.read.parquet(f"{seed}/games.parquet").where("game_id = 1")
    game.withColumn("game_id", F.lit(900).cast("long")).write.mode("append").parquet(f"{seed}/games.parquet")
    store = TableStore(spark, f"{seed}/store", seed=seed)
    ST.run(pages, store, sd, gs, f"{store.root}/_stream")
    assert store.appended("scores").where("game_id = 900").count() == 1
    found = ST.changes(store)
    assert found.count() == 6 and found.where("not new_game").count() == 0


def test_a_large_backlog_is_cut_into_few_batches(spark):
    """Forty pages far apart: the loads' fixed cost is paid a few times, every page is in one range, in order."""
    root = scratch()
    pages = spark.range(40).select((F.col("id") * ST.PAGES_PER_BATCH + 7).alias("page_id"))
    assert ST.announce(pages.where("page_id < 100000"), f"{root}/notices") == ST.BATCHES
    assert ST.announce(pages, f"{root}/notices") == ST.BATCHES
    assert ST.announce(pages, f"{root}/notices") == 0
    ranges = sorted(tuple(r) for r in spark.read.parquet(f"{root}/notices").collect())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    ids = [r.page_id for r in pages.collect()]
    assert [sum(a <= i <= b for a, b in ranges) for i in ids] == [1] * 40
