"""Typed scans, appends by name, and report publishing."""

from __future__ import annotations

import datetime as dt
import glob
import os
import subprocess

import pytest

from hoopcast import schemas
from hoopcast.plans import nightly as N
from hoopcast.sources.tables import SchemaMismatch, TableStore, scan_table


def scratch() -> str:
    return subprocess.check_output(["mktemp", "-d", "/tmp/run-XXXXXX"], text=True).strip()


def test_scan_fails_on_a_mistyped_file(spark):
    root = scratch()
    spark.createDataFrame([(1, "2024-01-01", "A", "B", None)],
                          "game_id long, game_date string, home string, away string, "
                          "loaded_at timestamp").write.parquet(f"{root}/games")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, f"{root}/games", schemas.GAMES)
    spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "A", None, None)],
                          schemas.GAMES).write.parquet(f"{root}/good")
    rows = scan_table(spark, f"{root}/good", schemas.GAMES).collect()
    assert [(r.game_id, r.home, r.away) for r in rows] == [(1, "A", None)]


def test_append_by_name_creates_and_accumulates(spark):
    store = TableStore(spark, f"{scratch()}/store")
    assert store.read("predictions").count() == 0
    rows = spark.createDataFrame([(0.25, dt.datetime(2024, 1, 1), 7)],
                                 "win_pred double, run_date timestamp, game_id long")
    store.append("predictions", rows)
    store.append("predictions", rows)
    got = store.read("predictions").collect()
    assert [(r.game_id, r.win_pred) for r in got] == [(7, 0.25), (7, 0.25)]


def test_empty_board_keeps_the_published_one(spark):
    store = TableStore(spark, f"{scratch()}/store")
    games = spark.createDataFrame([(1, dt.datetime(2024, 1, 20, 1, 0), "A", "B", None)],
                                  schemas.GAMES)
    store.append("games", games)
    store.append("predictions", spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 19), 0.6)], schemas.PREDICTIONS))
    out = f"{scratch()}/published"
    first = {r.report: r for r in N.publish_reports(store, out, "2024-01-19 05:30:00").collect()}
    assert first["board"].row_count == 1 and first["board"].replaced
    later = {r.report: r for r in N.publish_reports(store, out, "2024-02-01 05:30:00").collect()}
    assert later["board"].row_count == 0 and not later["board"].replaced
    assert later["accuracy"].replaced
    assert spark.read.parquet(f"{out}/board").count() == 1
    assert spark.read.parquet(f"{out}/accuracy").count() == 3


@pytest.mark.parametrize("odd_first", [True, False])
@pytest.mark.parametrize("drop,cast", [("away", None), (None, "game_id")])
def test_scan_fails_whichever_file_is_wrong(spark, odd_first, drop, cast):
    root = scratch()
    good = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "A", "B", None)], schemas.GAMES)
    odd = good.drop(drop) if drop else good.withColumn(cast, good[cast].cast("int"))
    for k, rows in enumerate([odd, good] if odd_first else [good, odd]):
        rows.coalesce(1).write.parquet(f"{root}/{k}")
        os.makedirs(f"{root}/games", exist_ok=True)
        os.link(*glob.glob(f"{root}/{k}/*.parquet"), f"{root}/games/part-{k}.parquet")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, f"{root}/games", schemas.GAMES)


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_tables_of_several_files_are_read_from_any_store(spark, scheme):
    """A mounted view is a store that Spark reads and PyArrow does not."""
    root = scratch()
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tables.link./in", f"file://{root}")
    folder = {"file": f"file://{root}", "viewfs": "viewfs://tables/in"}[scheme] + "/games"
    good = spark.createDataFrame([(k, dt.datetime(2024, 1, 1), "A", "B", None) for k in range(6)], schemas.GAMES).repartition(3)
    good.write.parquet(f"{root}/games")
    assert scan_table(spark, folder, schemas.GAMES).count() == 6
    good.drop("away").coalesce(1).write.mode("append").parquet(f"{root}/games")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, folder, schemas.GAMES)
