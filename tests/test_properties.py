"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import os

from hoopcast.operators import forecast as FC
from hoopcast.operators import ingest as IG
from hoopcast.operators import listing as L
from hoopcast.sources import pages as P


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_parsing_and_first_rows_ignore_partitioning(spark):
    pages = spark.read.parquet(f"{folder()}/landed_pages.parquet")
    sd = spark.read.parquet(f"{folder()}/season_dates.parquet")
    gs = spark.read.parquet(f"{folder()}/game_source.parquet")

    def kept(p):
        batch = IG.Batch(L.classified_rows(P.pages_with_kind(p, gs, extra=("html",))))
        return sorted(tuple(r) for r in batch.kept_results().collect())

    assert kept(pages) == kept(pages.repartition(7, "url"))
    a = sorted(tuple(r) for r in P.scan_pages(pages, sd, gs).collect())
    b = sorted(tuple(r) for r in P.scan_pages(pages.repartition(5), sd, gs).collect())
    assert a == b


def test_forecast_ignores_partitioning(spark):
    scores = spark.read.parquet(f"{folder()}/scores.parquet")
    games = spark.read.parquet(f"{folder()}/games.parquet")
    as_of = "2024-03-15 05:30:00"
    one = {r.game_id: r.win_pred for r in
           FC.forecast(scores.coalesce(1), FC.upcoming(games, as_of), as_of).collect()}
    many = {r.game_id: r.win_pred for r in
            FC.forecast(scores.repartition(9), FC.upcoming(games, as_of), as_of).collect()}
    assert one.keys() == many.keys()
    for game_id, p in one.items():
        assert (p is None and many[game_id] is None) or abs(p - many[game_id]) < 1e-7
