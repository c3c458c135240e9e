"""Whole jobs: the nightly cycle, catching up a backlog, rebuilding the store.

The nightly cycle at ``as_of``:

1. select the pages fetched since the last load, by the URLs in force on
   each page's own date;
2. store unseen games and missing scores from the results pages;
3. if scores arrived, forecast every upcoming game again;
4. store unseen games from the schedule pages and forecast only those;
5. quarantine rows that cannot be loaded;
6. build the forecast board and the accuracy report and publish them.

Appends go in the order games, scores, predictions, each anti-joined
against the store first, so a cycle stopped between two writes and run
again with the same ``as_of`` writes only what is missing.  If it is not
run again, the next cycle finishes it before its own work, at the stopped
cycle's ``as_of``: the store ends as if nothing had stopped.  A finished
cycle is logged in the store's ``loads`` table; the next cycle reads the
pages fetched after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.operators import ingest as IG
from hoopcast.operators import reports as R
from hoopcast.operators.ranking import ranked
from hoopcast.schemas import KEY, SCORE_FIELDS
from hoopcast.sources.pages import scan_pages
from hoopcast.sources.tables import TableStore, materialize, publish, table_exists

DAILY_STEPS = ["new_games_from_results", "new_scores", "refreshed_forecasts",
               "new_games_from_schedule", "new_game_forecasts", "board_rows",
               "accuracy_rows", "rejects"]
WRITE_STEPS = DAILY_STEPS[:5]


def publish_reports(store: TableStore, publish_dir: str, as_of: str) -> DataFrame:
    """Write the board and the accuracy report, each to its own folder.

    The board is skipped when it has no rows, so the earlier board stays.
    Returns report, row_count, replaced.
    """
    spark = store.spark
    games, preds, scores = store.read("games"), store.read("predictions"), store.read("scores")
    board = materialize(R.forecast_board(preds, games, as_of))
    accuracy = materialize(R.accuracy_report(games, preds, scores))
    board_rows, accuracy_rows = board.count(), accuracy.count()
    if board_rows:
        publish(board, f"{publish_dir}/board", rows=board_rows)
    publish(accuracy, f"{publish_dir}/accuracy", rows=accuracy_rows)
    return spark.createDataFrame(
        [("board", board_rows, board_rows > 0), ("accuracy", accuracy_rows, True)],
        "report string, row_count bigint, replaced boolean")


def daily_run(store: TableStore, pages: DataFrame, season_dates: DataFrame,
              game_source: DataFrame, as_of: str, publish_dir: str) -> dict:
    """Run one nightly cycle; return the row count of every step.

    Write steps report the rows appended, so a repeated run reports zero
    for them; the other steps report the rows they produced.
    """
    return _cycle(store, pages, season_dates, game_source, as_of, publish_dir)[1]


def _load(store: TableStore, pages: DataFrame, season_dates: DataFrame,
          game_source: DataFrame, as_of: str) -> IG.NightlyLoad:
    """Everything a cycle stores: games, scores, forecasts and rejects."""
    load = IG.NightlyLoad(store, IG.open_batch(pages, season_dates, game_source, store, as_of), as_of)
    IG.start_load(store, as_of)
    load.ingest_results()
    load.refresh_forecasts()
    load.ingest_schedule()
    load.quarantine()
    return load


def _cycle(store: TableStore, pages: DataFrame, season_dates: DataFrame,
           game_source: DataFrame, as_of: str, publish_dir: str) -> tuple[IG.NightlyLoad, dict]:
    for stopped in IG.unfinished_loads(store, as_of):
        _load(store, pages, season_dates, game_source, stopped)
        IG.record_load(store, stopped)
    load = _load(store, pages, season_dates, game_source, as_of)
    published = {r["report"]: r["row_count"]
                 for r in publish_reports(store, publish_dir, as_of).collect()}
    counts = {step: load.report.written.get(step, 0) for step in WRITE_STEPS}
    counts["board_rows"] = published["board"]
    counts["accuracy_rows"] = published["accuracy"]
    counts["rejects"] = load.batch.rejects().count()
    IG.record_load(store, as_of)
    return load, counts


def counts_frame(spark: SparkSession, counts: dict) -> DataFrame:
    return spark.createDataFrame([(s, int(counts[s])) for s in DAILY_STEPS],
                                 "step string, row_count bigint")


def replay_backlog(store: TableStore, pages: DataFrame, season_dates: DataFrame,
                   game_source: DataFrame, first_day: dt.date, last_day: dt.date,
                   publish_dir: str, at: str = "06:00:00") -> DataFrame:
    """One nightly cycle per day from ``first_day`` to ``last_day``, in order.

    Finished days are logged in the store's ``backlog_runs`` table, so a
    stopped replay resumes at the first day not done.  A day counts all rows
    stored under its stamp, so one that was stopped midway, or before it was
    logged, gives the same rows as an uninterrupted one.
    """
    spark = store.spark
    log_path = store.path("backlog_runs")
    done = set()
    if table_exists(spark, log_path):
        done = {r["day"] for r in spark.read.parquet(log_path).select("day").distinct().collect()}
    day = first_day
    while day <= last_day:
        if day not in done:
            load, counts = _cycle(store, pages, season_dates, game_source,
                                  f"{day.isoformat()} {at}", f"{publish_dir}/{day.isoformat()}")
            counts |= load.stored_counts()
            rows = [(day, s, int(counts[s])) for s in DAILY_STEPS]
            spark.createDataFrame(rows, "day date, step string, row_count bigint") \
                .write.mode("append").parquet(log_path)
        day += dt.timedelta(days=1)
    log = spark.read.parquet(log_path)
    return log.where((F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day)))


def backfill(pages: DataFrame, season_dates: DataFrame, game_source: DataFrame) -> dict:
    """Games and scores rebuilt from every landed page, as if the store were empty.

    Returns ``games`` (one row per key, ids by key order from 1, with
    first_seen and the first results row's score, null if only scheduled)
    and ``rejects``.
    """
    kept = scan_pages(pages, season_dates, game_source, extra=("html",))
    batch = IG.Batch.parse(kept)
    results = batch.results()
    schedule = batch.schedule()
    seen = (results.select(*KEY, "fetched_at").unionByName(schedule.select(*KEY, "fetched_at"))
            .groupBy(*KEY).agg(F.min("fetched_at").alias("first_seen")))
    scored = IG.first_per_key(results, IG.BATCH_ORDER, SCORE_FIELDS) \
        .select(*KEY, *SCORE_FIELDS)
    order = [F.col("game_date"), F.col("home"), F.col("away")]
    games = ranked(seen, order, name="game_id")
    games = games.withColumn("game_id", F.col("game_id").cast("long")) \
        .join(scored, KEY, "left")
    return {"games": games.select("game_id", *KEY, "first_seen", *SCORE_FIELDS),
            "rejects": batch.rejects()}


def backfill_store(store: TableStore, pages: DataFrame, season_dates: DataFrame,
                   game_source: DataFrame, loaded_at: str) -> DataFrame:
    """Rebuild into an empty ``store``: games, scores of scored games, rejects."""
    built = backfill(pages, season_dates, game_source)
    games = materialize(built["games"])
    stamp = F.to_timestamp(F.lit(loaded_at))
    store.append("games", games.withColumn("loaded_at", stamp))
    store.append("scores", games.where(F.col("hscore").isNotNull())
                 .withColumn("loaded_at", stamp))
    store.append("rejects", built["rejects"].withColumn("loaded_at", stamp))
    return games
