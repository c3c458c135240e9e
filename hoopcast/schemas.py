"""Declared schemas of the stored tables and of the frames between steps."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["game_date", "home", "away"]
"""Natural key of a game: tip-off instant, home team, away team."""

QUARTERS = ["hq1", "hq2", "hq3", "hq4", "aq1", "aq2", "aq3", "aq4"]
SCORE_FIELDS = ["hscore", "hq1", "hq2", "hq3", "hq4",
                "ascore", "aq1", "aq2", "aq3", "aq4"]

LANDED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SEASON_DATES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

GAME_SOURCE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("results", T.StringType()),
])

GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("game_date", T.TimestampType()),
    T.StructField("home", T.StringType()),
    T.StructField("away", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SCORES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("game_date", T.TimestampType()),
    T.StructField("home", T.StringType()),
    T.StructField("hscore", T.IntegerType()),
    T.StructField("hq1", T.IntegerType()),
    T.StructField("hq2", T.IntegerType()),
    T.StructField("hq3", T.IntegerType()),
    T.StructField("hq4", T.IntegerType()),
    T.StructField("away", T.StringType()),
    T.StructField("ascore", T.IntegerType()),
    T.StructField("aq1", T.IntegerType()),
    T.StructField("aq2", T.IntegerType()),
    T.StructField("aq3", T.IntegerType()),
    T.StructField("aq4", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PREDICTIONS = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("run_date", T.TimestampType()),
    T.StructField("win_pred", T.DoubleType()),
])

QUARANTINE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LOADS = T.StructType([
    T.StructField("as_of", T.TimestampType()),
])

TABLES = {
    "landed_pages": LANDED_PAGES,
    "season_dates": SEASON_DATES,
    "game_source": GAME_SOURCE,
    "games": GAMES,
    "scores": SCORES,
    "predictions": PREDICTIONS,
    "rejects": QUARANTINE,
    "loads": LOADS,
    "started_loads": LOADS,
}

RESULT_COLUMNS = [f.name for f in SCORES.fields if f.name != "loaded_at"]
"""The fourteen columns of a stored result, without the load stamp."""
