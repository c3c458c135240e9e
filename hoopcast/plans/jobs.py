"""Named jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
``<name>.parquet`` per stored table (landed_pages, season_dates,
game_source, games, scores, predictions) and returns a DataFrame.  Jobs
that load data write only to a fresh store of their own in the shared
folder (``spark.checkpoint.dir``), layered over the given tables, which
are never modified.

The stored tables are a snapshot reported on at :data:`REPORT_AS_OF`; the
next nightly load runs at :data:`LOAD_AS_OF`, and a missed week of loads
is replayed from :data:`BACKLOG_FIRST_DAY` to :data:`BACKLOG_LAST_DAY`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.functions import cells as C
from hoopcast.functions import formats as FMT
from hoopcast.functions import labels as LB
from hoopcast.functions import time as TM
from hoopcast.operators import audit as AU
from hoopcast.operators import backtest as BT
from hoopcast.operators import features as FT
from hoopcast.operators import forecast as FC
from hoopcast.operators import ingest as IG
from hoopcast.operators import leagues as LG
from hoopcast.operators import listing as L
from hoopcast.operators import model as M
from hoopcast.operators import ratings as RT
from hoopcast.operators import repair as RP
from hoopcast.operators import reports as R
from hoopcast.operators import seasons as SE
from hoopcast.plans import nightly as N
from hoopcast.plans.tables import Tables
from hoopcast.schemas import KEY
from hoopcast.sources import pages as P
from hoopcast.sources.html import extract_rows as _extract
from hoopcast.sources.tables import TableStore, materialize
from hoopcast.streaming import live as LV
from hoopcast.streaming import refresh as ST

REPORT_AS_OF = "2024-03-15 05:30:00"
LOAD_AS_OF = "2024-03-16 06:00:00"
BACKLOG_FIRST_DAY = dt.date(2024, 3, 16)
BACKLOG_LAST_DAY = dt.date(2024, 3, 22)

# Pieces of the SQL statements below.  Each ``<NAME>_SQL`` constant states,
# in DuckDB SQL over views named after the stored tables, what the job of
# that name returns; tests compare the two.
_SQL_DISTINCT_RESULTS = """SELECT DISTINCT game_id, game_date, home, hscore, hq1, hq2, hq3, hq4,
       away, ascore, aq1, aq2, aq3, aq4 FROM scores"""
_SQL_WINDOW = f"""WITH d AS ({_SQL_DISTINCT_RESULTS}),
w AS (SELECT CAST(row_number() OVER (ORDER BY game_date DESC, game_id DESC,
        hscore DESC NULLS LAST, ascore DESC NULLS LAST, hq1 DESC NULLS LAST,
        hq2 DESC NULLS LAST, hq3 DESC NULLS LAST, hq4 DESC NULLS LAST,
        aq1 DESC NULLS LAST, aq2 DESC NULLS LAST, aq3 DESC NULLS LAST,
        aq4 DESC NULLS LAST, home ASC, away ASC) AS INTEGER) AS position, *
      FROM d)"""
_SQL_SIDES = """s AS (
  SELECT 'home' AS side, home AS team, hscore AS pf, ascore AS pa, hq1,
         CASE WHEN hscore > ascore THEN 1 ELSE 0 END AS y FROM {src}
  UNION ALL
  SELECT 'away', away, ascore, hscore, hq1,
         CASE WHEN hscore > ascore THEN 1 ELSE 0 END FROM {src}),
t AS (SELECT side, team, CAST(sum(pf) AS BIGINT) AS points_for,
             CAST(sum(pa) AS BIGINT) AS points_against, count(hq1) AS played,
             CAST(sum(y) AS BIGINT) AS home_wins,
             sum(pf) / NULLIF(count(hq1), 0) AS points_for_avg,
             sum(pa) / NULLIF(count(hq1), 0) AS points_against_avg,
             sum(y) / NULLIF(count(hq1), 0) AS rate
      FROM s GROUP BY side, team)"""
_SQL_TEAM_STATS = f"WITH d AS ({_SQL_DISTINCT_RESULTS}),\n" + _SQL_SIDES.format(src="d")
_SQL_WINDOW_STATS = _SQL_WINDOW + ",\nwin AS (SELECT * FROM w WHERE position <= 1000),\n" + _SQL_SIDES.format(src="win")
_SQL_FEATURES_JOIN = """LEFT JOIN t h ON h.side = 'home' AND h.team = {r}.home
LEFT JOIN t a ON a.side = 'away' AND a.team = {r}.away"""
_SQL_FEATURE_COLS = """h.points_for_avg AS home_points_for, h.points_against_avg AS home_points_against,
a.points_for_avg AS away_points_for, a.points_against_avg AS away_points_against,
h.rate AS home_win_rate, a.rate AS away_loss_rate"""
_SQL_UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"
_SQL_REPORT_DAY = f"DATE '{REPORT_AS_OF[:10]}'"
_SQL_LATEST_PRED = f"""WITH up AS (SELECT game_id, game_date, home, away FROM games
            WHERE {_SQL_UTC_DAY.format(c='game_date')} >= {_SQL_REPORT_DAY}),
j AS (SELECT p.game_id, p.run_date, p.win_pred, up.game_date, up.home, up.away,
             row_number() OVER (PARTITION BY p.game_id
                                ORDER BY p.run_date DESC, p.win_pred DESC) AS rk
      FROM predictions p JOIN up ON up.game_id = p.game_id),
latest AS (SELECT game_id, run_date, {_SQL_UTC_DAY.format(c='run_date')} AS run_day, game_date,
                  home, away, win_pred FROM j WHERE rk = 1)"""
_SQL_OUTCOMES = """o AS (
  SELECT p.run_date AS predict_date, g.game_date, g.game_id, g.home, s.hscore, s.ascore,
         g.away, p.win_pred,
         CASE WHEN s.hscore > s.ascore THEN 1 ELSE 0 END AS game_result,
         CASE WHEN p.win_pred >= 0.5 THEN 1 ELSE 0 END AS predicted_winner,
         CASE WHEN (CASE WHEN s.hscore > s.ascore THEN 1 ELSE 0 END)
                 = (CASE WHEN p.win_pred >= 0.5 THEN 1 ELSE 0 END) THEN 1 ELSE 0 END
           AS correct_prediction
  FROM games g JOIN predictions p ON p.game_id = g.game_id
  JOIN scores s ON s.game_id = g.game_id{pre})"""
_SQL_LATEST_OUT = """lo AS (SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY predict_date DESC,
         win_pred DESC, hscore DESC, ascore DESC) AS rk FROM o) WHERE rk = 1)"""
_SQL_RECENT = """ro AS (SELECT CAST(row_number() OVER (ORDER BY game_id DESC) AS INTEGER) AS position,
  game_id, game_date, win_pred, game_result, predicted_winner, correct_prediction
  FROM lo ORDER BY game_id DESC LIMIT 1000)"""
_SQL_TRAILING = """h AS (SELECT * FROM (VALUES (50), (100), (200)) v(n)),
tr AS (SELECT 'Last ' || h.n || ' Games' AS description, CAST(h.n AS INTEGER) AS game_count,
  CAST(coalesce(sum(CASE WHEN ro.position <= h.n + 1 THEN ro.correct_prediction END), 0)
       AS BIGINT) AS hits,
  coalesce(sum(CASE WHEN ro.position <= h.n + 1 THEN ro.correct_prediction END), 0)
       / h.n AS accuracy,
  avg(CASE WHEN ro.position <= h.n THEN ro.correct_prediction END) AS exact_accuracy
  FROM h LEFT JOIN ro ON true GROUP BY h.n)"""
_SQL_ACC_TEXT = "CAST(CAST(round_even(accuracy * 100, 0) AS BIGINT) AS VARCHAR) || '%'"
_SQL_PHASE_DAYS = """pd AS (SELECT CAST(unnest(range(sd.start_date, sd.end_date + INTERVAL 1 DAY,
                                           INTERVAL 1 DAY)) AS DATE) AS day,
                   sd.category, sd.start_date, sd.end_date, gs.page, gs.results
            FROM season_dates sd JOIN game_source gs ON gs.category = sd.category
            WHERE sd.start_date IS NOT NULL AND sd.end_date IS NOT NULL
              AND sd.start_date <= sd.end_date)"""
_SQL_FIRST = """fs AS (SELECT day, category, page, results FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY start_date DESC,
         category ASC NULLS LAST, page ASC NULLS LAST, results ASC NULLS LAST) AS rk
  FROM {src}) WHERE rk = 1)"""
_SQL_PROB_TEXT = """CASE WHEN win_pred IS NULL THEN NULL ELSE
  CAST(c // 100 AS VARCHAR) || '.' ||
  CASE WHEN c % 100 % 10 = 0 THEN CAST(c % 100 // 10 AS VARCHAR)
       ELSE lpad(CAST(c % 100 AS VARCHAR), 2, '0') END || '%' END"""

_SQL_TRAILING_REPORT = "WITH " + _SQL_OUTCOMES.format(pre="{pre}") + ",\n" + _SQL_LATEST_OUT + ",\n" + _SQL_RECENT + ",\n" + _SQL_TRAILING


# ---------------------------------------------------------------- pages
def _all_rows(t: Tables) -> DataFrame:
    return L.clean_rows(t.landed_pages.select("page_id", "html"))


def _kind_rows(t: Tables, kind: str) -> DataFrame:
    pages = P.pages_with_kind(t.landed_pages, t.game_source, extra=("html",))
    return L.clean_rows(pages.where(F.col("kind") == kind),
                        keep=("page_id", "url", "fetched_at", "kind"))


def extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed page's listing rows: data-esd and raw cell texts."""
    t = Tables(spark, tables_dir)
    return _extract(t.landed_pages.select("page_id", "html"))


def strip_mojibake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing cells with the mis-encoded U+00C3 U+009F pair removed."""
    t = Tables(spark, tables_dir)
    rows = _extract(t.landed_pages.select("page_id", "html"))
    return rows.select("page_id", "row_no", C.strip_mojibake(F.col("cells")).alias("cells"),
                       C.mojibake_changes(F.col("cells")).alias("changed"))


def name_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """29-cell listing rows with their useful cells named, raw."""
    return L.name_cells(_all_rows(Tables(spark, tables_dir)))


def trim_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names of listing rows without surrounding Unicode white space."""
    named = L.name_cells(_all_rows(Tables(spark, tables_dir)))
    return named.select("page_id", "row_no", C.trim_unicode(F.col("home")).alias("home"),
                        C.trim_unicode(F.col("away")).alias("away"))


def parse_game_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing row's data-esd read as a UTC tip-off."""
    rows = _extract(Tables(spark, tables_dir).landed_pages.select("page_id", "html"))
    return rows.select("page_id", "row_no", "esd",
                       C.parse_game_time(F.col("esd")).alias("game_date"))


def cast_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten score cells of 29-cell rows as integers (null if not integers)."""
    named = L.name_cells(_all_rows(Tables(spark, tables_dir)))
    return named.select("page_id", "row_no",
                        *[C.cast_score(F.col(n)).alias(n) for n in L.SCORE_CELLS])


def stamp_scrape_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed page's UTC fetch date as yyyyMMdd."""
    pages = Tables(spark, tables_dir).landed_pages
    return pages.select("page_id", C.stamp_scrape_date(F.col("fetched_at")).alias("scrape_date"))


STAMP_SCRAPE_DATE_SQL = """SELECT page_id,
  CAST(strftime(timezone('UTC', fetched_at), '%Y%m%d') AS INTEGER) AS scrape_date
FROM landed_pages"""


def drop_header_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results-page rows after each page's header row."""
    rows = L.drop_header_row(_kind_rows(Tables(spark, tables_dir), P.RESULTS))
    return rows.select("page_id", "row_no", "cell_count")


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule-page rows with at least one cell."""
    rows = L.drop_empty_rows(_kind_rows(Tables(spark, tables_dir), P.SCHEDULE))
    return rows.select("page_id", "row_no", "cell_count")


def filter_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results rows that carry a home total (the test for a completed game)."""
    rows = L.drop_header_row(_kind_rows(Tables(spark, tables_dir), P.RESULTS))
    named = L.name_cells(rows)
    return named.where(C.is_completed(F.col("hscore"))).select("page_id", "row_no",
                                                               "status", "hscore")


def filter_unplayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows whose home total is exactly empty."""
    named = L.name_cells(_kind_rows(Tables(spark, tables_dir), P.SCHEDULE))
    return named.where(C.is_unplayed(F.col("hscore"))).select("page_id", "row_no", "status")


def filter_not_postponed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows whose status does not match 'Postp.'."""
    named = L.name_cells(_kind_rows(Tables(spark, tables_dir), P.SCHEDULE))
    return named.where(~C.is_postponed(F.col("status"))).select("page_id", "row_no", "status")


def _classified_by_url(t: Tables, kind: str | None = None) -> DataFrame:
    pages = P.pages_with_kind(t.landed_pages, t.game_source, extra=("html",))
    if kind is not None:
        # Filters do not pass through the parser, so select pages before it.
        pages = pages.where(F.col("kind") == kind)
    return L.classified_rows(pages)


def parse_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed box scores from every results page."""
    return L.valid_results(_classified_by_url(Tables(spark, tables_dir), P.RESULTS))


def parse_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unplayed, not postponed games from every schedule page."""
    return L.valid_schedule(_classified_by_url(Tables(spark, tables_dir), P.SCHEDULE))


def reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows that cannot be loaded, with the reason."""
    return L.rejects(_classified_by_url(Tables(spark, tables_dir)))


# -------------------------------------------------------------- sources
def active_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day with landed pages, the season phases in force and their URLs."""
    t = Tables(spark, tables_dir)
    return P.active_source(t.landed_pages, t.season_dates, t.game_source)


ACTIVE_SOURCE_SQL = "WITH " + _SQL_PHASE_DAYS + """,
days AS (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM landed_pages)
SELECT pd.* FROM pd WHERE pd.day IN (SELECT day FROM days)"""


def first_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day with landed pages, the one URL pair to poll."""
    t = Tables(spark, tables_dir)
    return P.first_source(P.active_source(t.landed_pages, t.season_dates, t.game_source))


FIRST_SOURCE_SQL = "WITH " + _SQL_PHASE_DAYS + """,
days AS (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM landed_pages),
act AS (SELECT pd.* FROM pd WHERE pd.day IN (SELECT day FROM days)),
""" + _SQL_FIRST.format(src="act") + "\nSELECT * FROM fs"


def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages fetched from the URL in force on their own date, with kind and category."""
    t = Tables(spark, tables_dir)
    return P.scan_pages(t.landed_pages, t.season_dates, t.game_source)


SCAN_PAGES_SQL = "WITH " + _SQL_PHASE_DAYS + ",\n" + _SQL_FIRST.format(src="pd") + """
SELECT lp.page_id, lp.url, lp.fetched_at,
       CASE WHEN lp.url = fs.results THEN 'results' ELSE 'schedule' END AS kind, fs.category
FROM landed_pages lp JOIN fs ON fs.day = CAST(timezone('UTC', lp.fetched_at) AS DATE)
WHERE lp.url = fs.results OR lp.url = fs.page"""


def _scanned_batch(t: Tables, kind: str | None = None) -> IG.Batch:
    """The rows of pages in force: of one kind of page, or of both, then parsed once and stored."""
    kept = P.scan_pages(t.landed_pages, t.season_dates, t.game_source, extra=("html",))
    if kind is None:
        return IG.Batch.parse(kept)
    return IG.Batch(L.classified_rows(kept.where(F.col("kind") == kind)))


def new_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games on the pages in force that the store does not hold yet."""
    t = Tables(spark, tables_dir)
    batch = _scanned_batch(t)
    rows = batch.results().select(*KEY, "fetched_at") \
        .unionByName(batch.schedule().select(*KEY, "fetched_at"))
    keys = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("seen"),
                                  F.min("fetched_at").alias("first_seen"))
    return IG.missing_keys(keys, t.games)


def assign_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New games numbered after the highest stored id, in key order."""
    t = Tables(spark, tables_dir)
    games = t.games
    fresh = new_games(spark, tables_dir).select(*KEY)
    return IG.assign_game_ids(fresh, IG.max_game_id(games) + 1).select("game_id", *KEY)


def unscored_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored games with no stored score."""
    t = Tables(spark, tables_dir)
    return IG.unscored_games(t.games, t.scores)


UNSCORED_GAMES_SQL = """SELECT game_id, game_date, home, away FROM games g
WHERE NOT EXISTS (SELECT 1 FROM scores s WHERE s.game_id = g.game_id)"""


def new_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed results matched to stored games that still lack a score."""
    t = Tables(spark, tables_dir)
    kept = _scanned_batch(t, L.RESULTS).kept_results()
    return IG.match_scores(kept, IG.unscored_games(t.games, t.scores))


def attach_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored game id of every valid schedule row (null if none)."""
    t = Tables(spark, tables_dir)
    rows = _scanned_batch(t, L.SCHEDULE).schedule()
    return IG.attach_game_ids(rows, t.games).select("page_id", "row_no", "game_id")


def append_table(spark: SparkSession, tables_dir: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """The scores table after appending the new score rows by column name."""
    t = Tables(spark, tables_dir)
    store = t.store("append")
    rows = materialize(new_scores(spark, tables_dir))
    store.append("scores", rows.withColumn("loaded_at", TM.as_instant(as_of)))
    return store.read("scores")


# -------------------------------------------------------- stored tables
def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The games table read with its declared schema (fails on a mismatch)."""
    return Tables(spark, tables_dir).games


SCAN_TABLE_SQL = "SELECT game_id, game_date, home, away, loaded_at FROM games"


def natural_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's text key: tip-off, home and away run together."""
    g = Tables(spark, tables_dir).games
    return g.select("game_id", C.natural_key(F.col("game_date"), F.col("home"),
                                             F.col("away")).alias("natural_key"))


NATURAL_KEY_SQL = """SELECT game_id,
  strftime(timezone('UTC', game_date), '%Y-%m-%d %H:%M:%S') || home || away AS natural_key
FROM games"""


def to_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's UTC tip-off date."""
    g = Tables(spark, tables_dir).games
    return g.select("game_id", TM.to_day(F.col("game_date")).alias("game_day"))


TO_DAY_SQL = f"SELECT game_id, {_SQL_UTC_DAY.format(c='game_date')} AS game_day FROM games"


def to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's US Eastern wall-clock tip-off."""
    g = Tables(spark, tables_dir).games
    return g.select("game_id", TM.to_local_time(F.col("game_date")).alias("local_time"))


TO_LOCAL_TIME_SQL = "SELECT game_id, timezone('America/New_York', game_date) AS local_time FROM games"


def format_game_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's US Eastern tip-off as 'yyyy-MM-dd HH:mm'."""
    g = Tables(spark, tables_dir).games
    return g.select("game_id", TM.format_game_time(F.col("game_date")).alias("game_time"))


FORMAT_GAME_TIME_SQL = """SELECT game_id,
  strftime(timezone('America/New_York', game_date), '%Y-%m-%d %H:%M') AS game_time FROM games"""


def format_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored forecast as a percentage text."""
    p = Tables(spark, tables_dir).predictions
    return p.select("game_id", "run_date", "win_pred",
                    FMT.format_probability(F.col("win_pred")).alias("win_pred_text"))


FORMAT_PROBABILITY_SQL = f"""SELECT game_id, run_date, win_pred, {_SQL_PROB_TEXT} AS win_pred_text
FROM (SELECT *, CAST(round(round_even(win_pred * 100, 2) * 100) AS BIGINT) AS c
      FROM predictions)"""


def label_home_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored result labelled 1 for a home win, else 0."""
    s = Tables(spark, tables_dir).scores
    return s.select("game_id", "hscore", "ascore",
                    LB.home_win(F.col("hscore"), F.col("ascore")).alias("home_win"))


LABEL_HOME_WIN_SQL = """SELECT game_id, hscore, ascore,
  CASE WHEN hscore > ascore THEN 1 ELSE 0 END AS home_win FROM scores"""


def predicted_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored forecast as a predicted winner at 0.5."""
    p = Tables(spark, tables_dir).predictions
    return p.select("game_id", "run_date", "win_pred",
                    LB.predicted_winner(F.col("win_pred")).alias("predicted_winner"))


PREDICTED_WINNER_SQL = """SELECT game_id, run_date, win_pred,
  CASE WHEN win_pred >= 0.5 THEN 1 ELSE 0 END AS predicted_winner FROM predictions"""


def correct_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forecast of a scored game marked right or wrong."""
    t = Tables(spark, tables_dir)
    o = R.prediction_outcomes(t.games, t.predictions, t.scores)
    return o.select("game_id", F.col("predict_date").alias("run_date"), "win_pred",
                    "hscore", "ascore", F.col("correct_prediction").alias("correct"))


CORRECT_PREDICTION_SQL = "WITH " + _SQL_OUTCOMES.format(pre="") + """
SELECT game_id, predict_date AS run_date, win_pred, hscore, ascore, correct_prediction AS correct
FROM o"""


# ------------------------------------------------------------- features
def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results with exact repeats collapsed."""
    return FT.distinct_rows(Tables(spark, tables_dir).scores)


DISTINCT_ROWS_SQL = _SQL_DISTINCT_RESULTS


def training_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest 1,000 distinct results league-wide."""
    return FT.training_window(FT.distinct_rows(Tables(spark, tables_dir).scores))


TRAINING_WINDOW_SQL = _SQL_WINDOW + "\nSELECT * FROM w WHERE position <= 1000"


def _all_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.team_stats(FT.distinct_rows(Tables(spark, tables_dir).scores))


def team_point_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points scored and conceded per team and side."""
    return _all_stats(spark, tables_dir).select("side", "team", "points_for", "points_against")


TEAM_POINT_TOTALS_SQL = _SQL_TEAM_STATS + "\nSELECT side, team, points_for, points_against FROM t"


def team_games_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games per team and side, counted as rows with a first home quarter."""
    return _all_stats(spark, tables_dir).select("side", "team", "played")


TEAM_GAMES_PLAYED_SQL = _SQL_TEAM_STATS + "\nSELECT side, team, played FROM t"


def team_point_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean points scored and conceded per team and side."""
    return _all_stats(spark, tables_dir).select("side", "team", "points_for_avg",
                                                "points_against_avg")


TEAM_POINT_AVERAGES_SQL = _SQL_TEAM_STATS + \
    "\nSELECT side, team, points_for_avg, points_against_avg FROM t"


def team_home_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-team wins per team and side."""
    return _all_stats(spark, tables_dir).select("side", "team", "home_wins")


TEAM_HOME_WINS_SQL = _SQL_TEAM_STATS + "\nSELECT side, team, home_wins FROM t"


def team_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home win rate per home team, away loss rate per away team."""
    return _all_stats(spark, tables_dir).select("side", "team", "rate")


TEAM_WIN_RATE_SQL = _SQL_TEAM_STATS + "\nSELECT side, team, rate FROM t"


def team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's points for and against per game over its last 10 games per side."""
    return FT.team_form(FT.distinct_rows(Tables(spark, tables_dir).scores))


TEAM_FORM_SQL = f"""WITH d AS ({_SQL_DISTINCT_RESULTS}),
s AS (SELECT 'home' AS side, home AS team, game_id, game_date, hscore AS pf, ascore AS pa FROM d
      UNION ALL
      SELECT 'away', away, game_id, game_date, ascore, hscore FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY side, team
                                   ORDER BY game_date DESC, game_id DESC,
                                   pf DESC NULLS LAST, pa DESC NULLS LAST) AS rk FROM s)
SELECT side, team, count(*) AS games, avg(CAST(pf AS DOUBLE)) AS points_for_avg,
       avg(CAST(pa AS DOUBLE)) AS points_against_avg
FROM r WHERE rk <= 10 GROUP BY side, team"""


def _window_run(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    window = materialize(FT.training_window(FT.distinct_rows(t.scores)))
    stats = materialize(FT.team_stats(window))
    return t, window, stats


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window's rows with label and six team features."""
    _, window, stats = _window_run(spark, tables_dir)
    return FT.training_matrix(window, stats)


TRAINING_MATRIX_SQL = _SQL_WINDOW_STATS + f"""
SELECT win.position, win.game_id, win.home, win.away,
       CASE WHEN win.hscore > win.ascore THEN 1 ELSE 0 END AS home_win, {_SQL_FEATURE_COLS}
FROM win {_SQL_FEATURES_JOIN.format(r='win')}"""


def scoring_matrix(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The six team features of each upcoming game."""
    t, _, stats = _window_run(spark, tables_dir)
    targets = FC.upcoming(t.games, as_of).select("game_id", "home", "away")
    return FT.scoring_matrix(targets, stats).select("game_id", "home", "away", *FT.FEATURES)


SCORING_MATRIX_SQL = _SQL_WINDOW_STATS + f""",
up AS (SELECT * FROM games WHERE {_SQL_UTC_DAY.format(c='game_date')} >= {_SQL_REPORT_DAY})
SELECT up.game_id, up.home, up.away, {_SQL_FEATURE_COLS}
FROM up {_SQL_FEATURES_JOIN.format(r='up')}"""


# ---------------------------------------------------------------- model
def _model_run(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t, FC.prepare(t.scores)


def fit_gaussian_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes priors, means and variances per label and feature."""
    _, run = _model_run(spark, tables_dir)
    return run.forecaster.nb_parameters(spark)


FIT_GAUSSIAN_NB_SQL = _SQL_WINDOW_STATS + f""",
m AS (SELECT CASE WHEN win.hscore > win.ascore THEN 1 ELSE 0 END AS label, {_SQL_FEATURE_COLS}
      FROM win {_SQL_FEATURES_JOIN.format(r='win')}),
tm AS (SELECT * FROM m WHERE home_points_for IS NOT NULL AND home_points_against IS NOT NULL
       AND away_points_for IS NOT NULL AND away_points_against IS NOT NULL
       AND home_win_rate IS NOT NULL AND away_loss_rate IS NOT NULL),
long AS (UNPIVOT tm ON home_points_for, home_points_against, away_points_for,
         away_points_against, home_win_rate, away_loss_rate INTO NAME feature VALUE x),
eps AS (SELECT 1e-9 * max(v) AS e FROM (SELECT var_pop(x) AS v FROM long GROUP BY feature)),
n AS (SELECT count(*) AS total FROM tm)
SELECT CAST(label AS INTEGER) AS label, feature,
       (SELECT count(*) FROM tm WHERE tm.label = long.label) / (SELECT total FROM n) AS prior,
       avg(x) AS mean, var_pop(x) + (SELECT e FROM eps) AS variance
FROM long GROUP BY label, feature"""


def _stacked_rows(spark: SparkSession, tables_dir: str):
    t, run = _model_run(spark, tables_dir)
    train = run.train.where(FT.complete(*FT.FEATURES)).select(
        F.lit("train").alias("set"), F.col("position").cast("long").alias("row_id"),
        *FT.FEATURES)
    targets = FC.upcoming(t.games, REPORT_AS_OF).select("game_id", "home", "away")
    score = FT.scoring_matrix(targets, run.stats, run.small_stats).select(
        F.lit("score").alias("set"), F.col("game_id").alias("row_id"), *FT.FEATURES)
    return run, run.forecaster.with_nb_class(train.unionByName(score))


def stack_nb_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The naive Bayes class of every training and scoring row."""
    _, rows = _stacked_rows(spark, tables_dir)
    return rows.select("set", "row_id", "nb_class")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven ordered model inputs of every training and scoring row."""
    _, rows = _stacked_rows(spark, tables_dir)
    values = [F.col(c).cast("double") for c in M.STACKED]
    vector = F.when(FT.complete(*M.STACKED), F.array(*values))
    return rows.select("set", "row_id", vector.alias("features"))


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression intercept and coefficients of the stacked model."""
    _, run = _model_run(spark, tables_dir)
    return run.forecaster.coefficients(spark)


def predict_home_win(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Home-win probability of every scoring row."""
    t, run = _model_run(spark, tables_dir)
    targets = FC.upcoming(t.games, as_of).select("game_id", "game_date", "home", "away")
    return FC.score(run, targets, as_of).select("game_id", "win_pred")


def forecast(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Home-win probability of each upcoming game, trained on the latest 1,000 results."""
    t = Tables(spark, tables_dir)
    return FC.forecast(t.scores, FC.upcoming(t.games, as_of), as_of)


def forecast_all_history(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The forecast trained on every distinct stored result."""
    t = Tables(spark, tables_dir)
    return FC.forecast(t.scores, FC.upcoming(t.games, as_of), as_of,
                       window_rows=None)


def project_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast rows cut to the predictions table's columns (null forecasts left out)."""
    rows = forecast(spark, tables_dir).where(F.col("win_pred").isNotNull())
    return rows.select("game_id", "run_date", "win_pred")


def stamp_run_time(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The one run instant of every forecast target."""
    g = FC.upcoming(Tables(spark, tables_dir).games, as_of)
    return g.select("game_id", TM.as_instant(as_of).alias("run_date"))


STAMP_RUN_TIME_SQL = f"""SELECT game_id, TIMESTAMPTZ '{REPORT_AS_OF}+00' AS run_date
FROM games WHERE {_SQL_UTC_DAY.format(c='game_date')} >= {_SQL_REPORT_DAY}"""


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's results forecast from results before that day only."""
    return BT.walk_forward(FT.distinct_rows(Tables(spark, tables_dir).scores))


def backtest_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The walk-forward hit rate per month of play and over all days."""
    return BT.backtest_accuracy(walk_forward_backtest(spark, tables_dir))


def league_forecasts(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The home-win probability of each upcoming game by a model of its own league."""
    t = Tables(spark, tables_dir)
    return LG.league_forecasts(t.scores, t.games, FC.upcoming(t.games, as_of))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked model against its parts and against always backing the home side."""
    return BT.compare_models(FT.distinct_rows(Tables(spark, tables_dir).scores))


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's rating in points, adjusted for opponents and home advantage."""
    return RT.team_ratings(FT.distinct_rows(Tables(spark, tables_dir).scores))


def forecast_margin(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The expected home margin of each upcoming game."""
    games = FC.upcoming(Tables(spark, tables_dir).games, as_of)
    return RT.expected_margins(games, team_ratings(spark, tables_dir))


# -------------------------------------------------------------- reports
def predictions_with_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forecast version with its game."""
    t = Tables(spark, tables_dir)
    return R.predictions_with_games(t.predictions, t.games)


PREDICTIONS_WITH_GAMES_SQL = """SELECT p.game_id, p.run_date, p.win_pred, g.game_date, g.home, g.away
FROM predictions p JOIN games g ON g.game_id = p.game_id"""


def filter_upcoming(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Games dated today or later in UTC."""
    g = Tables(spark, tables_dir).games
    return FC.upcoming(g, as_of).select("game_id", "game_date", "home", "away")


FILTER_UPCOMING_SQL = f"""SELECT game_id, game_date, home, away FROM games
WHERE {_SQL_UTC_DAY.format(c='game_date')} >= {_SQL_REPORT_DAY}"""


def filter_upcoming_local(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Games whose US Eastern date is today (UTC) or later."""
    g = Tables(spark, tables_dir).games.withColumn("local_day", TM.local_day(F.col("game_date")))
    return g.where(F.col("local_day") >= TM.to_day(TM.as_instant(as_of))) \
        .select("game_id", "local_day")


FILTER_UPCOMING_LOCAL_SQL = f"""SELECT game_id, CAST(timezone('America/New_York', game_date) AS DATE) AS local_day
FROM games WHERE CAST(timezone('America/New_York', game_date) AS DATE) >= {_SQL_REPORT_DAY}"""


def latest_prediction(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The newest forecast of each upcoming game."""
    t = Tables(spark, tables_dir)
    return R.latest_prediction(t.predictions, t.games, as_of)


LATEST_PREDICTION_SQL = _SQL_LATEST_PRED + "\nSELECT * FROM latest"


def board_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upcoming games' newest forecasts ranked by game id."""
    latest = latest_prediction(spark, tables_dir)
    return R.board_order(latest).select("position", "game_id")


BOARD_ORDER_SQL = _SQL_LATEST_PRED + """
SELECT CAST(row_number() OVER (ORDER BY game_id) AS INTEGER) AS position, game_id FROM latest"""


def forecast_board(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The forecast board in display form."""
    t = Tables(spark, tables_dir)
    return R.forecast_board(t.predictions, t.games, as_of)


FORECAST_BOARD_SQL = _SQL_LATEST_PRED + f""",
kept AS (SELECT *, CAST(round(round_even(win_pred * 100, 2) * 100) AS BIGINT) AS c FROM latest
         WHERE CAST(timezone('America/New_York', game_date) AS DATE) >= {_SQL_REPORT_DAY})
SELECT CAST(row_number() OVER (ORDER BY game_id) AS INTEGER) AS position, game_id,
       strftime(timezone('America/New_York', game_date), '%Y-%m-%d %H:%M') AS game_date,
       regexp_replace(regexp_replace(home, '^\\s+', ''), '\\s+$', '') AS home,
       regexp_replace(regexp_replace(away, '^\\s+', ''), '\\s+$', '') AS away,
       {_SQL_PROB_TEXT} AS win_pred
FROM kept"""


def prediction_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forecast version of a scored game with its result."""
    t = Tables(spark, tables_dir)
    return R.prediction_outcomes(t.games, t.predictions, t.scores)


PREDICTION_OUTCOMES_SQL = "WITH " + _SQL_OUTCOMES.format(pre="") + "\nSELECT * FROM o"


def latest_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest forecast of each scored game with its result."""
    t = Tables(spark, tables_dir)
    return R.latest_outcome(t.games, t.predictions, t.scores)


LATEST_OUTCOME_SQL = "WITH " + _SQL_OUTCOMES.format(pre="") + ",\n" + _SQL_LATEST_OUT + \
    "\nSELECT * FROM lo"


def recent_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 scored games with the highest ids."""
    t = Tables(spark, tables_dir)
    return R.recent_from_tables(t.games, t.predictions, t.scores)


RECENT_OUTCOMES_SQL = "WITH " + _SQL_OUTCOMES.format(pre="") + ",\n" + _SQL_LATEST_OUT + ",\n" + \
    _SQL_RECENT + "\nSELECT * FROM ro"


def trailing_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and rates over the last 50, 100 and 200 outcomes."""
    return R.trailing_accuracy(recent_outcomes(spark, tables_dir))


TRAILING_ACCURACY_SQL = _SQL_TRAILING_REPORT.format(pre="") + "\nSELECT * FROM tr"


def format_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trailing hit rate as a whole percent."""
    return R.format_accuracy(trailing_accuracy(spark, tables_dir)) \
        .select("description", "accuracy_text")


FORMAT_ACCURACY_SQL = _SQL_TRAILING_REPORT.format(pre="") + f"\nSELECT description, {_SQL_ACC_TEXT} AS accuracy_text FROM tr"


def accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accuracy report in display form."""
    t = Tables(spark, tables_dir)
    return R.accuracy_report(t.games, t.predictions, t.scores)


ACCURACY_REPORT_SQL = _SQL_TRAILING_REPORT.format(pre="") + \
    f"\nSELECT description, game_count, {_SQL_ACC_TEXT} AS accuracy, exact_accuracy FROM tr"


def accuracy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accuracy report as it stood at the end of every past day."""
    t = Tables(spark, tables_dir)
    return R.accuracy_history(t.games, t.predictions, t.scores)


ACCURACY_HISTORY_SQL = f"""WITH days AS (
  SELECT CAST(unnest(range(min(d), max(d) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT {_SQL_UTC_DAY.format(c='run_date')} AS d FROM predictions)),
known AS (
  SELECT day, game_id, CAST((hscore > ascore) = (win_pred >= 0.5) AS INTEGER) AS correct,
         row_number() OVER (PARTITION BY day, game_id ORDER BY run_date DESC, win_pred DESC,
                            hscore DESC, ascore DESC) AS rk
  FROM days JOIN predictions ON {_SQL_UTC_DAY.format(c='run_date')} <= day
  JOIN (SELECT game_id, hscore, ascore, loaded_at FROM scores) s USING (game_id)
  JOIN (SELECT game_id FROM games) g USING (game_id)
  WHERE loaded_at IS NULL OR {_SQL_UTC_DAY.format(c='loaded_at')} <= day),
ro AS (SELECT day, correct, row_number() OVER (PARTITION BY day ORDER BY game_id DESC) AS position
       FROM known WHERE rk = 1),
tr AS (SELECT day, n, coalesce(sum(CASE WHEN position <= n + 1 THEN correct END), 0) / n AS accuracy,
              avg(CASE WHEN position <= n THEN correct END) AS exact_accuracy
       FROM days CROSS JOIN (VALUES (50), (100), (200)) v(n) LEFT JOIN ro USING (day) GROUP BY day, n)
SELECT day, 'Last ' || n || ' Games' AS description, CAST(n AS INTEGER) AS game_count,
       {_SQL_ACC_TEXT} AS accuracy, exact_accuracy FROM tr"""


def forecast_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest forecasts of scored games by probability bucket against the results."""
    return R.forecast_calibration(latest_outcome(spark, tables_dir))


FORECAST_CALIBRATION_SQL = "WITH " + _SQL_OUTCOMES.format(pre="") + ",\n" + _SQL_LATEST_OUT + """
SELECT CAST(least(floor(win_pred * 10), 9) AS INTEGER) AS bucket,
       least(floor(win_pred * 10), 9) / 10 AS low, (least(floor(win_pred * 10), 9) + 1) / 10 AS high,
       count(*) AS games, avg(win_pred) AS mean_forecast,
       avg(CAST(game_result AS DOUBLE)) AS home_win_share
FROM lo WHERE win_pred IS NOT NULL GROUP BY least(floor(win_pred * 10), 9)"""


def pregame_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accuracy report counting only forecasts made before tip-off."""
    t = Tables(spark, tables_dir)
    return R.accuracy_report(t.games, t.predictions, t.scores, pregame_only=True)


PREGAME_ACCURACY_REPORT_SQL = _SQL_TRAILING_REPORT.format(pre="\n  WHERE p.run_date < g.game_date") + \
    f"\nSELECT description, game_count, {_SQL_ACC_TEXT} AS accuracy, exact_accuracy FROM tr"


def publish_reports(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Publish the board and the accuracy report; one row per report."""
    t = Tables(spark, tables_dir)
    store = t.store("publish")
    return N.publish_reports(store, f"{store.root}/published", as_of)


# --------------------------------------------------------------- audits
def _pages_of_kind(t: Tables, kind: str) -> DataFrame:
    return P.pages_with_kind(t.landed_pages, t.game_source, extra=("html",)).where(F.col("kind") == kind)


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each source's pages arrived and could be read, for every day of a season phase."""
    t = Tables(spark, tables_dir)
    return AU.source_coverage(t.landed_pages, t.season_dates, t.game_source)


def withdrawn_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored games without a result that schedule pages show as postponed or moved."""
    t = Tables(spark, tables_dir)
    return AU.withdrawn_games(_pages_of_kind(t, P.SCHEDULE), IG.unscored_games(t.games, t.scores))


def correct_scores(spark: SparkSession, tables_dir: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Stored results in line with the last final result on the pages.

    The corrected scores table and the rejected rows are written to a store
    of their own; the given tables stay as they are.
    """
    t = Tables(spark, tables_dir)
    batch = IG.Batch.parse(_pages_of_kind(t, P.RESULTS))
    out = materialize(AU.corrected_results(batch.results(), t.games, t.scores))
    store = TableStore(spark, f"{t.work_dir('corrections')}/store")
    store.append("scores", AU.with_corrections(t.scores, out))
    store.append("rejects", batch.rejects().withColumn("loaded_at", TM.as_instant(as_of)))
    return out


def repair_store(spark: SparkSession, tables_dir: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Each game once, under its lowest id, with its result if the store or a page has one.

    The repaired tables and the rejected rows are written to a store of their
    own; the given tables stay as they are.
    """
    t = Tables(spark, tables_dir)
    batch = IG.Batch.parse(_pages_of_kind(t, P.RESULTS))
    done = RP.repair(batch.results(), t.games, t.scores, t.predictions, TM.as_instant(as_of))
    store = TableStore(spark, f"{t.work_dir('repair')}/store")
    for name in ("games", "scores", "predictions"):
        store.append(name, getattr(done, name))
    store.append("rejects", batch.rejects().withColumn("loaded_at", TM.as_instant(as_of)))
    return done.report


# -------------------------------------------------------------- seasons
def season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The teams of every season phase ranked by their results on all landed pages."""
    t = Tables(spark, tables_dir)
    return SE.standings(_classified_by_url(t, P.RESULTS), t.game_source)


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game as the pages told it: announced, postponed, scored, corrected."""
    t = Tables(spark, tables_dir)
    return SE.history(SE.listed_pages(t.landed_pages, t.game_source))


# ---------------------------------------------------------------- loads
def _load(spark: SparkSession, tables_dir: str, label: str, as_of: str):
    t = Tables(spark, tables_dir)
    store = t.store(label)
    batch = IG.open_batch(t.landed_pages, t.season_dates, t.game_source, store, as_of)
    return t, store, IG.NightlyLoad(store, batch, as_of)


def change_counts(spark: SparkSession, tables_dir: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Rows each load step would write: the gates of the nightly load."""
    _, _, load = _load(spark, tables_dir, "gates", as_of)
    return load.change_counts()


def ingest_results(spark: SparkSession, tables_dir: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Store unseen games and missing scores from results pages since the last load."""
    _, _, load = _load(spark, tables_dir, "results", as_of)
    out = load.ingest_results()
    load.quarantine()
    return out


def refresh_forecasts(spark: SparkSession, tables_dir: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """After the results load, forecast every upcoming game again if scores arrived."""
    _, _, load = _load(spark, tables_dir, "refresh", as_of)
    load.ingest_results()
    return load.refresh_forecasts()


def ingest_schedule(spark: SparkSession, tables_dir: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Store unseen upcoming games from schedule pages and forecast them."""
    _, _, load = _load(spark, tables_dir, "schedule", as_of)
    load.ingest_results()
    load.refresh_forecasts()
    return load.ingest_schedule()


def daily_run(spark: SparkSession, tables_dir: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """One nightly cycle; the row count of every step."""
    t = Tables(spark, tables_dir)
    store = t.store("daily")
    counts = N.daily_run(store, t.landed_pages, t.season_dates, t.game_source,
                         as_of, f"{store.root}/published")
    return N.counts_frame(spark, counts)


def replay_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A week of missed nightly cycles, one per day in order."""
    t = Tables(spark, tables_dir)
    store = t.store("backlog")
    return N.replay_backlog(store, t.landed_pages, t.season_dates, t.game_source,
                            BACKLOG_FIRST_DAY, BACKLOG_LAST_DAY, f"{store.root}/published")


def backfill_store(spark: SparkSession, tables_dir: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Games and scores rebuilt from every landed page into an empty store."""
    t = Tables(spark, tables_dir)
    store = TableStore(spark, f"{t.work_dir('backfill')}/store")
    return N.backfill_store(store, t.landed_pages, t.season_dates, t.game_source,
                            as_of)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every landed page through the load; keys it added or newly scored."""
    t = Tables(spark, tables_dir)
    store = t.store("stream")
    ST.run(t.landed_pages, store, t.season_dates, t.game_source, f"{store.root}/_stream")
    return materialize(ST.changes(store))


def live_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every landed page; the home-win chance of each game in progress on it."""
    t = Tables(spark, tables_dir)
    return LV.run(spark, t.path("landed_pages"), t.game_source, LV.lead_models(t.scores), t.work_dir("live"))
