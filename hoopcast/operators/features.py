"""Training rows and team features.

``H`` is a set of stored results (the latest window, or all of them).  For
each team and side the statistics are sums over that team's rows of ``H``
on that side, divided by the number of those rows with a first home
quarter (``hq1``), which is how games are counted on both sides:

===================  ===========================  ==============
feature              rows of H                    numerator
===================  ===========================  ==============
home_points_for      the home team's home games   sum(hscore)
home_points_against  the home team's home games   sum(ascore)
away_points_for      the away team's away games   sum(ascore)
away_points_against  the away team's away games   sum(hscore)
home_win_rate        the home team's home games   sum(home_win)
away_loss_rate       the away team's away games   sum(home_win)
===================  ===========================  ==============

The away rate counts home wins, so it is the away team's loss rate.  A
training row's features include its own result.

Both sides come from one scan and one aggregation: each row is emitted
once per side and grouped by (side, team), with partial aggregation
before the shuffle, so a team with a third of all rows costs no more than
any other.  The team statistics are bounded by the number of teams and are
broadcast, after a size check, onto the (possibly large) rows they
describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.functions.labels import home_win
from hoopcast.operators.joins import fits_broadcast
from hoopcast.schemas import RESULT_COLUMNS

FEATURES = ["home_points_for", "home_points_against", "away_points_for",
            "away_points_against", "home_win_rate", "away_loss_rate"]

WINDOW_ROWS = 1000
"""Size of the league-wide training window."""


def distinct_rows(scores: DataFrame) -> DataFrame:
    """Stored results without the load stamp, exact repeats collapsed."""
    return scores.select(*RESULT_COLUMNS).distinct()


TIEBREAK_SCORES = ["hscore", "ascore", "hq1", "hq2", "hq3", "hq4",
                   "aq1", "aq2", "aq3", "aq4"]


def window_order() -> list:
    """Newest first: game_date, game_id, then scores (nulls last), then names."""
    return [F.col("game_date").desc(), F.col("game_id").desc(),
            *[F.col(c).desc_nulls_last() for c in TIEBREAK_SCORES],
            F.col("home").asc(), F.col("away").asc()]


def training_window(results: DataFrame, n: int = WINDOW_ROWS) -> DataFrame:
    """The latest ``n`` distinct results league-wide, with their ``position``.

    The top-n runs as a per-partition top-k followed by one merge of at
    most ``n`` rows per partition, never a global sort of the table, and
    only those ``n`` rows are numbered.
    """
    top = results.orderBy(*window_order()).limit(n)
    position = F.row_number().over(Window.orderBy(*window_order())).cast("int")
    return top.select(position.alias("position"), *RESULT_COLUMNS)


def labelled(history: DataFrame) -> DataFrame:
    """``history`` with ``home_win`` = 1 if hscore > ascore else 0."""
    return history.withColumn("home_win", home_win(F.col("hscore"), F.col("ascore")))


def pairings(history: DataFrame) -> DataFrame:
    """Per (home, away, home_win): games, the teams' points and the games with a first home quarter."""
    return labelled(history).groupBy("home", "away", "home_win").agg(
        F.count(F.lit(1)).alias("games"), F.sum("hscore").alias("hpoints"),
        F.sum("ascore").alias("apoints"), F.count("hq1").alias("played"))


def team_stats(history: DataFrame) -> DataFrame:
    """Per (side, team): totals, points_for_avg, points_against_avg, rate (null if played is 0)."""
    return paired_stats(pairings(history))


def paired_stats(pairs: DataFrame) -> DataFrame:
    """:func:`team_stats` of results that :func:`pairings` has summed up."""
    sides = F.explode(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home").alias("team"),
                 F.col("hpoints").alias("pf"), F.col("apoints").alias("pa")),
        F.struct(F.lit("away").alias("side"), F.col("away").alias("team"),
                 F.col("apoints").alias("pf"), F.col("hpoints").alias("pa")),
    )).alias("s")
    wins = (F.col("home_win") * F.col("games")).alias("wins")
    totals = (pairs.select(sides, "played", wins).groupBy("s.side", "s.team")
              .agg(F.sum("s.pf").cast("long").alias("points_for"),
                   F.sum("s.pa").cast("long").alias("points_against"),
                   F.sum("played").alias("played"),
                   F.sum("wins").cast("long").alias("home_wins")))
    played = F.col("played").cast("double")
    return totals.select(
        "side", "team", "points_for", "points_against", "played", "home_wins",
        F.try_divide(F.col("points_for").cast("double"), played).alias("points_for_avg"),
        F.try_divide(F.col("points_against").cast("double"), played).alias("points_against_avg"),
        F.try_divide(F.col("home_wins").cast("double"), played).alias("rate"),
    )


def _side_features(stats: DataFrame, small: bool):
    home = stats.where("side = 'home'").select(
        F.col("team").alias("home"),
        F.col("points_for_avg").alias("home_points_for"),
        F.col("points_against_avg").alias("home_points_against"),
        F.col("rate").alias("home_win_rate"))
    away = stats.where("side = 'away'").select(
        F.col("team").alias("away"),
        F.col("points_for_avg").alias("away_points_for"),
        F.col("points_against_avg").alias("away_points_against"),
        F.col("rate").alias("away_loss_rate"))
    if small:
        return F.broadcast(home), F.broadcast(away)
    return home, away


def with_features(rows: DataFrame, stats: DataFrame, small: bool | None = None) -> DataFrame:
    """Attach the six team features to rows with ``home`` and ``away``.

    A team with no statistics on that side gets nulls.  The statistics
    (one row per team and side) are broadcast when their size check passes;
    pass ``small`` to reuse an earlier check.
    """
    if small is None:
        small = fits_broadcast(stats)
    home, away = _side_features(stats, small)
    return rows.join(home, "home", "left").join(away, "away", "left")


def training_matrix(window: DataFrame, stats: DataFrame | None = None,
                    small: bool | None = None) -> DataFrame:
    """One row per window row: position, ids, label and the six features."""
    stats = team_stats(window) if stats is None else stats
    rows = labelled(window).select("position", "game_id", "home", "away", "home_win")
    return with_features(rows, stats, small).select(
        "position", "game_id", "home", "away", "home_win", *FEATURES)


def scoring_matrix(targets: DataFrame, stats: DataFrame, small: bool | None = None) -> DataFrame:
    """The six features of each target game (game_id, home, away, ...)."""
    return with_features(targets, stats, small)


def complete(*cols: str) -> F.Column:
    """True when none of the columns is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


FORM_GAMES = 10
"""How many of a team's latest games its recent form covers."""


def team_form(history: DataFrame, n: int = FORM_GAMES) -> DataFrame:
    """Per (side, team): games, points for and against per game over its last ``n``.

    A team's games on a side are ranked newest first (game_date, then
    game_id, then points, descending), a total order for what is averaged.  The rank filter lets Spark keep at most ``n``
    rows per team in each partition before the shuffle, so a team with a
    large share of the rows costs no more than ``n`` rows per partition.
    """
    sides = F.explode(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home").alias("team"),
                 F.col("hscore").alias("pf"), F.col("ascore").alias("pa")),
        F.struct(F.lit("away").alias("side"), F.col("away").alias("team"),
                 F.col("ascore").alias("pf"), F.col("hscore").alias("pa")),
    )).alias("s")
    rows = history.select("game_id", "game_date", sides) \
        .select("game_id", "game_date", "s.*")
    newest = Window.partitionBy("side", "team").orderBy(
        F.col("game_date").desc(), F.col("game_id").desc(),
        F.col("pf").desc_nulls_last(), F.col("pa").desc_nulls_last())
    recent = rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= n)
    return recent.groupBy("side", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(F.col("pf").cast("double")).alias("points_for_avg"),
        F.avg(F.col("pa").cast("double")).alias("points_against_avg"))
