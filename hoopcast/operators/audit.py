"""Checks of the landing area and the store against each other.

They find what a nightly load cannot: days on which pages did not arrive or
could not be read, stored results that a page has since corrected, and stored
games that were called off or moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.functions import cells as C
from hoopcast.functions.labels import home_win
from hoopcast.operators import listing as L
from hoopcast.operators.joins import bounded_broadcast
from hoopcast.schemas import KEY, SCORE_FIELDS
from hoopcast.sources.pages import RESULTS, SCHEDULE, phase_days

NEAR_HOURS = 24
"""How far a listed tip-off may lie from the stored one and still mean the same game."""


def source_coverage(pages: DataFrame, season_dates: DataFrame, game_source: DataFrame) -> DataFrame:
    """Per day, kind and url in force: the pages that arrived, what they were worth, and how long usable ones have been missing.

    Days run from the first to the last fetch.  ``gap_days`` counts the
    source's days since its last usable page, 0 on a day that has one.
    """
    span = pages.agg(F.to_date(F.min("fetched_at")).alias("first_day"), F.to_date(F.max("fetched_at")).alias("last_day")).first()
    urls = F.explode(F.array(F.struct(F.lit(RESULTS).alias("kind"), F.col("results").alias("url")),
                             F.struct(F.lit(SCHEDULE).alias("kind"), F.col("page").alias("url")))).alias("u")
    due = (phase_days(season_dates, game_source).where(F.col("day").between(F.lit(span.first_day), F.lit(span.last_day)))
           .select("day", urls).select("day", "u.*").where("url is not null").distinct())
    landed = (pages.select("page_id", "url", "fetched_at", "html", F.to_date("fetched_at").alias("day"))
              .join(bounded_broadcast(due), ["day", "url"]))
    arrived = landed.groupBy("day", "kind", "url").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("html").isNull()).alias("failed"))
    rows = L.classify_rows(L.clean_rows(landed, keep=("page_id", "day", "kind", "url")), layout=True)
    read = (rows.groupBy("day", "kind", "url", "page_id").agg(F.count_if(F.col("outcome") == "rejected").alias("rejected"))
            .groupBy("day", "kind", "url").agg(F.count(F.lit(1)).alias("usable"), F.sum("rejected").alias("rejected_rows")))
    source = Window.partitionBy("kind", "url").orderBy("day")
    since = F.sum((F.col("usable") > 0).cast("int")).over(source)
    row = F.row_number().over(Window.partitionBy("kind", "url", "since").orderBy("day"))
    return (due.join(arrived, ["day", "kind", "url"], "left").join(read, ["day", "kind", "url"], "left")
            .fillna(0, ["pages", "failed", "usable", "rejected_rows"]).withColumn("since", since)
            .select("day", "kind", "url", "pages", "failed", (F.col("pages") - F.col("failed") - F.col("usable")).alias("unreadable"),
                    "usable", "rejected_rows", (row - (F.col("since") > 0).cast("int")).cast("long").alias("gap_days")))


def corrected_results(results: DataFrame, games: DataFrame, scores: DataFrame) -> DataFrame:
    """The last listed result of every scored game, and whether the stored one differs.

    ``results`` are valid listing rows; the last by fetched_at, page_id and
    row_no counts.  ``winner_changed`` tells that the home win did, too.
    """
    last = (results.groupBy(*KEY).agg(F.max(F.struct("fetched_at", "page_id", "row_no", *SCORE_FIELDS)).alias("last"))
            .select(*KEY, *[F.col(f"last.{c}").alias(c) for c in SCORE_FIELDS]))
    listed = games.select("game_id", *KEY).join(last, KEY)
    stored = scores.select("game_id", F.struct(*SCORE_FIELDS).alias("stored"))
    same = F.lit(True)
    for c in SCORE_FIELDS:
        same = same & F.col(f"stored.{c}").eqNullSafe(F.col(c))
    won, won_before = home_win(F.col("hscore"), F.col("ascore")), home_win(F.col("stored.hscore"), F.col("stored.ascore"))
    compared = listed.join(stored, "game_id").select("*", (~same).alias("differs"), (won != won_before).alias("other_winner"))
    return compared.groupBy("game_id", "game_date", "home", *SCORE_FIELDS[:5], "away", *SCORE_FIELDS[5:]).agg(
        F.max("differs").alias("corrected"), F.max("other_winner").alias("winner_changed"))


def with_corrections(scores: DataFrame, corrected: DataFrame) -> DataFrame:
    """``scores`` with one row for each game in ``corrected``, all other rows unchanged."""
    stamps = scores.groupBy("game_id").agg(F.max("loaded_at").alias("loaded_at"))
    mended = corrected.join(stamps, "game_id").select(*scores.columns)
    return scores.join(corrected.select("game_id"), "game_id", "left_anti").select(*scores.columns).unionByName(mended)


def withdrawn_games(pages: DataFrame, unscored: DataFrame) -> DataFrame:
    """Unscored games that the last schedule page before their tip-off shows as postponed or moved.

    ``pages`` are schedule pages.  A listing belongs to a game of the same
    teams at most a day away.  A moved game gets the nearest listed time as
    ``new_date``; ``seen_at`` is when the page was fetched.
    """
    named = L.name_cells(L.clean_rows(pages, keep=("page_id", "fetched_at")), keep=("fetched_at",))
    listed = (named.select("page_id", "fetched_at", C.parse_game_time(F.col("esd")).alias("listed"),
                           C.trim_unicode(F.col("home")).alias("home"), C.trim_unicode(F.col("away")).alias("away"),
                           C.is_postponed(F.col("status")).alias("postponed"))
              .where("listed is not null").withColumn("day", F.to_date("listed")))
    days = F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.date_add(F.to_date("game_date"), d))).alias("day")
    apart = F.abs(F.unix_micros("listed") - F.unix_micros("game_date"))
    seen = (unscored.select("game_id", *KEY, days).join(listed, ["home", "away", "day"])
            .where((apart <= NEAR_HOURS * 3_600_000_000) & (F.col("fetched_at") < F.col("game_date"))))
    on_time = F.col("listed") == F.col("game_date")
    by_page = seen.groupBy("game_id", *KEY, "fetched_at", "page_id").agg(
        F.max(on_time).alias("on_time"), F.coalesce(F.min(F.when(on_time, F.col("postponed"))), F.lit(False)).alias("postponed"),
        F.min(F.struct(apart.alias("apart"), "listed")).alias("nearest"))
    last = by_page.groupBy("game_id", *KEY).agg(
        F.max(F.struct("fetched_at", "page_id", "on_time", "postponed", "nearest")).alias("page"))
    return last.where("not page.on_time or page.postponed").select(
        "game_id", *KEY, F.when(F.col("page.on_time"), "postponed").otherwise("moved").alias("reason"),
        F.when(~F.col("page.on_time"), F.col("page.nearest.listed")).alias("new_date"), F.col("page.fetched_at").alias("seen_at"))
