"""What listing pages tell over a season: the standings of the teams, and each game's history.

Both work on every landed page of a known URL, whatever phase was in force
when it was fetched, and count a game once however often its page was polled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.functions import cells as C
from hoopcast.operators import listing as L
from hoopcast.operators.joins import bounded_broadcast
from hoopcast.schemas import KEY
from hoopcast.sources.pages import RESULTS, SCHEDULE

LANDED = ["fetched_at", "page_id", "row_no"]
"""The order in which listings became known."""


def standings(classified: DataFrame, game_source: DataFrame) -> DataFrame:
    """Wins, losses and points of every team in each category, ranked by share of games won.

    ``classified`` are listing rows of results pages.  A game counts for each
    category that has its page's URL as results, with its last landed result; a
    tie is neither won nor lost, and teams with equal shares share a position.
    """
    sources = game_source.select("category", F.col("results").alias("url")).where("url is not null").distinct()
    valid = classified.where((F.col("kind") == RESULTS) & (F.col("outcome") == "valid"))
    last = (valid.join(bounded_broadcast(sources), "url").groupBy("category", *KEY)
            .agg(F.max(F.struct(*LANDED, "hscore", "ascore")).alias("last")))
    side = lambda team, own, other: F.struct(F.col(team).alias("team"), F.col(f"last.{own}").cast("long").alias("own"),
                                             F.col(f"last.{other}").cast("long").alias("other"))
    sides = last.select("category", F.explode(F.array(side("home", "hscore", "ascore"), side("away", "ascore", "hscore"))).alias("s"))
    teams = sides.select("category", "s.*").groupBy("category", "team").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"), F.sum("own").alias("points_for"),
        F.sum("other").alias("points_against")).withColumn("win_rate", F.col("wins") / F.col("games"))
    place = F.rank().over(Window.partitionBy("category").orderBy(F.desc("win_rate")))  # one row a team
    return teams.select("category", place.alias("position"), "team", "games", "wins", "losses", "win_rate", "points_for",
                        "points_against")


def listed_pages(pages: DataFrame, game_source: DataFrame) -> DataFrame:
    """Pages of any category's URL with their ``kind``; a URL listed both ways is a results URL."""
    urls = (game_source.select(F.explode(F.array(F.struct(F.col("results").alias("url"), F.lit(RESULTS).alias("kind")),
                                                 F.struct(F.col("page").alias("url"), F.lit(SCHEDULE).alias("kind")))).alias("u"))
            .select("u.*").where("url is not null").groupBy("url").agg(F.min("kind").alias("kind")))
    return pages.select("page_id", "url", "fetched_at", "html").join(bounded_broadcast(urls), "url")


def history(pages: DataFrame) -> DataFrame:
    """The versions in which each game was listed: unplayed, postponed or scored, with its score then.

    ``pages`` come from :func:`listed_pages`.  Listings in landing order that
    say the same make one version; pages that land late take their place by
    ``fetched_at``.  Scored listings whose totals are no integers are left out.
    """
    rows = L.clean_rows(pages, keep=("page_id", "fetched_at", "kind"))
    rows = rows.where((F.col("cell_count") == L.GAME_CELLS) & ((F.col("kind") != RESULTS) | (F.col("row_no") > 0)))
    scored = ~F.coalesce(L.cell("hscore"), F.lit("")).isin("", "NA", "None")
    state = F.when(scored, "scored").when(C.is_postponed(L.cell("status")), "postponed").otherwise("unplayed")
    listed = rows.select(*LANDED, C.parse_game_time(F.col("esd")).alias("game_date"), state.alias("state"),
                         *[C.trim_unicode(L.cell(n)).alias(n) for n in ("home", "away")],
                         *[F.when(scored, C.cast_score(L.cell(n))).alias(n) for n in ("hscore", "ascore")])
    listed = listed.where("game_date is not null and (state <> 'scored' or (hscore is not null and ascore is not null))")
    says, order = F.struct("state", "hscore", "ascore"), Window.partitionBy(*KEY).orderBy(*LANDED)
    numbered = listed.withColumn("new", (~says.eqNullSafe(F.lag(says).over(order))).cast("int")) \
        .withColumn("version", F.sum("new").over(order).cast("int"))
    versions = numbered.groupBy(*KEY, "version", "state", "hscore", "ascore").agg(
        F.count(F.lit(1)).alias("listings"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    following = F.lead("first_seen").over(Window.partitionBy(*KEY).orderBy("version"))
    return versions.select(*KEY, "version", "state", "hscore", "ascore", "listings", "first_seen", "last_seen",
                           following.alias("replaced_at"))
