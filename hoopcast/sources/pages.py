"""Which landed pages to load: the URLs in force on each page's own date.

A season phase (``season_dates``) is in force from its start date to its
end date, both inclusive; an open phase (null end) is never in force.  Its
category's URLs come from ``game_source``.  Phases are expanded into one
row per day they cover, so that matching a page to its day is an equi-join
on a table bounded by the calendar, broadcast after a size check; the
large pages table is never shuffled to find its URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.operators.joins import bounded_broadcast

RESULTS = "results"
SCHEDULE = "schedule"


def phase_days(season_dates: DataFrame, game_source: DataFrame) -> DataFrame:
    """Every (day, phase row, source row) with the phase in force that day.

    Columns: day, category, start_date, end_date, page, results.
    """
    days = (season_dates
            .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                   & (F.col("start_date") <= F.col("end_date")))
            .withColumn("day", F.explode(F.sequence("start_date", "end_date"))))
    return (days.join(game_source.select("category", "page", "results"), "category")
            .select("day", "category", "start_date", "end_date", "page", "results"))


def active_source(pages: DataFrame, season_dates: DataFrame,
                  game_source: DataFrame) -> DataFrame:
    """For every UTC day with landed pages, the phases in force and their URLs."""
    page_days = pages.select(F.to_date("fetched_at").alias("day")).distinct()
    return phase_days(season_dates, game_source).join(page_days, "day", "left_semi")


def _first_order() -> list:
    return [F.col("start_date").desc(), F.col("category").asc_nulls_last(),
            F.col("page").asc_nulls_last(), F.col("results").asc_nulls_last()]


def first_source(active: DataFrame) -> DataFrame:
    """Per day, the one URL pair to poll: latest start date, then by name."""
    rank = Window.partitionBy("day").orderBy(*_first_order())
    return (active.withColumn("_rank", F.row_number().over(rank))
            .where("_rank = 1")
            .select("day", "category", "page", "results"))


def daily_source(season_dates: DataFrame, game_source: DataFrame) -> DataFrame:
    """:func:`first_source` for every day any phase covers (one row per day)."""
    return first_source(phase_days(season_dates, game_source))


def scan_pages(pages: DataFrame, season_dates: DataFrame, game_source: DataFrame,
               extra=()) -> DataFrame:
    """The pages fetched from the URL in force on their own UTC date.

    A page is kept with kind 'results' if its url equals that day's results
    URL, else with kind 'schedule' if it equals the schedule URL; URLs
    compare exactly.  Pages with null html are kept.  ``extra`` names more
    page columns to carry (such as ``html``).
    """
    by_day = bounded_broadcast(daily_source(season_dates, game_source))
    cols = ["page_id", "url", "fetched_at", *extra]
    joined = (pages.select(*cols).withColumn("day", F.to_date("fetched_at"))
              .join(by_day, "day"))
    kind = (F.when(F.col("url") == F.col("results"), F.lit(RESULTS))
            .when(F.col("url") == F.col("page"), F.lit(SCHEDULE)))
    return (joined.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select(*cols[:3], "kind", "category", *cols[3:]))


def pages_with_kind(pages: DataFrame, game_source: DataFrame, extra=()) -> DataFrame:
    """Pages whose url is any category's results URL or schedule URL.

    Unlike :func:`scan_pages`, no date rule applies.  A url listed both ways
    appears once per kind.
    """
    results = game_source.select(F.col("results").alias("url")).where("url IS NOT NULL") \
        .distinct().withColumn("kind", F.lit(RESULTS))
    schedule = game_source.select(F.col("page").alias("url")).where("url IS NOT NULL") \
        .distinct().withColumn("kind", F.lit(SCHEDULE))
    urls = bounded_broadcast(results.unionByName(schedule))
    cols = ["page_id", "url", "fetched_at", *extra]
    return pages.select(*cols).join(urls, "url").select(*cols[:3], "kind", *cols[3:])
