"""Which pages a load reads: the URL pair in force on each page's own date."""

from __future__ import annotations

import datetime as dt

from hoopcast.sources import pages as P

# season phases and URLs made up for the test
SEASONS = [("lg-pre", dt.date(2023, 12, 1), dt.date(2023, 12, 31)),
           ("lg-regular", dt.date(2024, 1, 1), dt.date(2024, 1, 25)),
           ("lg-playoffs", dt.date(2024, 1, 20), dt.date(2024, 2, 29)),
           ("lg-allstar", dt.date(2024, 1, 10), None),
           ("lg-regular", dt.date(2024, 1, 1), dt.date(2024, 1, 26))]
SOURCES = [("lg-pre", "u/pre/s", "u/pre/r"), ("lg-regular", "u/reg/s", "u/reg/r"),
           ("lg-playoffs", "u/po/s", "u/po/r"), ("lg-allstar", "u/as/s", "u/as/r"),
           ("lg-orphan", "u/or/s", "u/or/r")]


def frames(spark, pages):
    sd = spark.createDataFrame(SEASONS, "category string, start_date date, end_date date")
    gs = spark.createDataFrame(SOURCES, "category string, page string, results string")
    pg = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, "
                               "html string")
    return pg, sd, gs


def at(day, hour=5):
    return dt.datetime(2024, 1, day, hour, 0)


def test_scan_pages_rules(spark):
    pages = [
        (1, "u/reg/r", at(5), "x"),        # regular phase results
        (2, "u/reg/s", at(5), None),       # schedule page with null html is kept
        (3, "u/reg/r/", at(5), "x"),       # a trailing slash is another URL
        (4, "u/po/r", at(22), "x"),        # playoffs started later, so they decide
        (5, "u/reg/r", at(22), "x"),       # ... and the regular URL is not in force
        (6, "u/pre/r", at(5), "x"),        # a phase that is over
        (7, "u/as/r", at(15), "x"),        # an open phase is never in force
        (8, "u/po/r", dt.datetime(2024, 2, 29, 23, 59), "x"),  # inclusive end date
        (9, "u/po/r", dt.datetime(2024, 3, 1, 0, 0), "x"),     # a day after it
    ]
    pg, sd, gs = frames(spark, pages)
    kept = {r.page_id: (r.kind, r.category) for r in P.scan_pages(pg, sd, gs).collect()}
    assert kept == {1: ("results", "lg-regular"), 2: ("schedule", "lg-regular"),
                    4: ("results", "lg-playoffs"), 8: ("results", "lg-playoffs")}


def test_active_and_first_source(spark):
    pages = [(1, "u/reg/r", at(22), "x"), (2, "u/reg/r", at(26), "x")]
    pg, sd, gs = frames(spark, pages)
    active = P.active_source(pg, sd, gs).collect()
    on_22 = sorted((r.category, r.end_date) for r in active if r.day == dt.date(2024, 1, 22))
    # a category stored twice gives two rows; overlapping phases give several
    assert on_22 == [("lg-playoffs", dt.date(2024, 2, 29)),
                     ("lg-regular", dt.date(2024, 1, 25)),
                     ("lg-regular", dt.date(2024, 1, 26))]
    on_26 = sorted(r.category for r in active if r.day == dt.date(2024, 1, 26))
    # only the corrected copy of the regular phase still runs on the 26th
    assert on_26 == ["lg-playoffs", "lg-regular"]
    first = {r.day: r.category for r in P.first_source(P.active_source(pg, sd, gs)).collect()}
    assert first == {dt.date(2024, 1, 22): "lg-playoffs", dt.date(2024, 1, 26): "lg-playoffs"}


def test_a_day_between_phases_keeps_nothing(spark):
    gap = [(1, "u/reg/r", dt.datetime(2024, 3, 5, 5, 0), "x")]
    pg, sd, gs = frames(spark, gap)
    assert P.scan_pages(pg, sd, gs).count() == 0
    assert P.active_source(pg, sd, gs).count() == 0
