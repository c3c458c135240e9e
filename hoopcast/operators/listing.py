"""From listing rows to typed results, schedules and rejects.

A game row has 29 cells.  Counted from 0: 2 status, 3 home, 5 home total,
9-12 home quarters, 17 away, 19 away total, 23-26 away quarters.  Results
pages start with a header row, which is dropped whatever it holds.

Every row a load looks at ends in exactly one place: a typed row, a
quarantined reject with its reason, or skipped because its status says it
is not a finished (results) or an upcoming (schedule) game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.functions import cells as C
from hoopcast.sources.html import extract_rows
from hoopcast.sources.pages import RESULTS, SCHEDULE

GAME_CELLS = 29

# Positions (from 0) of the cells a game row is read from.
CELL_POSITIONS = {
    "status": 2, "home": 3, "hscore": 5,
    "hq1": 9, "hq2": 10, "hq3": 11, "hq4": 12,
    "away": 17, "ascore": 19,
    "aq1": 23, "aq2": 24, "aq3": 25, "aq4": 26,
}

SCORE_CELLS = ["hscore", "hq1", "hq2", "hq3", "hq4",
               "ascore", "aq1", "aq2", "aq3", "aq4"]


def cell(name: str) -> Column:
    """The named cell of a row's ``cells`` array (null when out of range)."""
    return F.get(F.col("cells"), CELL_POSITIONS[name])


def clean_rows(pages: DataFrame, keep=("page_id",)) -> DataFrame:
    """Listing rows of the pages with the mojibake rule applied to every cell.

    Adds ``cell_count``.  ``keep`` names page columns to carry along.
    """
    rows = extract_rows(pages, keep=keep)
    # Counted before the rule, so that filters on the count do not apply it.
    return (rows.withColumn("cell_count", F.size("cells"))
            .withColumn("cells", C.strip_mojibake(F.col("cells"))))


def name_cells(rows: DataFrame, keep=()) -> DataFrame:
    """29-cell rows with their useful cells named, raw: untrimmed and uncast."""
    named = [cell(n).alias(n) for n in CELL_POSITIONS]
    return (rows.where(F.col("cell_count") == GAME_CELLS)
            .select("page_id", "row_no", *keep, "esd", *named))


def drop_header_row(rows: DataFrame) -> DataFrame:
    """Results rows without each page's first row."""
    return rows.where(F.col("row_no") > 0)


def drop_empty_rows(rows: DataFrame) -> DataFrame:
    """Schedule rows that have at least one cell (day separators have none)."""
    return rows.where(F.col("cell_count") > 0)


def _passes_status(kind: Column) -> Column:
    results_ok = C.is_completed(cell("hscore"))
    schedule_ok = C.is_unplayed(cell("hscore")) & ~C.is_postponed(cell("status"))
    return F.when(kind == RESULTS, results_ok).otherwise(schedule_ok)


def _has_bad_score() -> Column:
    """Whether any score cell of a game row is not an integer.

    Spark repeats the cleaning of the cells wherever a filter names them, so
    all ten scores are tested in one pass over the array.
    """
    positions = [CELL_POSITIONS[n] for n in SCORE_CELLS]
    bad = F.filter("cells", lambda text, at: at.isin(positions) & C.cast_score(text).isNull())
    return F.size(bad) > 0


def classify_rows(rows: DataFrame, layout: bool = False) -> DataFrame:
    """Candidate rows with ``outcome`` ('valid', 'skipped', 'rejected') and ``reason``.

    ``rows`` needs ``kind``.  Candidates are results rows after the header
    and schedule rows with cells.  The first reason that applies wins:
    'cell_count' (not 29 cells); skipped when the status filter fails;
    'missing_esd'; 'bad_esd'; for results only, 'bad_score'.  Typed
    columns are added: game_date, home, away and the ten scores.  With
    ``layout``, header and separator rows stay as well, under that outcome.
    """
    kind = F.col("kind")
    candidate = F.when(kind == RESULTS, F.col("row_no") > 0) \
        .otherwise(F.col("cell_count") > 0)
    typed = (rows if layout else rows.where(candidate)).select(
        "*",
        C.parse_game_time(F.col("esd")).alias("game_date"),
        C.trim_unicode(cell("home")).alias("home"),
        C.trim_unicode(cell("away")).alias("away"),
        *[C.cast_score(cell(n)).alias(n) for n in SCORE_CELLS],
    )
    reason = (F.when(~candidate, F.lit(None))
              .when(F.col("cell_count") != GAME_CELLS, F.lit("cell_count"))
              .when(~_passes_status(kind), F.lit(None))
              .when(F.col("esd").isNull(), F.lit("missing_esd"))
              .when(F.col("game_date").isNull(), F.lit("bad_esd"))
              .when((kind == RESULTS) & _has_bad_score(), F.lit("bad_score")))
    skipped = (F.col("cell_count") == GAME_CELLS) & ~_passes_status(kind)
    outcome = (F.when(~candidate, F.lit("layout"))
               .when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(skipped, F.lit("skipped"))
               .otherwise(F.lit("valid")))
    return typed.withColumn("reason", reason).withColumn("outcome", outcome)


RESULT_ROW_COLUMNS = ["page_id", "row_no", "fetched_at", "scrape_date", "game_date",
                      "home", "hscore", "hq1", "hq2", "hq3", "hq4",
                      "away", "ascore", "aq1", "aq2", "aq3", "aq4"]
SCHEDULE_ROW_COLUMNS = ["page_id", "row_no", "fetched_at", "scrape_date",
                        "game_date", "home", "away"]


def valid_results(classified: DataFrame) -> DataFrame:
    """Typed box scores of completed games (one row per valid results row)."""
    return (classified.where((F.col("kind") == RESULTS) & (F.col("outcome") == "valid"))
            .withColumn("scrape_date", C.stamp_scrape_date(F.col("fetched_at")))
            .select(*RESULT_ROW_COLUMNS))


def valid_schedule(classified: DataFrame) -> DataFrame:
    """Unplayed, not postponed games (one row per valid schedule row)."""
    return (classified.where((F.col("kind") == SCHEDULE) & (F.col("outcome") == "valid"))
            .withColumn("scrape_date", C.stamp_scrape_date(F.col("fetched_at")))
            .select(*SCHEDULE_ROW_COLUMNS))


def rejects(classified: DataFrame) -> DataFrame:
    """Rows that cannot be loaded: page_id, row_no, kind, reason."""
    return (classified.where(F.col("reason").isNotNull())
            .select("page_id", "row_no", "kind", "reason"))


def classified_rows(pages_with_kind: DataFrame) -> DataFrame:
    """Parse pages that carry ``kind`` (and ``fetched_at``) and classify their rows."""
    extra = [c for c in ("category",) if c in pages_with_kind.columns]
    rows = clean_rows(pages_with_kind, keep=("page_id", "url", "fetched_at", "kind", *extra))
    return classify_rows(rows)
