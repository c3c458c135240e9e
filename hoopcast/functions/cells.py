"""Column expressions that clean and type the cells of listing rows.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The mis-encoded pair that marks a damaged cell: U+00C3 followed by U+009F.
MOJIBAKE_PAIR = "Ã\u009f"

# Java regex for runs of Unicode White_Space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# An integer between any Unicode White_Space.
_INTEGER = r"(?U)^\s*([+-]?[0-9]+)\s*$"

# The 14-digit tip-off stamp of a listing row: yyyyMMddHHmmss, in UTC.
ESD_FORMAT = "yyyyMMddHHmmss"

# Status text that marks a postponed game: 'Postp' then any one character.
POSTPONED_PATTERN = "Postp."

# Cell texts that mean "no total" on a results page.
NO_TOTAL = ["", "NA", "None"]


def strip_mojibake_cell(cell: Column) -> Column:
    """Delete every U+00C3 and U+009F of a cell that holds the adjacent pair."""
    return F.when(cell.contains(MOJIBAKE_PAIR),
                  F.translate(cell, MOJIBAKE_PAIR, "")).otherwise(cell)


def strip_mojibake(cells: Column) -> Column:
    """Apply :func:`strip_mojibake_cell` to every cell of an array."""
    return F.transform(cells, strip_mojibake_cell)


def mojibake_changes(cells: Column) -> Column:
    """How many cells of the array :func:`strip_mojibake` would alter."""
    return F.aggregate(
        cells, F.lit(0),
        lambda acc, c: acc + F.when(c.contains(MOJIBAKE_PAIR), 1).otherwise(0))


def trim_unicode(text: Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs, NBSP, em space...)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def parse_game_time(esd: Column) -> Column:
    """The tip-off instant of a 14-digit ``yyyyMMddHHmmss`` UTC stamp, else null."""
    well_formed = (F.length(esd) == 14) & esd.rlike("^[0-9]{14}$")
    return F.when(well_formed, F.try_to_timestamp(esd, F.lit(ESD_FORMAT)))


def cast_score(text: Column) -> Column:
    """A trimmed base-10 integer with optional sign that fits INT, else null."""
    return F.regexp_extract(text, _INTEGER, 1).try_cast("int")


def stamp_scrape_date(ts: Column) -> Column:
    """The UTC calendar date of an instant as the integer ``yyyyMMdd``."""
    return F.date_format(ts, "yyyyMMdd").cast("int")


def natural_key(game_date: Column, home: Column, away: Column) -> Column:
    """Tip-off text, home and away run together with no separator.

    It is a display label only: distinct games can share it ('AB' v 'C'
    and 'A' v 'BC' at one time), so joins use the typed key instead.
    """
    return F.concat(F.date_format(game_date, "yyyy-MM-dd HH:mm:ss"), home, away)


def is_completed(hscore: Column) -> Column:
    """A results row carries a home total: not null and not '', 'NA' or 'None'."""
    return hscore.isNotNull() & ~hscore.isin(*NO_TOTAL)


def is_unplayed(hscore: Column) -> Column:
    """A schedule row's home total is exactly empty."""
    return F.coalesce(hscore == "", F.lit(False))


def is_postponed(status: Column) -> Column:
    """The status matches the case-sensitive pattern ``Postp.`` (null: no)."""
    return F.coalesce(status.rlike(POSTPONED_PATTERN), F.lit(False))
