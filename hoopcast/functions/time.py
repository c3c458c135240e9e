"""Time expressions: UTC days, US Eastern wall-clock time and its display.

They assume a UTC session (see :func:`hoopcast.session.prepare`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopcast.session import EASTERN, UTC


def to_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(ts)


def to_local_time(ts: Column, zone: str = EASTERN) -> Column:
    """Wall-clock time in ``zone`` at an instant, daylight saving applied, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit(UTC), F.lit(zone), ts.cast("timestamp_ntz"))


def local_day(ts: Column, zone: str = EASTERN) -> Column:
    """The calendar date in ``zone`` at an instant."""
    return F.to_date(to_local_time(ts, zone))


def format_game_time(ts: Column, zone: str = EASTERN) -> Column:
    """Local tip-off time to the minute, ``yyyy-MM-dd HH:mm``; seconds are dropped."""
    return F.date_format(to_local_time(ts, zone), "yyyy-MM-dd HH:mm")


def as_instant(as_of: str) -> Column:
    """A literal UTC instant from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.to_timestamp(F.lit(as_of))
