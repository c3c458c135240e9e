"""Join helpers for small dimension sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000
"""Largest side, in rows, that is shipped whole to every task."""


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counted on ``df`` only)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` itself.

    The count runs on the small side only.  Beyond the bound the planner
    falls back to a shuffle join (and AQE may still pick a broadcast once
    it has seen the real size), so nothing that grows with the data is
    broadcast unchecked.
    """
    if fits_broadcast(df, max_rows):
        return F.broadcast(df)
    return df
