"""Display formats of forecasts and hit rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_probability(p: Column) -> Column:
    """A probability as a percentage rounded half-even to two decimals.

    Written with no trailing zeros but at least one decimal digit, then
    '%': 0.8887 gives '88.87%', 0.392 gives '39.2%', 0.61 gives '61.0%'.
    The text is built from the whole number of hundredths, so it never
    depends on how a double happens to print.
    """
    hundredths = F.bround(p * 100, 2) * 100
    cents = F.round(hundredths).cast("long")
    whole = F.floor(F.abs(cents) / 100).cast("long")
    frac = F.pmod(F.abs(cents), F.lit(100))
    sign = F.when(cents < 0, "-").otherwise("")
    decimals = F.when(frac % 10 == 0, (frac / 10).cast("int").cast("string")) \
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    return F.when(p.isNotNull(),
                  F.concat(sign, whole.cast("string"), F.lit("."), decimals, F.lit("%")))


def format_accuracy(rate: Column) -> Column:
    """A hit rate (hits / N) as a whole percent rounded half to even: '57%'."""
    return F.concat(F.rint(rate * 100).cast("long").cast("string"), F.lit("%"))
