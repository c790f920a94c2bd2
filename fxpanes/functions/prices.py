"""Price expressions: pair matching, fixed-point units and exact means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def same_pair(currency: Column | str, pair: str) -> Column:
    """True when ``currency`` equals ``pair`` ignoring letter case.

    Nothing is trimmed or normalised: ``' GBP/USD'`` and ``'GBPUSD'`` do not
    match ``'GBP/USD'``.
    """
    return F.upper(_col(currency)) == F.lit(pair.upper())


def price_units(price: Column | str, scale: int) -> Column:
    """``round(price * 10^scale)`` as a long, halves away from zero."""
    return F.round(_col(price) * F.lit(10**scale)).cast("long")


def exact_mean(unit_sum: Column, count: Column, scale: int) -> Column:
    """The double nearest to ``unit_sum / (count * 10^scale)``.

    Both operands are exact in double precision while the sum stays below
    2^53, so the one division rounds once and the result does not depend on
    the order in which rows were added.
    """
    return unit_sum.cast("double") / (count.cast("double") * F.lit(float(10**scale)))
