"""Decimal money helpers.  Amounts stay decimal end to end; only means become doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round halves away from zero (the SQL ROUND of a decimal)."""
    return F.round(c, places)


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round halves to the even neighbour (banker's rounding)."""
    return F.bround(c, places)


def as_money(c: Column, precision: int, scale: int = 2) -> Column:
    """Cast to a decimal of the given precision and scale."""
    return c.cast(f"decimal({precision},{scale})")


def mean_of(total: Column, count: Column) -> Column:
    """Sum over count as a double; NULL when nothing was counted."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
