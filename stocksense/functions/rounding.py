"""Rounding of promised quantities.

Pieces (unit ``EA``) are floored.  Other units are rounded to three decimals
with exact ties going down, judged on the decimal text of the double: the
double is cast to an exact decimal of its text and ``ceil(x - 0.0005, 3)``
then rounds half down.  Most values are far from a tie and small enough for
double arithmetic to give the same.  The result is never below zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimals that hold a double's digits: below 1e12, and below 1e26, where doubles have no third decimal to judge.
EXACT = ((1e12, "decimal(37,24)"), (1e26, "decimal(37,10)"))


def round_half_down_3(x: Column) -> Column:
    """Round to 3 decimals, ties toward minus infinity, on the value's text."""
    rounded = x  # larger values are whole already
    for below, kind in reversed(EXACT):
        exact = F.ceil(x.cast(kind) - F.expr("0.0005BD"), F.lit(3)).cast("double")
        rounded = F.when(F.abs(x) < below, exact).otherwise(rounded)
    # Thousandths less a half: below this size their error is under 1e-6, so the next whole number is certain unless one is as near.
    part = x * F.lit(1000.0) - F.lit(0.5)
    certain = (F.abs(x) < F.lit(1e6)) & (F.abs(part - F.rint(part)) > F.lit(1e-6))
    return F.when(certain, F.ceil(part) / F.lit(1000.0)).otherwise(rounded)


def round_by_unit(x: Column, unit: Column, piece_unit: str = "EA") -> Column:
    """``max(0, floor(x))`` for pieces, else ``max(0, round_half_down_3(x))``."""
    rounded = F.when(unit == F.lit(piece_unit), F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)).otherwise(round_half_down_3(x))
    return F.greatest(F.lit(0.0), rounded)
