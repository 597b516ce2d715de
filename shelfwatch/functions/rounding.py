"""Rounding and safe division as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int) -> Column:
    """Round half away from zero on the decimal reading of a double.

    ``sign(x) * floor(|x| * 10^n + 0.5 + 1e-7) / 10^n``: the small nudge makes
    doubles that print as an exact tie (1.005) round up, as decimal
    arithmetic would, instead of following their binary value.
    """
    scale = float(10 ** places)
    return F.signum(col) * F.floor(F.abs(col) * F.lit(scale) + F.lit(0.5 + 1e-7)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0)))
