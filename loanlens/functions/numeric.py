"""Numeric helpers: safe ratios, NumPy-style rounding, threshold split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null for a zero or null divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` places with ties to even on the binary value.

    Scales, rounds with ``rint`` and unscales, as NumPy does: 1.015 (stored
    just below 1.015) gives 1.01 and 0.125 gives 0.12. Spark's ``bround``
    rounds the shortest decimal text instead and would give 1.02.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def threshold_split(c: Column | str, threshold: float = 1.0) -> tuple[Column, Column]:
    """Split a value at ``threshold`` into the part up to it and the excess.

    Both parts are null for a null value; they add up to the value.
    """
    v = _col(c)
    t = F.lit(float(threshold))
    up_to = F.when(v.isNotNull(), F.least(v, t))
    excess = F.when(v.isNotNull(), F.greatest(v - t, F.lit(0.0)))
    return up_to, excess
