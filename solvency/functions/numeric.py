"""Numeric column expressions: missing-value handling and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL; every other value is kept."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def null_if_zero(c: Column | str) -> Column:
    """0 (and -0.0) or NaN becomes NULL: the panel's sentinel for an unknown amount."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (c != F.lit(0.0)), c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when an operand is NULL or NaN, the divisor is zero or the result overflows.

    The result is never infinite or NaN, and never raises under ANSI mode.
    """
    n, d = col_of(num), col_of(den)
    ok = ~F.isnan(n) & ~F.isnan(d) & (d != F.lit(0.0))
    ratio = F.when(ok, F.try_divide(n, d))
    return F.when(F.abs(ratio) < F.lit(float("inf")), ratio)


def zero_normalized(c: Column | str) -> Column:
    """Map -0.0 to 0.0 so that equal numbers share one text or group key."""
    return col_of(c) + F.lit(0.0)
