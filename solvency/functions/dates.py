"""Company age expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of

DAYS_PER_YEAR = 365.25


def as_date(as_of: Column | str | dt.date) -> Column:
    if isinstance(as_of, dt.date):
        return F.lit(as_of)
    if isinstance(as_of, str):
        return F.to_date(F.lit(as_of))
    return as_of


def age_days(founded: Column | str, as_of: Column | str | dt.date) -> Column:
    """Whole days from the founding date to ``as_of`` (negative when founded later)."""
    return F.datediff(as_date(as_of), col_of(founded))


def age_years(founded: Column | str, as_of: Column | str | dt.date) -> Column:
    """Age in years: whole days divided by 365.25."""
    return age_days(founded, as_of).cast("double") / F.lit(DAYS_PER_YEAR)


def round_up_from_half(x: Column | str) -> Column:
    """Round a non-negative value up when its fraction is at least one half.

    Any other value is left exactly as it is: 11.504 becomes 12 while 10.25
    stays 10.25 and negative values are untouched.  This one-sided rounding is
    how ages are turned into model durations.
    """
    x = col_of(x)
    fl = F.floor(x).cast("double")
    return F.when((x >= 0) & (x - fl >= 0.5), fl + 1.0).otherwise(x)


def parse_date(c: Column | str, fmt: str = "dd/MM/yyyy") -> Column:
    """A date parsed strictly from text in ``fmt``; NULL for impossible dates such as 31/02."""
    return F.try_to_date(col_of(c), fmt)
