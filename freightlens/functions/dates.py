"""Date expressions: text parsing, whole-day differences and completed months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def text_date(col: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; null when absent or unparseable."""
    return col.try_cast("date")


def guarded_date(col: Column, max_year: int) -> Column:
    """Trimmed text to a date, null when unparseable or when the year exceeds ``max_year``."""
    parsed = F.trim(col).try_cast("date")
    return F.when(F.year(parsed) <= F.lit(max_year), parsed)


def days(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``; null if either is null."""
    return F.datediff(later, earlier)


def completed_months(a: Column, b: Column) -> Column:
    """Completed calendar months from ``b`` to ``a`` (negative when ``a`` < ``b``).

    For a >= b: 12 x (year a - year b) + (month a - month b), minus one when
    day(a) < day(b). 2024-06-30 -> 2025-02-28 is 7; -> 2025-03-01 is 8.
    """

    def forward(x: Column, y: Column) -> Column:
        return (F.lit(12) * (F.year(x) - F.year(y)) + (F.month(x) - F.month(y))
                - F.when(F.dayofmonth(x) < F.dayofmonth(y), 1).otherwise(0))

    return F.when(a >= b, forward(a, b)).otherwise(-forward(b, a))
