"""Calendar labels derived from zone-free purchase timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_name(ts: Column) -> Column:
    """Full English month name ('January' ... 'December')."""
    return F.date_format(ts, "MMMM")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name ('Monday' ... 'Sunday') of the calendar date."""
    return F.date_format(ts, "EEEE")


def january_weekday_name(ts: Column) -> Column:
    """Weekday name of the same year and day of month, but in January.

    This reproduces the legacy weekday report, whose date pattern read the
    minutes where the month belongs, so every date landed in January.
    """
    return F.date_format(F.make_date(F.year(ts), F.lit(1), F.dayofmonth(ts)), "EEEE")


def year_of(ts: Column) -> Column:
    return F.year(ts)


def month_of(ts: Column) -> Column:
    return F.month(ts)


def month_index(ts: Column) -> Column:
    """Months since year 0 (year * 12 + month - 1); consecutive months differ by 1."""
    return F.year(ts) * 12 + F.month(ts) - 1


def with_calendar(df: DataFrame, ts: str = "txn_ts") -> DataFrame:
    """Add ``month_name`` and ``weekday_name`` of the timestamp column ``ts``."""
    return df.withColumns(
        {"month_name": month_name(F.col(ts)), "weekday_name": weekday_name(F.col(ts))}
    )
