"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c: Column) -> Column:
    """The date as the integer yyyyMMdd."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def us_week(c: Column) -> Column:
    """US week of year: the week holding 1 January is week 1 and weeks start on
    Sunday, so values run from 1 to 54.  This is not the ISO week."""
    first_weekday = F.dayofweek(F.trunc(c, "year"))  # 1 = Sunday
    return (F.floor((F.dayofyear(c) + first_weekday - 2) / 7) + 1).cast("int")


def month_name(c: Column) -> Column:
    """Full English month name."""
    return F.date_format(c, "MMMM")


def day_name(c: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(c, "EEEE")


def is_weekend(c: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(c).isin(1, 7)
