"""Calendar attributes of a date, as the date dimension defines them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The date of a timestamp; the session clock is UTC."""
    return F.to_date(ts)


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def padded_name(d: Column, pattern: str) -> Column:
    """English day or month name right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(d, pattern), 9, " ")


def iso_weekday0(d: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return ((F.dayofweek(d) + 5) % 7).cast("int")


def iso_week_start(d: Column) -> Column:
    """The Monday of the ISO week holding the date."""
    return F.date_sub(d, iso_weekday0(d))


def iso_year(d: Column) -> Column:
    """The year owning the ISO week of the date: the year of that week's Thursday."""
    return F.year(F.date_add(iso_week_start(d), 3)).cast("int")
