"""Days and weeks of timestamps in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS = 86_400


def utc_day(timestamp: str | Column) -> Column:
    """The date on which ``timestamp`` falls in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / _SECONDS).cast("int"))


def utc_week(timestamp: str | Column) -> Column:
    """The Monday, as a date, of the UTC week in which ``timestamp`` falls."""
    return F.trunc(utc_day(timestamp), "week")


def utc_midnight(date: Column) -> Column:
    """The moment at which ``date`` begins in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * _SECONDS)
