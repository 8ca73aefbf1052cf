"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86_400


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.date_sub(F.next_day(utc_date(timestamp), "Mon"), 7)


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")
