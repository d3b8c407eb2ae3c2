"""Date expressions. Days and weeks are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return trunc(utc_date(timestamp), "week")
