"""UTC date and period helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a Python datetime."""
    return timestamp.astimezone(UTC).date()


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")
