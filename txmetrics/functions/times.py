"""UTC date and time arithmetic."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Mark a naive datetime as UTC, since Spark would otherwise interpret it as local time."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(microseconds: Column) -> Column:
    """Convert microseconds to seconds, rounding down."""
    return F.unix_seconds(F.timestamp_micros(microseconds))


def floor_to_window(ts: Column, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `ts`."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def day(ts: Column) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def truncate_to_month(ts: Column) -> Column:
    """Return the first day of the month of `ts`."""
    return F.trunc(day(ts), "month")


def second_of_day(ts: Column) -> Column:
    """Return the whole seconds since midnight UTC."""
    return F.pmod(F.unix_seconds(ts), F.lit(86_400))
