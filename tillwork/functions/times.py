"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `F.lit` would interpret `value` in the system time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal for timestamp arithmetic."""
    return F.expr(f"INTERVAL {format_duration(duration)}")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.call_function("div", end - start, interval_literal(MICROSECOND))


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(EPOCH), time)


def to_instant(time: Column) -> Column:
    """Convert TIMESTAMP_NTZ to TIMESTAMP, assuming UTC. Watermarks accept only TIMESTAMP."""
    return F.timestamp_micros(epoch_micros(time))


def from_instant(instant: Column) -> Column:
    """Convert TIMESTAMP to TIMESTAMP_NTZ in UTC; the inverse of `to_instant`."""
    return timestamp_ntz_literal(EPOCH) + interval_literal(MICROSECOND) * F.unix_micros(
        instant
    )


def floor_time(time: Column, window_duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `time`.

    Spark allows only one time window per projection and drops rows with a null timestamp.
    """
    return F.window(time, format_duration(window_duration))["start"]


def to_day(time: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time).cast("date")


def week_start(time: str) -> Column:
    """Truncate a timestamp or date column to the Monday of its week."""
    return F.trunc(to_day(time), "week")


def month_start(time: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return F.trunc(to_day(time), "month")


def in_year(time: str, year: int) -> Column:
    """Check whether a timestamp column is in `year`, using a range for Parquet filter pushdown."""
    start = timestamp_ntz_literal(datetime(year, 1, 1))
    end = timestamp_ntz_literal(datetime(year + 1, 1, 1))
    return (F.col(time) >= start) & (F.col(time) < end)
