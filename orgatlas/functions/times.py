"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgatlas.functions.numbers import floor_div

# Durations in microseconds, the resolution of Spark timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the timestamp's period index, counting periods of `period_micros` from the epoch."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_iso_date(text: Column) -> Column:
    """Parse a strict `YYYY-MM-DD` date, returning null for invalid dates and other formats."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
