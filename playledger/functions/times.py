"""Date and time arithmetic on timezone-naive timestamps.

All timestamps are stored as `timestamp_ntz`. Spark's `date_trunc`, `timestampdiff` and
`unix_seconds` first convert these to the session time zone, which shifts values around daylight
saving transitions. The expressions in this module avoid that conversion.
"""

from datetime import datetime
from typing import Literal, get_args

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_part,
    datediff,
    hour,
    lit,
    month,
    timestamp_add,
    trunc,
    year,
)
from pyspark.sql.types import TimestampNTZType

from playledger.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

Grain = Literal["day", "week", "month"]
GRAINS = get_args(Grain)


def timestamp_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {value}")
    return lit(value.isoformat(sep=" ")).cast(TimestampNTZType())


def shift_time(timestamp: ColumnOrName, unit: str, amount: Column | int) -> Column:
    """Shift a timestamp by a possibly negative number of units, such as "second" or "day"."""
    return timestamp_add(unit, lit(amount), timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`; negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def round_to_second(timestamp: ColumnOrName) -> Column:
    """Round a timestamp to the nearest second, using half-up rounding."""
    shifted = shift_time(timestamp, "millisecond", 500)
    microseconds = (date_part(lit("second"), shifted) * 1_000_000).cast(
        "int"
    ) % 1_000_000
    return shift_time(shifted, "microsecond", -microseconds)


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast(TimestampNTZType())


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return shift_time(start_of_day(day_of(timestamp)), "hour", hour(timestamp))


def period_start(timestamp: ColumnOrName, grain: Grain) -> Column:
    """Truncate a timestamp to the start date of its day, week or month. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return day_of(timestamp) if grain == "day" else trunc(day_of(timestamp), grain)


def add_periods(start: ColumnOrName, count: ColumnOrName, grain: Grain) -> Column:
    """Add `count` days, weeks or months to the period start date `start`."""
    if grain == "month":
        return add_months(start, count)
    return date_add(start, as_column(count) * (7 if grain == "week" else 1))


def periods_between(start: ColumnOrName, end: ColumnOrName, grain: Grain) -> Column:
    """Return the number of periods from `start` to `end`. Both must be period start dates."""
    if grain == "month":
        return 12 * (year(end) - year(start)) + month(end) - month(start)
    return (datediff(end, start) / (7 if grain == "week" else 1)).cast("int")
