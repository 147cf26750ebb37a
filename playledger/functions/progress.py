"""Convert between seconds watched and percentage of a film watched.

Both conversions use decimals to avoid floating-point error. With doubles, 342 seconds of an
80-minute film rounds to 7.12 percent, whereas the exact value 7.125 should round to 7.13.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from playledger.functions.columns import ColumnOrName, as_column


def _seconds_per_percent(duration_minutes: ColumnOrName) -> Column:
    duration_minutes = as_column(duration_minutes)
    return when(
        duration_minutes > 0,
        duration_minutes.cast("decimal(14,0)") * lit(Decimal("0.6")),
    )


def percent_watched(seconds: ColumnOrName, duration_minutes: ColumnOrName) -> Column:
    """Convert watch time to a percentage of the film, to two decimals and not capped at 100.

    Returns null if the duration is null or not positive, or the result overflows `decimal(5,2)`.
    """
    percent = as_column(seconds).cast("decimal(10,0)") / _seconds_per_percent(
        duration_minutes
    )
    return percent.try_cast("decimal(5,2)")


def watch_seconds(percent: ColumnOrName, duration_minutes: ColumnOrName) -> Column:
    """Convert a percentage of the film to seconds, truncated toward zero.

    Returns null if the duration is null or not positive, or the result overflows an `int`.
    """
    return (as_column(percent) * _seconds_per_percent(duration_minutes)).try_cast("int")
