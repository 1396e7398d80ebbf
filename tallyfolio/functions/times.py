"""Calendar arithmetic on times without a zone.

Several Spark functions (``date_format``, ``date_trunc``, ``timestampdiff``) first move such a time into the
session's zone, which shifts it across a daylight-saving change. Nothing here does.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    rpad,
    substring_index,
    trunc,
    when,
)


def to_time_column(time: datetime | Column) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal. A Column is returned unchanged."""
    if isinstance(time, Column):
        return time
    if time.tzinfo is not None:
        raise ValueError(
            f"The tables hold times without a zone, so {time} cannot be compared with them"
        )
    return lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def to_interval(duration: timedelta) -> Column:
    """Convert a timedelta to a fixed-length interval in which every day is 24 hours."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def day_of(column: str) -> Column:
    return col(column).cast("date")


def week_of(column: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(day_of(column), "week")


def month_of(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(column), "month")


def ceil_to_day(column: str) -> Column:
    """Return the first midnight at or after the timestamp."""
    midnight = day_of(column).cast("timestamp_ntz")
    return when(col(column) == midnight, midnight).otherwise(
        midnight + to_interval(timedelta(days=1))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(column: str) -> Column:
    return seconds_between(to_time_column(datetime(1970, 1, 1)), col(column))


def full_text(time: Column) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = time.cast("string")
    fraction = regexp_extract(text, r"\.([0-9]+)$", 1)
    return concat(substring_index(text, ".", 1), lit("."), rpad(fraction, 6, "0"))
