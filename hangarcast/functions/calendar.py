"""Calendar arithmetic that doesn't depend on the session's time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, to_date, trunc


def day_of(timestamp: str | Column) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def month_of(time_column: str | Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(time_column), "month")


def week_of(time_column: str | Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(day_of(time_column), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference between two `timestamp_ntz` columns in whole seconds."""
    return (end - start).cast("bigint")


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. A plain `lit` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_time_range(
    time_column: str, start: date | datetime | None, end: date | datetime | None
) -> Column:
    """Check whether `start <= time_column < end`. Passing None leaves that side unbounded."""
    after_start = (
        lit(True) if start is None else col(time_column) >= timestamp_ntz_lit(start)
    )
    before_end = lit(True) if end is None else col(time_column) < timestamp_ntz_lit(end)
    return after_start & before_end
