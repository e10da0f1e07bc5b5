"""Strict parsing of text fields.

Spark's casts accept padding, `NaN`, exponents and partial timestamps. A sensor file containing any of
these is malformed, so each field is validated against a regex before it is cast.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import when

TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def as_time(field: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp, returning null if it is invalid."""
    return when(field.rlike(TIME_PATTERN), field.try_cast("timestamp_ntz"))


def as_number(field: Column) -> Column:
    """Parse a plain decimal number as a double, returning null if it is invalid."""
    return when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))


def infer_field_type(field: Column) -> Column:
    """Classify a field as `empty`, `integer`, `decimal`, `timestamp` or `text`."""
    return (
        when(field == "", "empty")
        .when(
            field.rlike(NUMBER_PATTERN),
            when(field.contains("."), "decimal").otherwise("integer"),
        )
        .when(as_time(field).isNotNull(), "timestamp")
        .otherwise("text")
    )


def equals_exactly(column: Column, text: str) -> Column:
    """Match `text` exactly, with predicate pushdown, even if the source ignores trailing spaces or case.

    Spark doesn't re-evaluate a filter pushed down to a database. The regex can't be pushed down, so it
    rechecks the returned rows in Spark.
    """
    return (column == text) & column.rlike(rf"\A{re.escape(text)}\z")
