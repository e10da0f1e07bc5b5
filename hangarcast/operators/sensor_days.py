"""Aggregate readings, by far the largest table, to one row per aircraft and day.

Each task partially aggregates its readings before the shuffle, so data skew by aircraft or day
adds no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from hangarcast.domain import KEY_COLUMNS
from hangarcast.functions.calendar import day_of


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Drop readings with a null timestamp and add the calendar date as `timeid`."""
    return readings.filter(col("date").isNotNull()).withColumn("timeid", day_of("date"))


def daily_means(readings: DataFrame) -> DataFrame:
    """Compute the row count (`readings`) and mean (`sensor_avg`, null if all values are null) per aircraft-day."""
    return (
        with_reading_date(readings)
        .groupBy(*KEY_COLUMNS)
        .agg(count("*").alias("readings"), avg("value").alias("sensor_avg"))
    )


def daily_totals(
    readings: DataFrame, group_keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Compute daily means along with the counts and sums needed to update them incrementally."""
    totals = (
        with_reading_date(readings)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("readings"),
            count("value").alias("value_count"),
            F.sum("value").alias("value_sum"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return totals.withColumn("sensor_avg", mean_from_totals())


def add_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `daily_totals` into one row per aircraft-day."""
    combined = totals.groupBy(*KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("readings", "value_count", "value_sum")),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return combined.withColumn("sensor_avg", mean_from_totals())


def mean_from_totals() -> Column:
    return try_divide("value_sum", "value_count")
