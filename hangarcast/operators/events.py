"""Derive event days and outcome labels from reported interruptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
)

from hangarcast.domain import DEFAULT_TARGET, KEY_COLUMNS, Target
from hangarcast.functions.calendar import day_of
from hangarcast.functions.text import equals_exactly
from hangarcast.operators.joins import lookup_join


def filter_by_subsystem(interruptions: DataFrame, subsystem: str) -> DataFrame:
    return interruptions.filter(equals_exactly(col("subsystem"), subsystem))


def to_keyed_events(interruptions: DataFrame) -> DataFrame:
    """Key interruptions by aircraft-day, dropping those with a null aircraft, start time or subsystem."""
    has_required_fields = (
        isnotnull("aircraftregistration")
        & isnotnull("starttime")
        & isnotnull("subsystem")
    )
    return interruptions.filter(has_required_fields).select(
        col("aircraftregistration").alias("aircraftid"),
        day_of("starttime").alias("timeid"),
        "starttime",
        "subsystem",
    )


def get_target_events(
    interruptions: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return the target subsystem's interruptions, keyed by aircraft-day."""
    return to_keyed_events(filter_by_subsystem(interruptions, target.subsystem))


def event_days(interruptions: DataFrame, target: Target = DEFAULT_TARGET) -> DataFrame:
    """Return the distinct aircraft-days that have a target event, with `flag` set to 1. Supports streaming input."""
    return (
        get_target_events(interruptions, target)
        .select(*KEY_COLUMNS)
        .distinct()
        .withColumn("flag", lit(1))
    )


def explode_day_offsets(
    df: DataFrame, first_offset: int, last_offset: int
) -> DataFrame:
    """Replicate each row per `day_offset` in the inclusive range, shifting `timeid` by it (negative is earlier)."""
    offsets = sequence(lit(first_offset), lit(last_offset))
    return df.withColumn("day_offset", explode(offsets)).withColumn(
        "timeid", date_add("timeid", col("day_offset"))
    )


def warning_days(
    interruptions: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return aircraft-days that have an event in their horizon, with the event day count and days to the nearest."""
    return (
        explode_day_offsets(event_days(interruptions, target), -target.horizon_days, 0)
        .groupBy(*KEY_COLUMNS)
        .agg(
            count("*").cast("int").alias("event_days"),
            (-F.max("day_offset")).alias("days_to_event"),
        )
    )


def with_outcome_label(
    df: DataFrame, interruptions: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Add `label` to rows keyed by aircraft-day: 1 if a target event falls within the horizon, else 0."""
    positive_labels = warning_days(interruptions, target).select(
        *KEY_COLUMNS, lit(1).alias("label")
    )
    return lookup_join(df, positive_labels, KEY_COLUMNS, "left").fillna(0, ["label"])
