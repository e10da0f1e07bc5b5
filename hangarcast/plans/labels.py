"""Jobs that build label tables and label coverage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hangarcast.domain import DEFAULT_TARGET, KEY_COLUMNS, Target
from hangarcast.operators import label_checks
from hangarcast.operators.events import warning_days
from hangarcast.operators.matrix import (
    build_daily_summary,
    is_event_day,
    is_matrix_day,
    join_utilization,
)
from hangarcast.operators.sensor_days import mean_from_totals
from hangarcast.sources.tables import FleetTables


def horizon_days(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return aircraft-days with an interruption within the horizon, for use as labels with any feature set."""
    return warning_days(FleetTables(spark, data_dir).interruptions, target)


def subsystem_labels(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return the positively labelled matrix days for every subsystem. Only the horizon of `target` is used."""
    tables = FleetTables(spark, data_dir)
    matrix_days = (
        build_daily_summary(tables.readings, tables.utilization)
        .filter(is_matrix_day())
        .select(*KEY_COLUMNS)
    )
    return label_checks.labels_by_subsystem(
        matrix_days, tables.interruptions, target.horizon_days
    ).select("subsystem", *KEY_COLUMNS, "next_event_day")


def horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    target: Target = DEFAULT_TARGET,
    longest: int = 30,
) -> DataFrame:
    """Compute the positive label rate for each horizon up to `longest` days, to guide horizon selection."""
    return label_checks.sweep_horizons(
        build_daily_summary(*FleetTables(spark, data_dir).matrix_sources, target),
        longest,
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each aircraft's days and readings dropped from the matrix due to missing utilization or sensor data."""
    tables = FleetTables(spark, data_dir)
    return label_checks.coverage_by_aircraft(
        build_daily_summary(tables.readings, tables.utilization)
    )


def same_day_interruptions(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return feature rows with `flag` set to 1 on interruption days and null otherwise."""
    tables = FleetTables(spark, data_dir)
    matrix_days = build_daily_summary(*tables.matrix_sources, target).filter(
        is_matrix_day()
    )
    flagged = matrix_days.select(
        *KEY_COLUMNS,
        mean_from_totals().alias("sensor_avg"),
        when(is_event_day(), 1).alias("flag")
    )
    return join_utilization(flagged, tables.utilization)


def observed_interruptions(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return utilization metrics and the sensor mean for the interruption days used to label the matrix."""
    return (
        same_day_interruptions(spark, data_dir, target)
        .filter(col("flag") == 1)
        .drop("flag")
    )


def unobserved_interruptions(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return interruptions excluded from labelling due to missing same-day data, with counts of missed positives."""
    daily_summary = build_daily_summary(
        *FleetTables(spark, data_dir).matrix_sources, target
    )
    return label_checks.unobserved_events(daily_summary, target.horizon_days)
