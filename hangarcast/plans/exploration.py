"""Exploratory reports on sensor data, fleet reliability and model features."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import DEFAULT_TARGET, Target
from hangarcast.operators import feature_stats, reliability, sensor_stats
from hangarcast.operators.events import event_days
from hangarcast.operators.matrix import build_matrix, feature_rows
from hangarcast.operators.sensor_lines import parse_readings
from hangarcast.sources.tables import FleetTables


def flight_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each flight's readings, to trace an anomalous daily mean to a spike, a gap or a failed sensor."""
    return sensor_stats.summarise_flights(FleetTables(spark, data_dir).readings)


def sensor_baseline_deviation(
    spark: SparkSession, data_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Compare each daily sensor mean with the aircraft's rolling baseline, to detect sensor drift."""
    return sensor_stats.deviation_from_baseline(
        FleetTables(spark, data_dir).readings, baseline_days
    )


def sensor_lead_profile(
    spark: SparkSession,
    data_dir: str,
    target: Target = DEFAULT_TARGET,
    days_before: int = 21,
    days_after: int = 7,
) -> DataFrame:
    """Profile the daily sensor mean around interruptions, to validate the prediction horizon."""
    tables = FleetTables(spark, data_dir)
    events = event_days(tables.interruptions, target)
    return sensor_stats.sensor_stats_around_events(
        tables.readings, events, days_before, days_after
    )


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly sensor quantiles per aircraft, giving a normal range that is robust to outliers."""
    return sensor_stats.monthly_quantiles(FleetTables(spark, data_dir).readings)


def fleet_activity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft, flights and aircraft-days per week, to detect missing data deliveries."""
    return sensor_stats.weekly_activity(FleetTables(spark, data_dir).readings)


def days_to_next_interruption(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Compute days to the next and since the previous interruption per aircraft-day, uncapped by the label horizon."""
    tables = FleetTables(spark, data_dir)
    return reliability.distance_to_events(
        tables.utilization, event_days(tables.interruptions, target)
    )


def interruption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report interruptions per 1,000 flight hours, to decide which subsystems to model."""
    tables = FleetTables(spark, data_dir)
    return reliability.monthly_rates(tables.utilization, tables.interruptions)


def usage_between_interruptions(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Compute the days, flight hours and cycles that each aircraft accumulated between interruptions."""
    tables = FleetTables(spark, data_dir)
    return reliability.usage_between_events(
        tables.utilization, event_days(tables.interruptions, target)
    )


def feature_profile_by_label(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Compute summary statistics for each feature on days with and without an upcoming interruption."""
    return feature_stats.profile_by_label(
        build_matrix(*FleetTables(spark, data_dir).matrix_sources, target)
    )


def feature_correlation(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    return feature_stats.compute_correlations(
        build_matrix(*FleetTables(spark, data_dir).matrix_sources, target)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training data and newly landed files."""
    tables = FleetTables(spark, data_dir)
    baseline_features = feature_rows(tables.readings, tables.utilization)
    return feature_stats.compute_drift(
        baseline_features,
        feature_rows(parse_readings(tables.files), tables.utilization),
    )


def feature_bin_edges_approx(
    spark: SparkSession, data_dir: str, bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges per feature: the candidate split points for a tree with `bins` bins."""
    tables = FleetTables(spark, data_dir)
    return feature_stats.compute_bin_edges(
        feature_rows(tables.readings, tables.utilization), bins
    )
