"""Jobs that monitor deployed models by comparing logged scores with subsequent interruptions."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import DEFAULT_TARGET, Target
from hangarcast.operators import alerts, curves
from hangarcast.operators.input_audit import audit_inputs
from hangarcast.sources.tables import FleetTables

BY_FAMILY = ("family",)


def _load_outcomes(spark: SparkSession, data_dir: str, target: Target) -> DataFrame:
    tables = FleetTables(spark, data_dir)
    return alerts.outcomes(tables.predictions, tables.interruptions, target)


def curve_areas(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Compute the exact areas under the precision-recall and ROC curves for each model."""
    return curves.compute_exact_auc(_load_outcomes(spark, data_dir, target), BY_FAMILY)


def curve_areas_binned(
    spark: SparkSession,
    data_dir: str,
    target: Target = DEFAULT_TARGET,
    bins: int = 1000,
) -> DataFrame:
    """Approximate PR AUC and ROC AUC from binned scores to avoid sorting a large number of distinct scores."""
    return curves.compute_auc(
        curves.binned_curve_points(
            _load_outcomes(spark, data_dir, target), BY_FAMILY, bins
        ),
        BY_FAMILY,
    )


def threshold_curve(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return precision, recall and false positive rate at every alert threshold."""
    return curves.rates_by_threshold(
        curves.curve_points(_load_outcomes(spark, data_dir, target), BY_FAMILY),
        BY_FAMILY,
    )


def best_alert_threshold(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Find the alert threshold that maximizes F1 for each model and compare it with the default threshold."""
    return curves.best_f1_threshold(
        curves.curve_points(_load_outcomes(spark, data_dir, target), BY_FAMILY),
        BY_FAMILY,
    )


def weekly_confusion(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Compute the weekly confusion matrix for each model."""
    return alerts.confusion_by_week(_load_outcomes(spark, data_dir, target))


def score_calibration(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Assess probability calibration by comparing scores with observed interruption rates."""
    return alerts.calibration_curve(_load_outcomes(spark, data_dir, target))


def interruption_warning_lead(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Report whether each model raised an alert for each interruption, and the lead time in days."""
    tables = FleetTables(spark, data_dir)
    return alerts.warning_lead_times(tables.predictions, tables.interruptions, target)


def daily_riskiest_aircraft(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the highest-risk aircraft per model and day, as an inspection list for maintenance planners."""
    return alerts.top_risk_aircraft_per_day(
        FleetTables(spark, data_dir).predictions, places
    )


def prediction_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct point-in-time features for each logged prediction to detect missing, late or restated inputs."""
    tables = FleetTables(spark, data_dir)
    return audit_inputs(tables.predictions, tables.readings, tables.utilization)
