"""Build the labelled feature matrix: one row per utilization record whose aircraft has readings that day.

Labels are computed on a daily summary with exactly one row per aircraft-day. A window partition
for one aircraft is therefore bounded by the number of calendar days, regardless of duplicates in
the sources. Utilization records, including duplicates, are joined last.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit, when, zeroifnull

from hangarcast.domain import DEFAULT_TARGET, FEATURES, KEY_COLUMNS, Target
from hangarcast.operators.events import get_target_events, with_outcome_label
from hangarcast.operators.joins import lookup_join, union_all
from hangarcast.operators.sensor_days import (
    daily_means,
    with_reading_date,
    mean_from_totals,
)
from hangarcast.operators.utilization import select_daily_metrics

DAILY_SUMMARY_TOTALS = ("readings", "value_count", "value_sum", "figure_rows", "events")


def build_summary_entries(
    readings: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame | None,
    target: Target,
) -> DataFrame:
    """Union all sources into one schema of per-row contributions to the daily totals. Supports streaming input."""
    one = lit(1)
    entries = [
        with_reading_date(readings).select(
            *KEY_COLUMNS,
            one.alias("readings"),
            col("value").isNotNull().cast("int").alias("value_count"),
            col("value").alias("value_sum"),
        ),
        select_daily_metrics(utilization).withColumns(
            {"figure_rows": one, "events": lit(0)}
        ),
    ]
    if interruptions is not None:
        entries.append(
            get_target_events(interruptions, target).select(
                *KEY_COLUMNS, one.alias("events")
            )
        )
    return union_all(entries)


def aggregate_entries(entries: DataFrame) -> DataFrame:
    """Sum entries per aircraft-day. All totals are additive, so summaries of separate batches can be merged."""
    return entries.groupBy(*KEY_COLUMNS).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in DAILY_SUMMARY_TOTALS)
    )


def build_daily_summary(
    readings: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame | None = None,
    target: Target = DEFAULT_TARGET,
) -> DataFrame:
    """Compute totals for every aircraft-day present in any source, in a single shuffle."""
    return aggregate_entries(
        build_summary_entries(readings, utilization, interruptions, target)
    )


def is_matrix_day() -> Column:
    return (col("readings") > 0) & (col("figure_rows") > 0)


def is_event_day() -> Column:
    return col("events") > 0


def days_until(condition: Column) -> Column:
    """Return the days until `condition` next holds (0 on the day itself). Expects one row per aircraft-day."""
    lookahead_window = (
        Window.partitionBy("aircraftid")
        .orderBy(desc("timeid"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return datediff(
        F.min(when(condition, col("timeid"))).over(lookahead_window), "timeid"
    )


def horizon_label(horizon_days: int) -> Column:
    """Label a daily summary row 1 if an event falls on a matrix day within its horizon, else 0."""
    return when(
        days_until(is_event_day() & is_matrix_day()) <= horizon_days, 1
    ).otherwise(0)


def label_matrix_days(daily_summary: DataFrame, horizon_days: int) -> DataFrame:
    """Return the matrix days with their `sensor_avg` and `label`."""
    return daily_summary.filter(is_matrix_day()).select(
        *KEY_COLUMNS,
        mean_from_totals().alias("sensor_avg"),
        horizon_label(horizon_days).alias("label"),
    )


def join_utilization(aircraft_days: DataFrame, utilization: DataFrame) -> DataFrame:
    """Inner join utilization records to `aircraft_days`, keeping duplicate records."""
    return lookup_join(select_daily_metrics(utilization), aircraft_days, KEY_COLUMNS)


def feature_rows(readings: DataFrame, utilization: DataFrame) -> DataFrame:
    """Build the unlabelled feature matrix used for inference."""
    return join_utilization(daily_means(readings).drop("readings"), utilization)


def build_matrix(
    readings: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    target: Target = DEFAULT_TARGET,
) -> DataFrame:
    """Build the training matrix. Only events that fall on a matrix day produce positive labels."""
    daily_summary = build_daily_summary(readings, utilization, interruptions, target)
    return join_utilization(
        label_matrix_days(daily_summary, target.horizon_days), utilization
    )


def build_matrix_all_events(
    readings: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    target: Target = DEFAULT_TARGET,
) -> DataFrame:
    """Build the same rows as `build_matrix`, also labelling from events on days missing readings or utilization."""
    labelled_days = with_outcome_label(
        daily_means(readings).drop("readings"), interruptions, target
    )
    return join_utilization(labelled_days, utilization)


def build_censored_matrix(
    readings: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    target: Target = DEFAULT_TARGET,
) -> DataFrame:
    """Build the same rows as `build_matrix`, with a null `settled_label` for right-censored rows.

    A row is censored if its label is 0 and its horizon extends past the aircraft's last matrix day.
    """
    labelled_days = label_matrix_days(
        build_daily_summary(readings, utilization, interruptions, target),
        target.horizon_days,
    )
    follow_up_days = datediff(
        F.max("timeid").over(Window.partitionBy("aircraftid")), "timeid"
    )
    settled_label = when(
        (col("label") == 1) | (follow_up_days >= target.horizon_days), col("label")
    )
    return join_utilization(
        labelled_days.select(
            *KEY_COLUMNS, "sensor_avg", settled_label.alias("settled_label")
        ),
        utilization,
    )


def is_complete(features: Sequence[str] = FEATURES) -> Column:
    """Return whether all of a row's features are non-null, as required for training and scoring."""
    return reduce(lambda a, b: a & b, (col(name).isNotNull() for name in features))
