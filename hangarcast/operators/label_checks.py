"""Diagnostics for the data that the joins and the labelling rule retain or drop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from hangarcast.domain import KEY_COLUMNS
from hangarcast.functions.calendar import month_of
from hangarcast.operators.events import to_keyed_events, explode_day_offsets
from hangarcast.operators.joins import lookup_join
from hangarcast.operators.matrix import (
    days_until,
    horizon_label,
    is_complete,
    is_event_day,
    is_matrix_day,
)


def labels_by_subsystem(
    matrix_days: DataFrame, interruptions: DataFrame, horizon_days: int
) -> DataFrame:
    """Return the positive labels of every subsystem for `matrix_days`, which has one row per aircraft-day.

    Negative labels are omitted, so the output scales with the number of events rather than subsystems times days.
    The other columns of `matrix_days` are preserved.
    """
    events = to_keyed_events(interruptions).select("subsystem", *KEY_COLUMNS).distinct()
    observed_events = lookup_join(
        events, matrix_days, KEY_COLUMNS, "left_semi"
    ).withColumn("event_day", col("timeid"))
    labels = (
        explode_day_offsets(observed_events, -horizon_days, 0)
        .groupBy("subsystem", *KEY_COLUMNS)
        .agg(F.min("event_day").alias("next_event_day"))
    )
    return lookup_join(labels, matrix_days, KEY_COLUMNS)


def sweep_horizons(daily_summary: DataFrame, max_horizon_days: int) -> DataFrame:
    """Count the positive matrix rows for every horizon from 0 to `max_horizon_days` in a single pass."""
    distance_cap = lit(max_horizon_days + 1)
    counts_by_distance = (
        daily_summary.select(
            when(is_matrix_day(), col("figure_rows")).alias("rows"),
            least(days_until(is_event_day() & is_matrix_day()), distance_cap).alias(
                "to_observed"
            ),
            least(days_until(is_event_day()), distance_cap).alias("to_any"),
        )
        .groupBy("to_observed", "to_any")
        .agg(F.sum("rows").alias("rows"))
    )
    horizon = col("horizon_days")
    row_count = col("rows")
    counts_by_horizon = (
        counts_by_distance.withColumn(
            "horizon_days", explode(sequence(lit(0), lit(max_horizon_days)))
        )
        .groupBy("horizon_days")
        .agg(
            F.sum(row_count).alias("matrix_rows"),
            F.sum(when(col("to_observed") <= horizon, row_count)).alias("positives"),
            F.sum(when(col("to_any") <= horizon, row_count)).alias("positives_all"),
        )
    )
    horizons = daily_summary.sparkSession.range(max_horizon_days + 1).select(
        col("id").cast("int").alias("horizon_days")
    )
    return (
        horizons.join(counts_by_horizon, "horizon_days", "left")
        .fillna(0)
        .withColumn("positive_share", try_divide("positives", "matrix_rows"))
    )


def coverage_by_aircraft(daily_summary: DataFrame) -> DataFrame:
    """Count each aircraft's days with utilization data, readings or both, and the readings dropped by the join."""
    has_readings = col("readings") > 0
    has_utilization = col("figure_rows") > 0
    return (
        daily_summary.filter(has_readings | has_utilization)
        .groupBy("aircraftid")
        .agg(
            count_if(is_matrix_day()).alias("matched_days"),
            count_if(~has_readings).alias("figures_only_days"),
            count_if(~has_utilization).alias("sensor_only_days"),
            F.sum(when(has_utilization, 0).otherwise(col("readings"))).alias(
                "lost_readings"
            ),
            (count_if(is_matrix_day()) / count("*")).alias("coverage"),
        )
    )


def unobserved_events(daily_summary: DataFrame, horizon_days: int) -> DataFrame:
    """Return event days missing from the matrix, with the number of earlier matrix rows labelled 0 as a result."""
    # The window frame includes the event day itself, which contributes no matrix rows.
    lookback_window = (
        Window.partitionBy("aircraftid")
        .orderBy(unix_date("timeid"))
        .rangeBetween(-horizon_days, 0)
    )
    negative_rows = when(
        is_matrix_day() & (col("label") == 0), col("figure_rows")
    ).otherwise(0)
    return (
        daily_summary.withColumn("label", horizon_label(horizon_days))
        .withColumn("missed_rows", F.sum(negative_rows).over(lookback_window))
        .filter(is_event_day() & ~is_matrix_day())
        .select(
            *KEY_COLUMNS,
            (col("figure_rows") > 0).alias("has_figures"),
            (col("readings") > 0).alias("has_readings"),
            "missed_rows",
        )
    )


def monthly_label_balance(matrix: DataFrame) -> DataFrame:
    """Summarize the matrix's row counts and label balance by month."""
    return matrix.groupBy(month_of("timeid").alias("month_start")).agg(
        count("*").alias("matrix_rows"),
        count_distinct("aircraftid").alias("aircraft"),
        F.sum("label").alias("positives"),
        count_if(~is_complete()).alias("incomplete_rows"),
        avg("sensor_avg").alias("mean_sensor_avg"),
    )
