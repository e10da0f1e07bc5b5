"""Compare the point-in-time features of logged predictions with their final values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hangarcast.domain import UTILIZATION_COLUMNS, KEY_COLUMNS
from hangarcast.operators.joins import lookup_join, union_all
from hangarcast.operators.ordered import with_running_totals
from hangarcast.operators.sensor_days import daily_totals
from hangarcast.sources.workspace import checkpoint_rows

TOTAL_COLUMNS = ("readings", "value_count", "value_sum")


def audit_inputs(
    predictions: DataFrame, readings: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Reconstruct the inputs known at scoring time, with one row per family, aircraft-day and `scored_at`.

    Data that arrived exactly at `scored_at` counts as known. Each day's arrivals and predictions are unioned into one
    timeline for running totals, so the cost scales with the sum of their row counts rather than the product.
    Days outside the date range of the prediction log are filtered out first.
    """
    first_day, last_day = (
        predictions.agg(agg_func("timeid")).scalar() for agg_func in (F.min, F.max)
    )
    in_period = col("timeid").between(first_day, last_day)
    landed_totals = daily_totals(readings, [*KEY_COLUMNS, "landed_at"]).filter(
        in_period
    )
    # Range partitioning scans the timeline more than once, so checkpoint its largest input, the prediction log.
    prediction_log = checkpoint_rows(
        predictions.select("family", *KEY_COLUMNS, "scored_at")
        .dropna(subset=[*KEY_COLUMNS, "scored_at"])
        .distinct()
    )
    timeline = union_all(
        [
            landed_totals.select(
                *KEY_COLUMNS, col("landed_at").alias("time"), *TOTAL_COLUMNS
            ),
            _utilization_load_history(utilization.filter(in_period)),
            prediction_log.select(
                *KEY_COLUMNS,
                col("scored_at").alias("time"),
                lit(True).alias("is_prediction"),
                "family",
            ),
        ]
    )
    order_cols = ["time", asc_nulls_first("is_prediction"), "family"]
    point_in_time = with_running_totals(
        timeline, KEY_COLUMNS, order_cols, TOTAL_COLUMNS, ["load"], many_groups=True
    )
    status = (
        when(isnull("load_before"), "missing")
        .when(col("load_before.is_restated"), "restated")
        .otherwise("current")
    )
    return point_in_time.filter("is_prediction").select(
        "family",
        *KEY_COLUMNS,
        col("time").alias("scored_at"),
        col("readings_before").alias("known_readings"),
        (zeroifnull("readings_total") - col("readings_before")).alias("late_readings"),
        try_divide("value_sum_before", "value_count_before").alias("sensor_avg"),
        try_divide("value_sum_total", "value_count_total").alias("final_sensor_avg"),
        "load_before.figures.*",
        status.alias("figures_status"),
    )


def _utilization_load_history(utilization: DataFrame) -> DataFrame:
    """Return one `load` struct per aircraft-day and load `time`.

    The struct holds the utilization metrics in `figures`, and `is_restated` is true if the day's latest load differs.
    """
    latest_metrics = F.max(struct("loaded_at", *UTILIZATION_COLUMNS)).dropFields(
        "loaded_at"
    )
    reloaded_days = (
        utilization.groupBy(*KEY_COLUMNS)
        .agg(latest_metrics.alias("final"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    loads = utilization.groupBy(*KEY_COLUMNS, col("loaded_at").alias("time")).agg(
        F.max(struct(*UTILIZATION_COLUMNS)).alias("figures")
    )
    load = struct(
        "time", "figures", (col("figures") != col("final")).alias("is_restated")
    )
    return lookup_join(loads, reloaded_days, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS, "time", load.alias("load")
    )
