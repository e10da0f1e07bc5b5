"""Aircraft interruption frequency, measured by calendar time and by utilization.

Window functions here run on one row per aircraft-day, so partition size is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from hangarcast.domain import KEY_COLUMNS
from hangarcast.functions.calendar import month_of
from hangarcast.operators.events import to_keyed_events
from hangarcast.operators.matrix import days_until
from hangarcast.operators.utilization import current_figures


def _build_timeline(reported_days: DataFrame, event_days: DataFrame) -> DataFrame:
    """Full outer join reported days with event days and add the aircraft's previous event day to each row."""
    preceding_window = (
        Window.partitionBy("aircraftid")
        .orderBy("timeid")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        reported_days.withColumn("is_reported", lit(True))
        .join(event_days, list(KEY_COLUMNS), "full")
        .withColumn(
            "previous_event_day",
            F.max(when(_is_event(), col("timeid"))).over(preceding_window),
        )
    )


def _is_event() -> Column:
    return col("flag").isNotNull()


def distance_to_events(utilization: DataFrame, event_days: DataFrame) -> DataFrame:
    """Return the days until the next event and since the previous one for each reported aircraft-day."""
    return (
        _build_timeline(utilization.select(*KEY_COLUMNS).distinct(), event_days)
        .withColumn("days_to_next", days_until(_is_event()))
        .filter("is_reported")
        .select(
            *KEY_COLUMNS,
            "days_to_next",
            datediff("timeid", "previous_event_day").alias("days_since_previous")
        )
    )


def usage_between_events(utilization: DataFrame, event_days: DataFrame) -> DataFrame:
    """For each event day, total the days, flight hours and cycles reported since the aircraft's previous event."""
    # Days with the same previous event form an interval ending at the next event; the latest may still be open.
    intervals = (
        _build_timeline(current_figures(utilization), event_days)
        .groupBy("aircraftid", "previous_event_day")
        .agg(
            F.max(when(_is_event(), col("timeid"))).alias("timeid"),
            count("is_reported").alias("reported_days"),
            zeroifnull(F.sum("flighthours")).alias("flighthours"),
            zeroifnull(F.sum("flightcycles")).alias("flightcycles"),
        )
    )
    return intervals.filter(col("timeid").isNotNull()).select(
        *KEY_COLUMNS,
        "previous_event_day",
        "reported_days",
        "flighthours",
        "flightcycles"
    )


def monthly_rates(utilization: DataFrame, interruptions: DataFrame) -> DataFrame:
    """Compute interruptions per 1,000 fleet flight hours, by subsystem and month."""
    month = month_of("timeid").alias("month_start")
    interruption_counts = (
        to_keyed_events(interruptions)
        .distinct()
        .groupBy("subsystem", month)
        .agg(
            count("*").alias("interruptions"),
            count_distinct("aircraftid").alias("aircraft"),
        )
    )
    fleet_hours = (
        current_figures(utilization)
        .groupBy(month)
        .agg(F.sum("flighthours").alias("fleet_hours"))
    )
    return (
        interruption_counts.join(fleet_hours, "month_start", "left")
        .fillna(0.0, ["fleet_hours"])
        .select("subsystem", "month_start", "interruptions", "aircraft", "fleet_hours")
        .withColumn(
            "per_1000_hours", try_divide(1000 * col("interruptions"), "fleet_hours")
        )
    )
