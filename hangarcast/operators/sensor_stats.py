"""Sensor statistics: per flight, per month, against a rolling baseline and around interruptions."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    stddev_samp,
    transform,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from hangarcast.domain import KEY_COLUMNS
from hangarcast.functions.calendar import day_of, month_of, seconds_between, week_of
from hangarcast.operators.events import explode_day_offsets
from hangarcast.operators.sensor_days import daily_means, with_reading_date

FLIGHT_KEY = ("aircraftid", "file_name")

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of the quantile sketches is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500

# HyperLogLog sketches use 2 ** 14 buckets, for a standard error under 1%.
DISTINCT_SKETCH_BITS = 14


def _group_by_hashed_keys(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` with their hash (`digest`) as the leading key, to speed up sort-based aggregation.

    Spark compares an eight-byte prefix of the first sort key before fetching full rows. An aircraft ID
    gives all its readings the same prefix, whereas a hash prefix resolves nearly every comparison.
    """
    return df.groupBy(xxhash64(*keys).alias("digest"), *keys)


def summarise_flights(readings: DataFrame) -> DataFrame:
    """Return one row per file with its counts, value statistics, time range and longest gap between readings."""
    intraday_gaps = transform(
        "times", lambda ts, index: seconds_between(get("times", index - 1), ts)
    )
    flight_days = _aggregate_flight_days(readings).withColumns(
        {
            "first": array_min("times"),
            "last": array_max("times"),
            "gap_inside": array_max(intraday_gaps),
        }
    )
    previous_end = lag("last").over(Window.partitionBy(*FLIGHT_KEY).orderBy("first"))
    return (
        flight_days.withColumn(
            "gap_before", seconds_between(previous_end, col("first"))
        )
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("readings") - F.sum("value_count")).alias("null_values"),
            try_divide(F.sum("value_sum"), F.sum("value_count")).alias("sensor_avg"),
            F.min("sensor_min").alias("sensor_min"),
            F.max("sensor_max").alias("sensor_max"),
            F.min("first").alias("first_reading"),
            F.max("last").alias("last_reading"),
            F.max(greatest("gap_inside", "gap_before")).alias("longest_gap_seconds"),
        )
    )


def _aggregate_flight_days(readings: DataFrame) -> DataFrame:
    """Aggregate readings per file and day, with the sorted `times` needed to compute gaps in whole seconds.

    Only the first and last timestamps within a second can bound a gap, so the others are dropped
    first. This caps each day's array at three timestamps per second, regardless of file size.
    """
    ts = col("date")
    since_midnight = ts - day_of(ts).cast("timestamp_ntz")
    second_of_day = since_midnight.cast("bigint")
    subsecond_bucket = when(
        since_midnight != second_of_day.cast("interval second"), second_of_day
    )
    bucketed = readings.withColumns(
        {"day": day_of(ts), "split_second": subsecond_bucket}
    )
    whole_seconds = collect_set(when(isnull("split_second"), ts))
    partial_aggregates = _group_by_hashed_keys(
        bucketed, *FLIGHT_KEY, "day", "split_second"
    ).agg(
        F.count("*").alias("readings"),
        F.count("value").alias("value_count"),
        F.sum("value").alias("value_sum"),
        F.min("value").alias("sensor_min"),
        F.max("value").alias("sensor_max"),
        concat(whole_seconds, array(F.min(ts), F.max(ts))).alias("times"),
    )
    return _group_by_hashed_keys(partial_aggregates, *FLIGHT_KEY, "day").agg(
        *(F.sum(name).alias(name) for name in ("readings", "value_count", "value_sum")),
        F.min("sensor_min").alias("sensor_min"),
        F.max("sensor_max").alias("sensor_max"),
        sort_array(array_distinct(flatten(collect_list("times")))).alias("times"),
    )


def _non_null_daily_means(readings: DataFrame) -> DataFrame:
    """Return daily means for the aircraft-days with at least one non-null value."""
    return daily_means(readings.filter(col("value").isNotNull())).drop("readings")


def deviation_from_baseline(readings: DataFrame, baseline_days: int) -> DataFrame:
    """Compare each daily mean with the aircraft's median daily mean over the previous `baseline_days` calendar days."""
    baseline_window = (
        Window.partitionBy("aircraftid")
        .orderBy(unix_date("timeid"))
        .rangeBetween(-baseline_days, -1)
    )
    count = size("levels")
    median = (
        get("levels", shiftright(count - 1, 1)) + get("levels", shiftright(count, 1))
    ) / 2
    return (
        _non_null_daily_means(readings)
        .withColumn(
            "levels", sort_array(collect_list("sensor_avg").over(baseline_window))
        )
        .select(
            *KEY_COLUMNS,
            "sensor_avg",
            count.cast("bigint").alias("baseline_days"),
            median.alias("baseline"),
        )
        .withColumn("level_ratio", try_divide("sensor_avg", "baseline"))
    )


def sensor_stats_around_events(
    readings: DataFrame, event_days: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Compute the mean and standard deviation of the daily sensor means at each day offset from an event."""
    profile = (
        explode_day_offsets(event_days, -days_before, days_after)
        .join(_non_null_daily_means(readings), list(KEY_COLUMNS))
        .groupBy("day_offset")
        .agg(
            F.count("*").alias("event_days"),
            avg("sensor_avg").alias("mean_level"),
            stddev_samp("sensor_avg").alias("stddev_level"),
        )
    )
    offsets = readings.sparkSession.range(-days_before, days_after + 1)
    return (
        offsets.select(col("id").cast("int").alias("day_offset"))
        .join(profile, "day_offset", "left")
        .fillna(0, ["event_days"])
    )


def monthly_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate sensor quantiles per aircraft and month, using sketches that merge across tasks."""
    approx_quantiles = percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        readings.filter(isnotnull("date") & isnotnull("value"))
        .groupBy("aircraftid", month_of("date").alias("month_start"))
        .agg(F.count("*").alias("readings"), approx_quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def weekly_activity(readings: DataFrame) -> DataFrame:
    """Estimate distinct aircraft, flights and aircraft-days per week, plus an overall row labelled `all`.

    The overall row merges the weekly sketches, so the readings are scanned once and never shuffled.
    """
    distinct_keys = {
        "aircraft": ("aircraftid",),
        "flights": ("file_name",),
        "aircraft_days": KEY_COLUMNS,
    }
    weekly_sketches = (
        with_reading_date(readings)
        .groupBy(week_of("timeid").alias("week"))
        .agg(
            F.count("*").alias("readings"),
            *(
                hll_sketch_agg(xxhash64(*columns), DISTINCT_SKETCH_BITS).alias(name)
                for name, columns in distinct_keys.items()
            ),
        )
    )
    return (
        weekly_sketches.withColumn(
            "period_name", explode(array(col("week").cast("string"), lit("all")))
        )
        .groupBy("period_name")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                _estimate_distinct_count(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, because an unmerged HLL sketch's estimate depends on update order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
