"""Test the prediction input audit for shuffle count, edge cases and data skew. All data is synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from hangarcast.operators.ordered import with_running_totals
from hangarcast.plans.monitoring import prediction_input_audit
from hangarcast.plans.monitoring_sql import PREDICTION_INPUT_AUDIT
from tests.compare import assert_results_equal, physical_plan, sorted_rows, run_sql
from tests.tables import figures, logged_score, reading, write_tables
from tests.test_scale import LARGE_SCALE_CONF

A, DAY = "XY-AAA", "2024-03-05"


def test_timeline_is_shuffled_once_without_shuffle_joins(spark, small_fleet, configure):
    configure(LARGE_SCALE_CONF)
    plan = physical_plan(prediction_input_audit(spark, small_fleet))
    assert (
        "SortMergeJoin" not in plan
        and "ShuffledHashJoin" not in plan
        and "Scan parquet" not in plan
    )
    assert plan[: plan.index("Scan ExistingRDD")].count("Exchange") == 1


@pytest.mark.parametrize("size", [0, 6_000])
def test_running_totals_match_when_only_partition_boundary_groups_are_carried(
    spark, configure, size
):
    configure(LARGE_SCALE_CONF)
    group_key = when(col("id") % 2 == 0, 350).otherwise(col("id") % 701)
    amount = when(group_key % 3 != 0, F.hash("id") % 50)
    df = spark.range(size).select(
        "id", group_key.alias("g"), amount.alias("x"), F.hash("id").alias("y")
    )
    expected_df = with_running_totals(df, ["g"], [desc("id")], ["x"], ["y"])
    assert_results_equal(
        with_running_totals(df, ["g"], [desc("id")], ["x"], ["y"], many_groups=True),
        expected_df,
    )


def test_many_groups_option_does_not_change_floating_point_rounding(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    df = spark.createDataFrame(
        [(0, 3, 0.3), (0, 2, 0.2), (0, 1, 0.1)], "g int, time int, x double"
    ).coalesce(1)
    expected, actual = (
        with_running_totals(df, ["g"], ["time"], ["x"], many_groups=flag)
        for flag in (False, True)
    )
    assert sorted_rows(actual) == sorted_rows(expected)


def test_skewed_day_is_distributed_across_tasks(spark, tmp_path, configure):
    configure(LARGE_SCALE_CONF)
    times = [
        str(datetime(2024, 4, 1) + timedelta(minutes=minute)) for minute in range(900)
    ]
    data_dir = write_tables(
        tmp_path,
        sensor_readings=[
            reading(A, f"{DAY} 10:00", n % 7 or None, landed=time)
            for n, time in enumerate(times[::2])
        ],
        aircraft_utilization=[
            figures(A, DAY, n % 3 or None, loaded=time)
            for n, time in enumerate(times[90::150])
        ],
        prediction_log=[logged_score(A, DAY, 0.5, scored=time) for time in times[::3]],
    )
    audit_df = prediction_input_audit(spark, data_dir)
    assert_results_equal(audit_df, run_sql(data_dir, PREDICTION_INPUT_AUDIT))
    assert (
        len(
            {
                row.task
                for row in audit_df.withColumn("task", spark_partition_id()).collect()
            }
        )
        > 3
    )


def test_audit_handles_null_keys_duplicates_and_date_range_boundaries(spark, tmp_path):
    prediction = logged_score(A, DAY, None, "f")
    utilization = figures(A, DAY)
    times = ["03-04 23:59:59", "03-05 00:00:00", "03-06 23:59:59", "03-07 00:00:00"]
    data_dir = write_tables(
        tmp_path,
        sensor_readings=[
            reading(aircraft, f"2024-{time}", 10)
            for time in times
            for aircraft in (A, A, None)
        ]
        + [
            reading(A, f"{DAY} 10:00", 40, landed=None),
            reading(A, f"{DAY} 10:00", 60, landed="2024-04-02"),
        ],
        aircraft_utilization=[
            utilization,
            utilization,
            utilization | {"aircraftid": None},
            utilization | {"timeid": None},
        ]
        + [
            figures(A, "2024-03-06", None, loaded=None),
            figures(A, "2024-03-06", loaded="2024-04-02"),
        ],
        prediction_log=[prediction, prediction, logged_score(A, "2024-03-06", 0.5, "f")]
        + [
            prediction | {name: None}
            for name in ("family", "aircraftid", "timeid", "scored_at")
        ],
    )
    scored_at = datetime(2024, 4, 1)
    assert sorted_rows(prediction_input_audit(spark, data_dir)) == [
        (None, A, date(2024, 3, 5), scored_at, 3, 1, 20, 30, 1, 2, 0, "current"),
        ("f", A, date(2024, 3, 5), scored_at, 3, 1, 20, 30, 1, 2, 0, "current"),
        ("f", A, date(2024, 3, 6), scored_at, 2, 0, 10, 10, None, 2, 0, "restated"),
    ]
