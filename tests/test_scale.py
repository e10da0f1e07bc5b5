"""Test the query plan properties that jobs need to scale to large, skewed datasets."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    make_date,
    spark_partition_id,
    when,
    zeroifnull,
)

from hangarcast.incremental.archive import SensorArchive
from hangarcast.operators.joins import prefilter_by_bitmap
from hangarcast.operators.matrix import build_matrix
from hangarcast.operators.ordered import with_row_number, with_running_totals
from hangarcast.plans import monitoring, records
from hangarcast.sources.tables import FleetStreams, FleetTables
from hangarcast.streaming.micro_batches import AVAILABLE_NOW, for_each_batch
from tests.compare import assert_results_equal, physical_plan, sorted_rows

# Make Spark plan queries over a few megabytes as it would over terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.mark.parametrize(
    ("most_words", "most_rows"), [(1000, 2_000), (16, 9_000), (1, 20_000)]
)
def test_bitmap_prefilter_has_no_false_negatives_at_any_size(
    spark, most_words, most_rows
):
    df = spark.range(-10_000, 10_000)
    keys_df = spark.range(-10_000, 10_000, 50)
    candidates = sorted_rows(prefilter_by_bitmap(df, keys_df, ["id"], most_words))
    assert (
        set(candidates) >= set(sorted_rows(keys_df))
        and len(set(candidates)) == len(candidates) <= most_rows
    )
    assert prefilter_by_bitmap(df, keys_df.limit(0), ["id"], most_words).isEmpty()


def test_matrix_scans_readings_once_with_column_pruning_and_predicate_pushdown(
    spark, small_fleet
):
    plan = physical_plan(build_matrix(*FleetTables(spark, small_fleet).matrix_sources))
    assert plan.count("sensor_readings.parquet") == 1
    assert (
        "ReadSchema: struct<aircraftid:string,date:timestamp_ntz,value:double>" in plan
    )
    assert "EqualTo(subsystem,3453)" in plan and "remark" not in plan
    assert "Python" not in plan


def test_hot_utilization_key_triggers_skew_join(spark, small_fleet, configure):
    configure(LARGE_SCALE_CONF)
    readings, utilization, interruptions = FleetTables(
        spark, small_fleet
    ).matrix_sources
    baseline_rows = build_matrix(readings, utilization, interruptions).collect()
    hot_key_df = spark.range(0, 200_000, numPartitions=8).select(
        lit(baseline_rows[0].aircraftid).alias("aircraftid"),
        lit(baseline_rows[0].timeid).alias("timeid"),
        col("id").alias("flightcycles"),
    )
    matrix_df = build_matrix(
        readings,
        utilization.unionByName(hot_key_df, allowMissingColumns=True),
        interruptions,
    )
    assert matrix_df.toArrow().num_rows == len(baseline_rows) + 200_000
    assert "skew=true" in physical_plan(matrix_df)


def test_archive_writes_readings_without_sort_or_shuffle(spark, tmp_path):
    landed_at = make_date(lit(2024), col("id") % 12 + 1, lit(1)).cast("timestamp_ntz")
    readings = spark.range(240).select(
        col("id").cast("string").alias("file_name"), landed_at.alias("landed_at")
    )
    table = SensorArchive(spark, str(tmp_path)).table
    original_conf = spark.conf.getAll
    table.replace(readings)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan and "Exchange" not in plan
    assert spark.conf.getAll == original_conf and len(table.partitions) == 12
    assert_results_equal(table.read(), readings)


def test_running_totals_distribute_hot_key_and_match_window_functions(spark, configure):
    configure(LARGE_SCALE_CONF)
    group_key = when(col("id") % 10 < 9, 0).otherwise(col("id") % 700)
    df = spark.range(20_000).select(
        "id",
        group_key.alias("g"),
        (F.hash("id") % 50).alias("x"),
        F.hash("id").alias("y"),
    )
    preceding_window = (
        Window.partitionBy("g")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            "x_total": F.sum("x").over(Window.partitionBy("g")),
            "x_before": zeroifnull(F.sum("x").over(preceding_window)),
            "y_before": F.max("y").over(preceding_window),
        }
    )
    result_df = with_running_totals(df, ["g"], [desc("id")], sums=["x"], peaks=["y"])
    assert_results_equal(result_df.select(*expected_df.columns), expected_df)
    hot_key_tasks = {
        row.task
        for row in result_df.withColumn("task", spark_partition_id()).collect()
        if row.g == 0
    }
    assert len(hot_key_tasks) > 3

    numbered_df = df.withColumn("n", count("*").over(preceding_window) + 1)
    assert_results_equal(
        with_row_number(df, ["g"], [desc("id")], "n").select(*numbered_df.columns),
        numbered_df,
    )


@pytest.mark.parametrize(
    "job", [monitoring.daily_riskiest_aircraft, records.best_trial_params]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_fleet, job):
    plan = physical_plan(job(spark, small_fleet))
    assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_micro_batches_run_with_adaptive_execution(spark, small_fleet, tmp_path):
    plans = []

    def capture_plan(batch_df, _batch_id):
        plans.append(physical_plan(batch_df.groupBy("aircraftid").count()))

    for_each_batch(
        FleetStreams(spark, small_fleet).readings,
        str(tmp_path),
        capture_plan,
        AVAILABLE_NOW,
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]
