"""Test that duplicate source rows are counted without buffering them in scan tasks. All data is synthetic."""

import re
from math import nan

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit, timestamp_seconds

from hangarcast.operators.source_quality import quality_report
from hangarcast.plans import ingest
from hangarcast.sources.tables import FleetTables
from tests.compare import physical_plan, sorted_rows
from tests.tables import figures, interruption, reading, write_tables


def build_quality_report(
    spark: SparkSession, data_dir: str, different: int, copies: int = 0
) -> DataFrame:
    """Build a quality report for `different` distinct readings plus `copies` duplicates of the first."""
    reading_id = greatest("id", lit(0))
    readings = spark.range(-copies, different).select(
        (reading_id % 3).cast("string").alias("aircraftid"),
        timestamp_seconds(reading_id).cast("timestamp_ntz").alias("date"),
        reading_id.cast("double").alias("value"),
    )
    tables = FleetTables(spark, data_dir)
    return quality_report(readings, tables.utilization, tables.interruptions)


def reading_shuffle_partitions(report_df: DataFrame) -> dict[str, int]:
    """Return the partition count of each shuffle on the reading value, keyed by Spark's shuffle origin."""
    matches = re.findall(
        r"hashpartitioning\(.*value#\d+, (\d+)\), (\w+)", physical_plan(report_df)
    )
    return {origin: int(num_partitions) for num_partitions, origin in matches}


def test_readings_are_repartitioned_before_aggregation_and_partitions_scale_with_input(
    spark, empty
):
    num_rows = 1_000_000 * spark.sparkContext.defaultParallelism
    small, large = (
        reading_shuffle_partitions(build_quality_report(spark, empty, n))
        for n in (num_rows, 3 * num_rows)
    )
    assert set(small) == set(large) == {"REPARTITION_BY_NUM"}
    assert large["REPARTITION_BY_NUM"] > 2 * small["REPARTITION_BY_NUM"]


def test_hot_key_readings_are_deduplicated_before_shuffle(spark, empty):
    report_df = build_quality_report(spark, empty, different=20_000, copies=600_000)
    assert set(reading_shuffle_partitions(report_df)) == {
        "REPARTITION_BY_NUM",
        "ENSURE_REQUIREMENTS",
    }
    assert ("sensor_readings", "repeated", 620_000, 600_000) in sorted_rows(report_df)


def test_duplicate_detection_handles_nulls_nans_and_signed_zeros(spark, tmp_path):
    time = "2024-03-05 10:00"
    data_dir = write_tables(
        tmp_path,
        sensor_readings=[
            reading("XY-AAA", time, value)
            for value in (0.0, -0.0, nan, -nan, None, None)
        ]
        + [reading(None, None, None), reading("", None, 1)] * 2,
        aircraft_utilization=[
            figures("XY-AAA", "2024-03-05", hours=hours) for hours in (2, 25, None)
        ]
        + [figures(None, "2024-03-05")] * 2,
        operation_interruption=[
            interruption(None, None, None),
            interruption("xy-aaa", time),
        ]
        * 2,
    )
    assert sorted_rows(ingest.source_quality_report(spark, data_dir)) == [
        ("aircraft_utilization", "null_figure", 5, 1),
        ("aircraft_utilization", "out_of_range", 5, 1),
        ("aircraft_utilization", "repeated", 5, 3),
        ("operation_interruption", "null_key", 4, 2),
        ("operation_interruption", "repeated", 4, 2),
        ("operation_interruption", "unknown_aircraft", 4, 2),
        ("sensor_readings", "null_date", 10, 4),
        ("sensor_readings", "null_value", 10, 4),
        ("sensor_readings", "repeated", 10, 5),
        ("sensor_readings", "unknown_aircraft", 10, 2),
    ]
