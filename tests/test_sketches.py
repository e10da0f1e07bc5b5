"""Test that approximate quantiles and distinct counts stay within their error bounds."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from hangarcast.domain import FEATURES
from hangarcast.functions.calendar import timestamp_ntz_lit
from hangarcast.operators.sensor_stats import weekly_activity
from hangarcast.plans import common_sql, exploration
from hangarcast.sources.tables import FleetTables
from tests.compare import assert_results_equal, run_sql


@pytest.fixture(params=["medium_fleet", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, values, probability, error):
    values = np.asarray(values, float)
    is_equal = np.isclose(values, estimate, rtol=1e-9, atol=0)
    num_smaller = ((values < estimate) & ~is_equal).sum()
    assert is_equal.any()
    assert num_smaller <= (probability + error) * len(values) + 1
    assert num_smaller + is_equal.sum() >= (probability - error) * len(values) - 1


def test_sensor_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT aircraftid, date_trunc('month', date)::DATE AS month_start, list(value) AS levels
           FROM sensor_readings WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL""",
    )
    values_by_group = {
        (row["aircraftid"], row["month_start"]): row["levels"]
        for row in exact.to_pylist()
    }
    estimates = exploration.sensor_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row.aircraftid, row.month_start]
        assert row.readings == len(values) and row.p05 <= row.p50 <= row.p95
        for estimate, probability in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_quantile(estimate, values, probability, error=0.01)


def test_feature_bin_edges(spark, data_dir):
    complete_rows = run_sql(data_dir, common_sql.FEATURE_ROWS).drop_null()
    edges = exploration.feature_bin_edges_approx(spark, data_dir).collect()
    expected = {
        (name, edge_number)
        for name in FEATURES
        for edge_number in range(1, 32)
        if complete_rows.num_rows
    }
    assert sorted((row.feature, row.edge_number) for row in edges) == sorted(expected)
    for row in edges:
        assert row.complete_rows == complete_rows.num_rows
        assert_quantile(
            row.edge_value,
            complete_rows[row.feature],
            row.edge_number / 32,
            error=0.005,
        )


def test_fleet_activity(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT coalesce(monday, 'all') AS period_name, count(*) AS readings,
                  count(DISTINCT aircraftid) AS aircraft, count(DISTINCT file_name) AS flights,
                  count(DISTINCT (aircraftid, date::DATE)) AS aircraft_days
           FROM (SELECT *, date_trunc('week', date)::DATE::TEXT AS monday FROM sensor_readings WHERE date IS NOT NULL)
           GROUP BY ROLLUP (monday) HAVING count(*) > 0""",
    )
    estimates = {
        row.period_name: row
        for row in exploration.fleet_activity_approx(spark, data_dir).collect()
    }
    assert len(estimates) == exact.num_rows
    for expected in exact.to_pylist():
        estimate = estimates[expected["period_name"]]
        assert estimate.readings == expected["readings"]
        for name in ("aircraft", "flights", "aircraft_days"):
            assert estimate[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_activity_estimates_are_unaffected_by_duplicates_and_partitioning(
    spark, medium_fleet
):
    readings = FleetTables(spark, medium_fleet).readings.withColumn(
        "date", timestamp_ntz_lit(date(2024, 3, 4))
    )
    doubled_df = weekly_activity(readings.union(readings).repartition(3))
    assert_results_equal(
        doubled_df,
        weekly_activity(readings).withColumn("readings", 2 * col("readings")),
    )
