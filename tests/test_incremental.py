"""Test that incremental updates converge to a full recomputation, wherever they are interrupted."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from hangarcast.domain import UTILIZATION_COLUMNS, KEY_COLUMNS, Target
from hangarcast.incremental.archive import SensorArchive
from hangarcast.incremental.backfill import backfill_matrix
from hangarcast.incremental.daily_means import DailyMeanStore
from hangarcast.incremental.increments import split_by_time
from hangarcast.incremental.matrix import MatrixStore
from hangarcast.operators.matrix import build_matrix
from hangarcast.operators.sensor_days import daily_means
from hangarcast.operators.sensor_lines import parse_readings
from hangarcast.operators.utilization import current_figures
from hangarcast.plans import common_sql
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import StoredTable
from hangarcast.sources.tables import FleetTables
from tests.compare import assert_results_equal, sorted_rows, run_sql
from tests.tables import figures, interruption, reading, write_tables


@pytest.fixture
def tables(spark, awkward):
    return FleetTables(spark, awkward)


@pytest.fixture
def deliveries(tables):
    """The landed readings, split into two batches."""
    landed_df = parse_readings(tables.files)
    is_first_batch = col("file_name") < "5"
    return landed_df.filter(is_first_batch), landed_df.filter(~is_first_batch)


@pytest.fixture
def merged_readings(tables):
    landed_df = parse_readings(tables.files)
    return landed_df.unionByName(
        tables.readings.join(landed_df, "file_name", "left_anti")
    )


def test_archive_merge_is_atomic_and_idempotent(
    spark, tables, deliveries, merged_readings, tmp_path, stopping_at
):
    archive = SensorArchive(spark, str(tmp_path / "archive"))
    archive.merge(deliveries[0], tables.readings)
    before_failure_df = archive.table.read()
    with stopping_at("archive"):
        archive.merge(deliveries[1], tables.readings)
    assert_results_equal(archive.table.read(), before_failure_df)
    for batch_df in (deliveries[1], deliveries[0]):
        archive.merge(batch_df, tables.readings)
        assert_results_equal(archive.table.read(), merged_readings)


@pytest.mark.parametrize("stopped_table", ["daily_means", "file_shares"])
def test_daily_means_match_full_recomputation(
    spark, tables, deliveries, merged_readings, tmp_path, stopping_at, stopped_table
):
    store = DailyMeanStore(spark, str(tmp_path))
    store.start_from(tables.readings)
    store.apply(deliveries[0])
    with stopping_at(stopped_table):
        store.apply(deliveries[1])
    for _ in range(2):
        store.start_from(tables.readings)
        store.apply(deliveries[1])
        assert_results_equal(store.means.read(), daily_means(merged_readings))
    assert store.means.read().filter("timeid = '2024-01-05'").isEmpty()


def test_out_of_order_and_replayed_loads_do_not_overwrite_newer_utilization(
    spark, awkward, tables, tmp_path
):
    oldest, middle, newest = split_by_time(
        tables.utilization.select(*KEY_COLUMNS, *UTILIZATION_COLUMNS, "loaded_at"),
        "loaded_at",
        3,
    )
    current_table = StoredTable(spark, tmp_path, Period.MONTH.partitioning())
    for batch_df in (newest, oldest, middle, oldest):
        current_table.merge(batch_df, current_figures)
    assert_results_equal(
        current_table.read(), run_sql(awkward, common_sql.LATEST_UTILIZATION)
    )


@pytest.mark.parametrize("stopped_table", ["ledger", "figures", "matrix"])
def test_later_refresh_recovers_from_failed_refresh(
    spark, awkward, tables, tmp_path, stopping_at, stopped_table
):
    store = MatrixStore(spark, str(tmp_path))
    store.refresh(*tables.matrix_sources, datetime(2024, 4, 10))
    with stopping_at(stopped_table):
        store.refresh(*tables.matrix_sources, datetime(2024, 5, 10))
    assert set(store.matrix.position.values()) == {"2024-04-10T00:00:00.000000"}
    for _ in range(2):
        MatrixStore(spark, str(tmp_path)).refresh(*tables.matrix_sources)
        assert_results_equal(store.matrix.read(), run_sql(awkward, common_sql.MATRIX))


@pytest.mark.parametrize(
    ("lagging", "cut_off"),
    [(0, None), (1, None), (2, None), (1, datetime(2024, 4, 20))],
)
def test_lagging_source_loses_no_rows(spark, tmp_path, lagging, cut_off):
    arrivals = {
        "2024-03-01": "2024-04-01",
        "2024-03-12": "2024-04-05",
        "2024-03-24": "2024-04-09",
    }
    data_dir = write_tables(
        tmp_path,
        sensor_readings=[
            reading("XY-AAA", day, 1.0, landed=time) for day, time in arrivals.items()
        ],
        aircraft_utilization=[
            figures("XY-AAA", day, loaded=time) for day, time in arrivals.items()
        ],
        operation_interruption=[
            interruption("XY-AAA", day, recorded=time) for day, time in arrivals.items()
        ],
    )
    sources = FleetTables(spark, data_dir).matrix_sources
    store = MatrixStore(spark, str(tmp_path / "store"))
    has_arrived = col(("landed_at", "loaded_at", "recorded_at")[lagging]) < "2024-04-02"
    store.refresh(
        *(
            df.filter(has_arrived) if index == lagging else df
            for index, df in enumerate(sources)
        ),
        cut_off
    )
    store.refresh(*sources)
    assert_results_equal(store.matrix.read(), build_matrix(*sources))


def test_refresh_with_horizon_longer_than_partition_period(spark, tables, tmp_path):
    target = Target("2100", horizon_days=16)
    store = MatrixStore(spark, str(tmp_path), target, Period.WEEK)
    for cut_off in (datetime(2024, 5, 24, 20), None):
        store.refresh(*tables.matrix_sources, cut_off)
    assert_results_equal(
        store.matrix.read(), build_matrix(*tables.matrix_sources, target)
    )


@pytest.mark.parametrize(
    "other", [{"target": Target(horizon_days=3)}, {"period": Period.MONTH}]
)
def test_refresh_rejects_mismatched_settings(spark, tables, tmp_path, other):
    MatrixStore(spark, str(tmp_path)).refresh(
        *tables.matrix_sources, datetime(2024, 4, 10)
    )
    with pytest.raises(ValueError, match="can't be updated with"):
        MatrixStore(spark, str(tmp_path), **other).refresh(*tables.matrix_sources)


def test_late_reading_relabels_earlier_days_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    days = ["2024-01-10", "2024-02-23", "2024-02-24", "2024-03-02"]
    arrivals = ["2024-04-01", "2024-04-01", "2024-04-01", "2024-05-02"]
    data_dir = write_tables(
        tmp_path,
        sensor_readings=[
            reading("XY-AAA", day, 1.0, landed=landed_at)
            for day, landed_at in zip(days, arrivals)
        ],
        aircraft_utilization=[figures("XY-AAA", day) for day in days],
        operation_interruption=[interruption("XY-AAA", "2024-03-02 12:00:00")],
    )
    sources = FleetTables(spark, data_dir).matrix_sources
    store = MatrixStore(spark, str(tmp_path / "store"))
    store.refresh(*sources, datetime(2024, 5, 1))
    assert [row[-1] for row in sorted_rows(store.matrix.read())] == [0, 0, 0]
    files_before = {day: store.matrix.read([day]).inputFiles() for day in days}
    store.refresh(*sources)
    assert [row[-1] for row in sorted_rows(store.matrix.read())] == [0, 0, 1, 1]
    assert [
        day
        for day in days
        if store.matrix.read([day]).inputFiles() != files_before[day]
    ] == days[2:]


def test_backfill_resumes_and_rebuilds_single_months(
    spark, awkward, tables, tmp_path, stopping_at
):
    path = str(tmp_path / "matrix")

    def list_files_by_month():
        table = StoredTable(spark, path)
        return {month: table.read([month]).inputFiles() for month in table.partitions}

    with stopping_at("matrix", after_commits=2):
        backfill_matrix(*tables.matrix_sources, path)
    files_before_resume = list_files_by_month()
    assert set(files_before_resume) == {"2024-02-01", "2024-03-01"}

    assert_results_equal(
        backfill_matrix(*tables.matrix_sources, path).read(),
        run_sql(awkward, common_sql.MATRIX),
    )
    all_files = list_files_by_month()
    assert all(
        all_files[month] == files for month, files in files_before_resume.items()
    )

    rebuilt_table = backfill_matrix(
        *tables.matrix_sources, path, rebuild=[date(2024, 3, 15)]
    )
    assert_results_equal(rebuilt_table.read(), run_sql(awkward, common_sql.MATRIX))
    assert [
        month
        for month, files in list_files_by_month().items()
        if all_files[month] != files
    ] == ["2024-03-01"]


def test_backfill_labels_look_ahead_across_scan_boundaries(awkward, tables, tmp_path):
    matrix = backfill_matrix(*tables.matrix_sources, str(tmp_path), months_per_scan=1)
    assert_results_equal(matrix.read(), run_sql(awkward, common_sql.MATRIX))
