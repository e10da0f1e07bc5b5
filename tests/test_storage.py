"""Tests for stored tables, schema enforcement and the shared staging directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from hangarcast.sources import schemas, workspace
from hangarcast.sources.filesystem import FileSystem
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import StoredTable, read_table
from hangarcast.sources.tables import create_local_dataframe
from tests.compare import sorted_rows
from tests.tables import figures


@pytest.fixture
def days(spark):
    def create_df(*days):
        return create_local_dataframe(
            spark,
            [figures("XY-AAA", day) for day in days],
            schemas.AIRCRAFT_UTILIZATION,
        )

    return create_df


@pytest.fixture
def table(spark, tmp_path, days):
    table = StoredTable(spark, tmp_path / "figures", Period.MONTH.partitioning())
    return table.replace(days("2024-01-05", "2024-02-05"), position=1)


def stored_days(df):
    return [str(day) for (day,) in sorted_rows(df.select("timeid"))]


def test_each_partition_has_a_directory(table):
    assert {path.name for path in Path(table.path).glob("month=*")} == {
        "month=2024-01-01",
        "month=2024-02-01",
    }
    assert stored_days(table.read(["2024-02-01", "2024-09-01"])) == ["2024-02-05"]


def test_partition_overwrite_preserves_files_in_other_partitions(table, days):
    january_files = table.read(["2024-01-01"]).inputFiles()
    table.replace(days("2024-02-20"), ["2024-02-01"])
    assert stored_days(table.read()) == ["2024-01-05", "2024-02-20"]
    assert table.read(["2024-01-01"]).inputFiles() == january_files


def test_overwrite_with_empty_dataframe_truncates_partition(table, days):
    table.replace(days(), ["2024-02-01"])
    assert stored_days(table.read()) == ["2024-01-05"]
    assert table.partitions == {"2024-01-01", "2024-02-01"}


@pytest.mark.parametrize("once_committed", [False, True])
def test_parquet_reader_sees_consistent_snapshot_after_crash(
    spark, table, days, stopping_at, once_committed
):
    with stopping_at("figures", once_committed=once_committed):
        table.replace(days("2024-02-20", "2024-07-01"))
    assert stored_days(spark.read.parquet(table.path)) == ["2024-01-05", "2024-02-05"]
    expected = (
        ["2024-02-20", "2024-07-01"] if once_committed else ["2024-01-05", "2024-02-05"]
    )
    assert (
        stored_days(read_table(spark, table.path))
        == stored_days(spark.read.parquet(table.path))
        == expected
    )


def test_interrupted_file_swap_is_completed_on_read(spark, table, days, monkeypatch):
    def simulate_crash(*_):
        raise OSError("simulated stop")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "move_contents", simulate_crash)
        table.replace(days("2024-02-20"), ["2024-02-01"])
    assert stored_days(read_table(spark, table.path)) == ["2024-01-05", "2024-02-20"]


def test_overwrites_within_a_run_delete_superseded_files(table, days):
    for day in range(10, 14):
        table.replace(days(f"2024-02-{day}"), ["2024-02-01"])
    assert len(list(Path(table.path).rglob("*.parquet"))) == 2


def test_uncommitted_write_leaves_rows_and_position_unchanged(table, days, stopping_at):
    with stopping_at("figures"):
        table.append(days("2024-02-06"), position=2)
    assert (stored_days(table.read()), table.position) == (
        ["2024-01-05", "2024-02-05"],
        1,
    )
    table.append(days("2024-02-06"), position=2)
    assert stored_days(table.read()) == ["2024-01-05", "2024-02-05", "2024-02-06"]
    assert table.is_behind(3) and not table.is_behind(2)
    assert len(list(Path(table.path).glob("_staged/*"))) == 1


def test_new_reader_sees_latest_commit(spark, table, days):
    for day in range(1, 6):
        table.append(days(f"2024-03-0{day}"))
        assert read_table(spark, table.path).count() == 2 + day


def test_compaction_preserves_rows_and_position(table, days):
    table.append(days("2024-02-06"), position=2).append(days("2024-02-07"), position=3)
    before = stored_days(table.read())
    assert (stored_days(table.compact().read()), table.position) == (before, 3)
    assert len(table.read().inputFiles()) == 2


def test_overwrite_retains_files_from_previous_runs(spark, tmp_path, days):
    (tmp_path / "notes.txt").write_text("kept")
    StoredTable(spark, tmp_path).replace(days("2024-01-05"))
    assert stored_days(
        StoredTable(spark, tmp_path).replace(days("2024-01-06")).read()
    ) == ["2024-01-06"]
    assert (tmp_path / "notes.txt").read_text() == "kept"
    assert stored_days(spark.read.parquet(f"{tmp_path}/_retired/part-*")) == [
        "2024-01-05"
    ]


def test_existing_commit_cannot_be_overwritten(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = "000001.json"
    fs.publish_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(path, "second")
    assert fs.read_text(path) == "first"


@pytest.mark.parametrize(
    ("period", "partition", "days_after", "expected"),
    [
        (Period.DAY, "2024-02-28", 2, {"2024-02-28", "2024-02-29", "2024-03-01"}),
        (Period.WEEK, "2024-02-26", 7, {"2024-02-26", "2024-03-04"}),
        (Period.MONTH, "2024-01-01", 0, {"2024-01-01"}),
        (Period.MONTH, "2024-01-01", 30, {"2024-01-01", "2024-02-01", "2024-03-01"}),
        (Period.MONTH, "9999-12-01", 7, {"9999-12-01"}),
    ],
)
def test_extended_partitions_cover_horizon(period, partition, days_after, expected):
    assert period.extended([partition], days_after) == expected


def test_database_types_are_widened_but_never_narrowed(spark):
    columns = ("timeid", "flightcycles", "flighthours")
    source_df = spark.sql(
        "SELECT DATE '2024-01-05' AS TIMEID, 3BD AS flightcycles, 1.25BD AS flighthours"
    )
    conformed_df = schemas.conform_to_schema(
        source_df, schemas.AIRCRAFT_UTILIZATION, columns, "warehouse"
    )
    assert conformed_df.dtypes == [
        ("timeid", "date"),
        ("flightcycles", "bigint"),
        ("flighthours", "double"),
    ]
    assert sorted_rows(conformed_df) == [(date(2024, 1, 5), 3, 1.25)]
    fractional_df = source_df.withColumn("flightcycles", lit(0.5))
    with pytest.raises(
        schemas.SchemaError, match="warehouse: flightcycles is double, expected bigint"
    ):
        schemas.conform_to_schema(
            fractional_df, schemas.AIRCRAFT_UTILIZATION, columns, "warehouse"
        )


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in workspace.stage_as_parquet(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), workspace.Scratch(spark, "step") as scratch:
        assert (
            scratch.stage(spark.range(3)).count() == 3
            and set(checkpoint_dir.iterdir()) > before
        )
        raise ZeroDivisionError
    assert (
        set(checkpoint_dir.iterdir()) == before
        and spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING) == "false"
    )


def test_cluster_requires_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(yarn_session)
