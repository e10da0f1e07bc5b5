"""Tests that streaming jobs match the batch result regardless of arrival order or failure point."""

import random

import pytest

from hangarcast.plans import streams, streams_sql
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import StoredTable
from hangarcast.sources.tables import FleetStreams
from hangarcast.streaming.sensors import maintain_daily_means
from tests import awkward_fleet
from tests.compare import assert_results_equal, sorted_rows, run_sql
from tests.tables import (
    figures,
    interruption,
    logged_score,
    logistic_model,
    run,
    sensor_file,
    write_tables,
)

MATRIX_SOURCES = ["sensor_readings", "aircraft_utilization", "operation_interruption"]

# Each entry is (job, streaming source tables, output tables in commit order).
JOBS = [
    (streams.stream_sensor_ingest, ["sensor_files"], ["quarantine"]),
    (streams.stream_daily_sensor_mean, ["sensor_readings"], ["daily_means"]),
    (streams.stream_interruption_days, ["operation_interruption"], ["event_days"]),
    (streams.stream_training_matrix, MATRIX_SOURCES, ["ledger", "matrix"]),
    (streams.stream_runtime_classify, ["sensor_files"], ["daily_means", "predictions"]),
    (streams.stream_alert_episodes, ["prediction_log"], ["episodes", "alert_days"]),
    (
        streams.stream_alert_confirmations,
        ["prediction_log", "operation_interruption"],
        ["interruption_starts", "confirmations"],
    ),
]


@pytest.mark.parametrize(
    ("job", "streamed", "committed"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_matches_batch_with_out_of_order_data_and_crashes(
    spark, tmp_path, stopping_at, job, streamed, committed
):
    tables = awkward_fleet.generate_tables()
    output_dir = tmp_path / "output"
    shuffled_tables = {
        name: random.Random(1).sample(tables[name], len(tables[name]))
        for name in streamed
    }
    batches = [
        {name: rows[i::3] for name, rows in shuffled_tables.items()} for i in range(3)
    ]

    data_dir = write_tables(tmp_path / "data", **tables | batches[0])
    job(spark, data_dir, output_dir)
    write_tables(tmp_path / "data", **batches[1])
    for table in committed:
        with stopping_at(table):
            job(spark, data_dir, output_dir)
    with stopping_at(committed[-1], once_committed=True):
        job(spark, data_dir, output_dir)
    write_tables(tmp_path / "data", **batches[2])
    assert_results_equal(
        job(spark, data_dir, output_dir),
        run_sql(data_dir, getattr(streams_sql, job.__name__.upper())),
    )


def test_matrix_matches_batch_when_source_streams_lag(spark, tmp_path):
    tables = awkward_fleet.generate_tables()
    for name in reversed(MATRIX_SOURCES):
        data_dir = write_tables(tmp_path / "data", **{name: tables[name]})
        matrix = streams.stream_training_matrix(spark, data_dir, tmp_path / "output")
    assert_results_equal(matrix, run_sql(data_dir, streams_sql.STREAM_TRAINING_MATRIX))


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path):
    readings = awkward_fleet.generate_tables()["sensor_readings"]
    for i in range(3):
        data_dir = write_tables(tmp_path / "data", sensor_readings=readings[i::3])
    stream = FleetStreams(spark, data_dir, {"maxFilesPerTrigger": "1"}).readings
    maintain_daily_means(stream, str(tmp_path), Period.WEEK).awaitTermination()
    means_table = StoredTable(spark, tmp_path / "daily_means")
    expected = run_sql(data_dir, streams_sql.STREAM_DAILY_SENSOR_MEAN)
    assert means_table.position == 2
    assert_results_equal(means_table.read().select(*expected.schema.names), expected)


@pytest.mark.parametrize("period", [Period.DAY, Period.MONTH])
def test_late_alert_merges_two_episodes(spark, tmp_path, period):
    def ingest_and_get_episodes(*alerts):
        data_dir = write_tables(
            tmp_path / "data",
            prediction_log=[logged_score("XY-AAA", *alert) for alert in alerts],
        )
        episodes = streams.stream_alert_episodes(
            spark, data_dir, tmp_path / "output", period=period
        )
        return [
            (str(start), str(end), days, peak)
            for _, _, start, end, days, peak in sorted_rows(episodes)
        ]

    assert len(ingest_and_get_episodes(("2024-01-28", 0.6), ("2024-02-11", 0.7))) == 2
    assert ingest_and_get_episodes(("2024-02-04", 0.55)) == [
        ("2024-01-28", "2024-02-11", 3, 0.7)
    ]
    assert ingest_and_get_episodes(("2024-02-11", 0.1)) == [
        ("2024-01-28", "2024-02-11", 3, 0.7)
    ]
    assert ingest_and_get_episodes(("2024-01-28", 0.9)) == [
        ("2024-01-28", "2024-02-11", 3, 0.9)
    ]


def test_interruption_confirms_previous_month_alerts_in_any_arrival_order(
    spark, tmp_path
):
    def ingest_and_confirm(**tables):
        data_dir = write_tables(tmp_path / "data", **tables)
        return [
            row[-1]
            for row in sorted_rows(
                streams.stream_alert_confirmations(spark, data_dir, tmp_path / "output")
            )
        ]

    early_alerts = [
        logged_score("XY-AAA", day, 0.9) for day in ("2024-01-25", "2024-01-26")
    ]
    assert ingest_and_confirm(prediction_log=early_alerts) == [False, False]
    assert ingest_and_confirm(
        operation_interruption=[interruption("XY-AAA", "2024-02-02 23:00:00")]
    ) == [False, True]
    assert ingest_and_confirm(
        prediction_log=[logged_score("XY-AAA", "2024-01-30", 0.9)]
    ) == [False, True, True]


def test_restart_keeps_model_and_updates_daily_prediction(spark, tmp_path):
    def ingest_and_classify(run_id, pr_auc, sensor_value, **extra_tables):
        data_dir = write_tables(
            tmp_path / "data",
            sensor_files=[
                sensor_file(
                    f"{run_id}-XY-AAA.csv",
                    f"date;value\n2024-06-01 10:00:00;{sensor_value}\n",
                )
            ],
            model_runs=[run(run_id, "final", run_id, 1, "logistic_regression", pr_auc)],
            saved_models=[logistic_model(run_id, [-60.0, 0.0, 0.0, 0.0, 1.0])],
            **extra_tables,
        )
        predictions = streams.stream_runtime_classify(
            spark, data_dir, tmp_path / "output"
        )
        return sorted_rows(predictions.select("sensor_avg", "run_id", "prediction"))

    utilization = [figures("XY-AAA", "2024-06-01")]
    assert ingest_and_classify("first", 0.6, 50, aircraft_utilization=utilization) == [
        (50.0, "first", 0)
    ]
    assert ingest_and_classify("better", 0.9, 80) == [(65.0, "first", 1)]


def test_predictions_are_backfilled_once_a_model_is_available(spark, tmp_path):
    sensor_files = [sensor_file("1-XY-AAA.csv", "date;value\n2024-06-01 10:00:00;80\n")]
    utilization = [figures("XY-AAA", "2024-06-01")]
    data_dir = write_tables(
        tmp_path / "data", sensor_files=sensor_files, aircraft_utilization=utilization
    )
    assert streams.stream_runtime_classify(
        spark, data_dir, tmp_path / "output"
    ).isEmpty()
    model = logistic_model("first", [-60.0, 0.0, 0.0, 0.0, 1.0])
    runs = [run("first", "final", "b1", 1, model["family"], 0.6)]
    write_tables(tmp_path / "data", model_runs=runs, saved_models=[model])
    predictions = streams.stream_runtime_classify(spark, data_dir, tmp_path / "output")
    assert sorted_rows(predictions.select("sensor_avg", "run_id", "prediction")) == [
        (80.0, "first", 1)
    ]


def test_late_alert_does_not_rewrite_later_episode_partitions(spark, tmp_path):
    def ingest_and_list_files(*days):
        data_dir = write_tables(
            tmp_path / "data",
            prediction_log=[logged_score("XY-AAA", day, 0.9) for day in days],
        )
        return set(
            streams.stream_alert_episodes(
                spark, data_dir, tmp_path / "output"
            ).inputFiles()
        )

    before = ingest_and_list_files("2024-01-10", "2024-01-25", "2024-03-01")
    assert [
        "day=2024-01-10" in file
        for file in before - ingest_and_list_files("2024-01-08")
    ] == [True]
