"""Tests for the config-driven pipeline and the CLI."""

from dataclasses import replace
from pathlib import Path

import pytest

from hangarcast import cli
from hangarcast.domain import FEATURES, KEY_COLUMNS, Target
from hangarcast.plans import common_sql, labels, training
from hangarcast.sources.stored_table import read_table
from hangarcast.tracking.store import ModelStore
from tests.compare import assert_results_equal, roc_area, run_sql

EXAMPLE_SETTINGS = Path(__file__).parents[1] / "examples" / "settings.toml"


def test_new_files_are_classified_by_the_best_refit(
    spark, medium_fleet, medium_matrix, tmp_path
):
    predictions = training.prepare_train_classify(spark, medium_fleet, tmp_path)
    expected_features = run_sql(medium_fleet, common_sql.LANDED_FEATURE_ROWS)
    assert_results_equal(
        predictions.drop("family", "score", "prediction"), expected_features
    )
    assert_results_equal(read_table(spark, tmp_path / "matrix"), medium_matrix)

    predictions_pdf = predictions.toPandas()
    refits = ModelStore(spark, str(tmp_path)).history.read("final").collect()
    assert set(predictions_pdf["family"]) == {
        max(refits, key=lambda run: run.area_under_pr).family
    }
    assert (
        predictions_pdf["score"].isna()
        == predictions_pdf[list(FEATURES)].isna().any(axis=1)
    ).all()
    ground_truth = run_sql(
        medium_fleet, common_sql.matrix(f"({common_sql.LANDED_READINGS})")
    ).to_pandas()
    eval_df = predictions_pdf.dropna().merge(
        ground_truth[[*KEY_COLUMNS, "label"]].drop_duplicates()
    )
    assert (
        roc_area(eval_df["score"], eval_df["label"])
        >= roc_area(eval_df["sensor_avg"], eval_df["label"]) - 0.15
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("trails = 3", "trails"),
        # Dummy password, used only in this test.
        (
            "[sources.utilization]\nurl = 'u'\ntable = 't'\npassword = 'made-up-word'",
            "keep passwords out",
        ),
    ],
)
def test_invalid_settings_exit_with_descriptive_error(tmp_path, capsys, text, message):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit):
        cli.main(["run", str(tmp_path / "settings.toml")])
    assert message in capsys.readouterr().err


def test_run_command_builds_matrix_from_landing_directory(spark, small_fleet, tmp_path):
    (tmp_path / "landing").mkdir()
    for file in run_sql(small_fleet, "FROM sensor_files").to_pylist():
        (tmp_path / "landing" / file["file_name"]).write_bytes(file["content"].encode())
    (tmp_path / "settings.toml").write_text(f"""
        sources.training_sensors.folder = "{tmp_path}/landing"
        sources.utilization = "{small_fleet}/aircraft_utilization.parquet"
        sources.interruptions = "{small_fleet}/operation_interruption.parquet"
        outputs.matrix = "{tmp_path}/matrix"
    """)
    cli.main(
        [
            "run",
            str(tmp_path / "settings.toml"),
            "--stages",
            "prepare",
            "--batch-id",
            "first",
        ]
    )
    expected = run_sql(
        small_fleet, common_sql.matrix(f"({common_sql.LANDED_READINGS})")
    )
    assert_results_equal(read_table(spark, tmp_path / "matrix"), expected)


def test_job_command_forwards_options(spark, small_fleet, tmp_path):
    out_dir = str(tmp_path / "sweep")
    cli.main(
        [
            "horizon_sweep",
            small_fleet,
            "--subsystem",
            "2100",
            "--longest",
            "3",
            "--save-to",
            out_dir,
        ]
    )
    assert_results_equal(
        spark.read.parquet(out_dir),
        labels.horizon_sweep(spark, small_fleet, Target("2100"), longest=3),
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())
