"""Jobs that maintain and report on the run history and model registry.

Reports read the fleet tables by default, or the output of a training job if `store` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hangarcast.incremental.increments import split_by_time
from hangarcast.parallel import run_concurrently
from hangarcast.sources.stored_table import write_table
from hangarcast.sources.tables import FleetTables
from hangarcast.sources.workspace import output_folder
from hangarcast.tracking import model_reports, run_reports
from hangarcast.tracking.store import ModelStore, model_in_use, resolve_tracking_source


def best_trial_params(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the best trial's hyperparameters for each search in the run history."""
    return run_reports.best_trials(
        resolve_tracking_source(FleetTables(spark, data_dir), store).runs
    )


def tuning_progress(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report the running best PR AUC by trial number, averaged across searches, to help choose a trial budget."""
    return run_reports.progress_by_trial(
        resolve_tracking_source(FleetTables(spark, data_dir), store).runs
    )


def hyperparameter_effects(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report PR AUC for each quarter of every hyperparameter's range, to help narrow the search space."""
    return run_reports.effects_by_range_quarter(
        resolve_tracking_source(FleetTables(spark, data_dir), store).runs
    )


def run_log(
    spark: SparkSession, data_dir: str, output: str | None = None, increments: int = 2
) -> DataFrame:
    """Append the runs to a model store in incremental commits and return the stored run hierarchy."""
    history = ModelStore(spark, output_folder(spark, output, "model-store")).history
    for increment in split_by_time(
        FleetTables(spark, data_dir).runs, "started_at", increments
    ):
        history.append(increment)
    return run_reports.list_run_hierarchy(history.read())


def best_run(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Return the best final run across all batches with its hyperparameters, whether or not it saved a model."""
    return run_reports.best_final_run(
        resolve_tracking_source(FleetTables(spark, data_dir), store).runs
    ).select(
        "run_id",
        "batch_id",
        "run_name",
        "area_under_pr",
        *run_reports.parameter_columns()
    )


def best_model_tag(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the final runs across all batches and write the run history with only the best run tagged."""
    runs = FleetTables(spark, data_dir).runs
    history = ModelStore(spark, output_folder(spark, output, "model-store")).history

    def append_and_retag() -> None:
        history.append(runs)
        history.retag()

    return run_concurrently(
        spark, lambda: run_reports.rank_final_runs(runs), append_and_retag
    )[0]


def publish_batch_winners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select each batch's best refit and write the run history, adding a winner run for batches without one."""
    runs = FleetTables(spark, data_dir).runs
    winners = run_reports.batch_winners(runs)
    history = ModelStore(spark, output_folder(spark, output, "model-store")).history
    history.append(runs.unionByName(run_reports.missing_winner_runs(winners)))
    return winners.select(
        "batch_id",
        "candidates",
        "run_id",
        "family",
        "area_under_pr",
        "runner_up_pr",
        (~col("is_published")).alias("newly_published"),
    )


def model_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register every saved but unregistered model under its family's name with the next version."""
    tables = FleetTables(spark, data_dir)
    registry = ModelStore(spark, output_folder(spark, output, "model-store")).registry
    registry.append(tables.models)
    registry.register(tables.runs, include_orphans=True)
    versions = registry.versions()
    latest_flags = model_reports.latest_versions(versions).select(
        "run_id", lit(True).alias("is_latest")
    )
    registration_flags = tables.models.select(
        "run_id", (~model_reports.is_registered()).alias("newly_registered")
    )
    return (
        versions.join(registration_flags, "run_id")
        .join(latest_flags, "run_id", "left")
        .fillna(False, ["is_latest"])
    )


def load_best_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Export the promoted model to `output`, falling back to the best saved model, and return its metadata.

    The export can be loaded for scoring with `SavedModel.load(spark, output)`, without the run history.
    """
    best_model_df = model_in_use(FleetTables(spark, data_dir), store)
    exported_df = write_table(best_model_df, output_folder(spark, output, "best-model"))
    return exported_df.select(
        "run_id",
        "family",
        "name",
        "version",
        "area_under_pr",
        *model_reports.model_size_columns()
    )


def tree_feature_importance(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute feature importances for every saved decision tree and random forest."""
    return model_reports.feature_importance(
        resolve_tracking_source(FleetTables(spark, data_dir), store).models
    )
