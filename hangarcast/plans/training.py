"""Training jobs that tune, compare, log and register models. Their `output` is a `ModelStore` directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, to_json
from pyspark.sql.types import StructType

from hangarcast import workflow
from hangarcast.domain import DEFAULT_SEED, DEFAULT_TARGET, Target
from hangarcast.ml.families import BOOSTED_TREES, FAMILIES, RANDOM_FOREST
from hangarcast.ml.fitting import brier_score
from hangarcast.operators.matrix import build_matrix, is_complete
from hangarcast.operators.sensor_lines import parse_readings
from hangarcast.parallel import run_concurrently
from hangarcast.settings import Settings
from hangarcast.sources.stored_table import read_table
from hangarcast.sources.tables import FleetTables, create_local_dataframe
from hangarcast.sources.workspace import output_folder
from hangarcast.tracking import run_reports
from hangarcast.tracking.history import Batch
from hangarcast.tracking.run_reports import TUNING, WINNER_RUN
from hangarcast.tracking.store import ModelStore, resolve_tracking_source
from hangarcast.tuning import selection
from hangarcast.tuning.candidates import Surrogate
from hangarcast.tuning.promotion import challenge_champion
from hangarcast.tuning.search import TrainingSets, refit, tune

AREAS = ("area_under_pr", "area_under_roc")


def _open_model_store(spark: SparkSession, output: str | None) -> ModelStore:
    return ModelStore(spark, output_folder(spark, output, "model-store"))


def _build_training_sets(
    tables: FleetTables, target: Target, seed: int
) -> TrainingSets:
    return TrainingSets(build_matrix(*tables.matrix_sources, target), seed)


def _with_split_sizes(runs: DataFrame, splits: TrainingSets) -> DataFrame:
    sizes = {
        "complete_rows": sum(splits.sizes.values()),
        "test_rows": splits.sizes["test"],
    }
    return runs.withColumns(
        {name: lit(size).cast("bigint") for name, size in sizes.items()}
    )


def train_and_select(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    trials: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune, refit and register the three model families, and tag the best run across all batches."""
    tables = FleetTables(spark, data_dir)
    store = _open_model_store(spark, output)
    splits, batch = run_concurrently(
        spark,
        lambda: _build_training_sets(tables, target, seed),
        lambda: Batch(store.adopt(tables).history),
    )
    selection.train_all_families(splits, store, batch, trials)
    selection.register_and_tag(store, batch)
    return _with_split_sizes(
        batch.refits().join(store.registry.versions(), "run_id"), splits
    ).select(
        "family",
        to_json("params").alias("params"),
        "complete_rows",
        "test_rows",
        *AREAS,
        "version",
        "best_model",
    )


def train_and_publish_winner(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    trials: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train from the raw sensor files, publish the best model, and return the trial, refit and winner runs."""
    tables = FleetTables(spark, data_dir)
    store = _open_model_store(spark, output)
    matrix_df = build_matrix(
        parse_readings(tables.files), tables.utilization, tables.interruptions, target
    )
    batch = Batch(store.history)
    best_family = selection.train_and_publish(
        TrainingSets(matrix_df, seed), store, batch, trials
    )
    return (
        batch.runs()
        .filter(isnotnull("parent_run_id") | (col("run_name") == WINNER_RUN))
        .fillna(best_family, ["family"])
        .select(
            "run_name",
            "experiment",
            "family",
            to_json("params").alias("params"),
            *AREAS,
        )
    )


def prepare_train_classify(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    batch_id: str = "0001",
) -> DataFrame:
    """Prepare and train on the loaded readings, then classify the landed files. Resumes an interrupted run."""
    tables = FleetTables(spark, data_dir)
    out_dir = output_folder(spark, output, "workflow")
    settings = Settings(
        batch_id=batch_id,
        training_sensors=tables.path("sensor_readings"),
        new_sensors=tables.path("sensor_files"),
        utilization=tables.path("aircraft_utilization"),
        interruptions=tables.path("operation_interruption"),
        matrix=f"{out_dir}/matrix",
        models=out_dir,
        predictions=f"{out_dir}/predictions",
        target=target,
    )
    workflow.run(spark, settings)
    return read_table(spark, settings.predictions)


def tune_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    trials: int = 4,
    seed: int = DEFAULT_SEED,
    batch_id: str | None = None,
) -> DataFrame:
    """Run an adaptive hyperparameter search for each model family and flag each family's best trial.

    Pass the `batch_id` of a previous search in `output` to resume it until each family has `trials` trials.
    """
    splits = _build_training_sets(FleetTables(spark, data_dir), target, seed)
    batch = Batch(_open_model_store(spark, output).history, batch_id)
    tune(splits, batch, trials)
    return _with_split_sizes(
        run_reports.annotate_trials(batch.finished_trials()), splits
    ).select(
        "family",
        "trial",
        "complete_rows",
        *run_reports.parameter_columns(),
        *AREAS,
        (-col("area_under_pr")).alias("loss"),
        "is_best",
    )


def tune_custom_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    trials: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune boosted trees on Brier score, register the refitted model, and return the metrics for every run.

    Use `selection.train_classifier` directly for a custom classifier and objective.
    """
    splits = _build_training_sets(FleetTables(spark, data_dir), target, seed)
    return selection.train_classifier(
        splits, _open_model_store(spark, output), BOOSTED_TREES, brier_score, trials
    )


def bayesian_next_candidates(
    spark: SparkSession, data_dir: str, store: str | None = None, count: int = 5
) -> DataFrame:
    """Suggest the most promising hyperparameters for each model family, based on all logged trials.

    `promise` is the log density ratio of the top 25% of trials to the rest at a candidate point. Promising untried
    candidates rank first. Previously tried ones remain eligible because earlier batches used different data.
    """
    surrogate = Surrogate(
        run_reports.trials(
            resolve_tracking_source(FleetTables(spark, data_dir), store).runs
        )
    )
    proposals = [
        {"family": family, "place": rank, **proposal._asdict()}
        for family in FAMILIES
        for rank, proposal in enumerate(
            surrogate.most_promising(family, count), start=1
        )
    ]
    schema = "family string, place int, params map<string, double>, promise double, times_tried bigint"
    proposals_df = create_local_dataframe(spark, proposals, StructType.fromDDL(schema))
    return proposals_df.select(
        "family", "place", *run_reports.parameter_columns(), "promise", "times_tried"
    )


def tuning_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    trials: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resume the latest interrupted search with `trials` more trials per family.

    Return the search's usable previous trials together with the new ones.
    """
    tables = FleetTables(spark, data_dir)
    history = _open_model_store(spark, output).history
    batch_id = run_reports.latest_stopped_batch(tables.runs)
    in_batch = col("batch_id").eqNullSafe(batch_id) & col("family").isin(*FAMILIES)
    prev_df = run_reports.trials(tables.runs).filter(in_batch)
    is_finished = col("status") == "finished"
    if batch_id is not None:
        splits, finished_counts, _ = run_concurrently(
            spark,
            lambda: _build_training_sets(tables, target, seed),
            lambda: dict(
                prev_df.filter(is_finished).groupBy("family").count().collect()
            ),
            lambda: history.append(tables.runs),
        )
        tune(
            splits,
            Batch(history, batch_id),
            {family: finished_counts.get(family, 0) + trials for family in FAMILIES},
        )

    new_df = (
        run_reports.trials(history.read(TUNING))
        .filter(in_batch & is_finished)
        .join(prev_df, "run_id", "left_anti")
    )
    usable_df = run_reports.usable_trials(prev_df).withColumn(
        "earlier_run_id", col("run_id")
    )
    return run_reports.annotate_trials(
        usable_df.unionByName(new_df, allowMissingColumns=True)
    ).select(
        "batch_id",
        "family",
        "trial",
        "earlier_run_id",
        to_json("params").alias("params"),
        "area_under_pr",
        "is_best",
    )


def refit_and_compare(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Refit each family on the current matrix with its best logged parameters and rank them on the same test set."""
    tables = FleetTables(spark, data_dir)
    store = _open_model_store(spark, output)
    usable_df = run_reports.usable_trials(tables.runs).filter(
        col("family").isin(*FAMILIES)
    )
    best_trials_df = run_reports.top_runs_per_group(usable_df, ["family"])
    splits, best_params, batch = run_concurrently(
        spark,
        lambda: _build_training_sets(tables, target, seed),
        lambda: dict(best_trials_df.select("family", "params").collect()),
        lambda: Batch(store.history),
    )
    store.save_and_record(*refit(splits, batch, best_params))
    ranked_df = run_reports.top_runs_per_group(
        batch.refits(), ["batch_id"], places=len(FAMILIES)
    )
    return (
        _with_split_sizes(ranked_df, splits)
        .join(
            best_trials_df.select("family", col("run_id").alias("trial_run_id")),
            "family",
        )
        .select("family", "trial_run_id", "complete_rows", "test_rows", *AREAS, "place")
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    holdout_days: int = 28,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a challenger random forest and promote it only if it beats the champion on a holdout of the latest days."""
    tables = FleetTables(spark, data_dir)
    complete_df = build_matrix(*tables.matrix_sources, target).filter(is_complete())
    store = _open_model_store(spark, output).adopt(tables)
    return challenge_champion(
        complete_df, store, RANDOM_FOREST, holdout_days, target.horizon_days, seed
    ).as_rows(spark)
