"""End-to-end training batches: tune, refit, record runs and save models."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hangarcast.ml.families import Family
from hangarcast.ml.fitting import Objective, with_score
from hangarcast.operators.joins import union_all
from hangarcast.tracking.history import Batch, Run
from hangarcast.tracking.run_reports import FINAL, REFITS_RUN, WINNER_RUN
from hangarcast.tracking.store import ModelStore
from hangarcast.tuning.search import Fitted, TrainingSets, refit, tune


def train_all_families(
    splits: TrainingSets, store: ModelStore, batch: Batch, n_trials: int
) -> None:
    """Tune each family, refit it with its best parameters, and save and record the result."""
    tune(splits, batch, n_trials)
    store.save_and_record(*refit(splits, batch, batch.best_params()))


def register_and_tag(store: ModelStore, batch: Batch) -> None:
    """Register the batch's refitted models and tag the best run across all batches. Idempotent."""
    store.registry.register(batch.refits())
    store.history.retag()


def train_and_publish(
    splits: TrainingSets, store: ModelStore, batch: Batch, n_trials: int
) -> str:
    """Tune and refit every family, save only the best model under a separate run, and return its family name."""
    tune(splits, batch, n_trials)
    parent_run = batch.new_run(FINAL, REFITS_RUN).finished()
    refits = refit(splits, batch, batch.best_params(), parent_run.run_id)
    best_run, pipeline = max(refits, key=_selection_score)
    winner_run = batch.new_run(
        FINAL, WINNER_RUN, best_run.family, best_run.params
    ).finished(best_run.area_under_pr)
    store.registry.save((winner_run, pipeline))
    # Record the winner without a family so that the run history doesn't count it as another refit.
    store.history.record(
        parent_run, *(fitted.run for fitted in refits), winner_run.without_family()
    )
    return best_run.family


def train_classifier(
    splits: TrainingSets,
    store: ModelStore,
    family: Family,
    objective: Objective | None,
    n_trials: int,
) -> DataFrame:
    """Tune a classifier for the given objective, refit it, and register it under its family name.

    Returns each trial's predictions on the validation set, unioned with the reloaded registered model's predictions
    on all splits. Each row includes the `run_number`, parameters and `loss` of its run.
    """
    batch = Batch(store.history, families={family.name: family}, objective=objective)
    trial_results = []
    tune(splits, batch, n_trials, on_trial=trial_results.append)
    (refitted,) = refit(splits, batch, batch.best_params())
    store.save_and_record(refitted)
    register_and_tag(store, batch)
    version = (
        store.registry.versions()
        .filter(col("run_id") == refitted.run.run_id)
        .first()
        .version
    )

    def with_run_metadata(run_number: int, run: Run, scored_df: DataFrame) -> DataFrame:
        param_cols = [
            lit(p.coerce(run.params[p.name])).alias(p.column) for p in family.parameters
        ]
        loss_col = lit(run.loss).cast("double").alias("loss")
        return scored_df.select(
            lit(run_number).alias("run_number"), *param_cols, loss_col, "*"
        )

    reloaded_model = store.registry.load(family.name, version)
    scored_runs = [
        (run, with_score(pipeline, splits.rows("validation")))
        for run, pipeline in trial_results
    ]
    scored_runs.append(
        (
            refitted.run,
            reloaded_model.with_score(
                splits.rows("fit", "validation", "test"), "score"
            ),
        )
    )
    return union_all(
        with_run_metadata(run_number, *run)
        for run_number, run in enumerate(scored_runs, start=1)
    )


def _selection_score(fitted: Fitted) -> float:
    return -math.inf if fitted.run.area_under_pr is None else fitted.run.area_under_pr
