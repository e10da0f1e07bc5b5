"""Reporting queries over the runs table.

A batch is one training invocation. Its `tuning` experiment has one parent run per model family, with
that family's trials as child runs; its `final` experiment has the refits. Runs are ranked by area
under the precision-recall curve (PR AUC), with ties going to the earlier run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    isnan,
    isnotnull,
    lead,
    lit,
    localtimestamp,
    map_keys,
    md5,
    row_number,
    sort_array,
    when,
    zeroifnull,
)

from hangarcast.functions.numeric import nan_to_null
from hangarcast.ml.families import PARAMETERS
from hangarcast.operators.joins import lookup_join
from hangarcast.operators.ordered import with_row_number
from hangarcast.sources.schemas import MODEL_RUNS

TUNING, FINAL = "tuning", "final"

# Run names for the parent of a batch's refits and for the run that publishes its best model.
REFITS_RUN = "best models"
WINNER_RUN = "final best models"


def best_first() -> list[Column]:
    return [
        nan_to_null("area_under_pr").desc_nulls_last(),
        col("batch_id"),
        col("seq"),
        col("run_id"),
    ]


def _has_area_under_pr() -> Column:
    return isnotnull("area_under_pr") & ~isnan("area_under_pr")


def with_loss(runs: DataFrame) -> DataFrame:
    """Set `loss` to the recorded loss, falling back to negative PR AUC, or null if neither is available."""
    recorded_loss = [nan_to_null("loss")] if "loss" in runs.columns else []
    return runs.withColumn(
        "loss", coalesce(*recorded_loss, -nan_to_null("area_under_pr"))
    )


def trials(runs: DataFrame) -> DataFrame:
    return runs.filter(
        (col("experiment") == TUNING) & isnotnull("parent_run_id") & isnotnull("family")
    )


def usable_trials(runs: DataFrame) -> DataFrame:
    """Return the trials that have a valid PR AUC, regardless of status."""
    return trials(runs).filter(_has_area_under_pr())


def refits(runs: DataFrame) -> DataFrame:
    return runs.filter((col("experiment") == FINAL) & isnotnull("family"))


def top_runs_per_group(
    runs: DataFrame, group_cols: list[str], places: int = 1
) -> DataFrame:
    """Return the top `places` runs per group, ranked in `place`. Each task shuffles only its local top runs."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*best_first()))
    return runs.withColumn("place", rank).filter(col("place") <= places)


def best_final_run(runs: DataFrame, require_metric: bool = True) -> DataFrame:
    """Return the best final run, if any. Runs without a PR AUC are excluded if `require_metric`, else ranked last."""
    final_runs = runs.filter(col("experiment") == FINAL)
    return (
        (final_runs.filter(_has_area_under_pr()) if require_metric else final_runs)
        .orderBy(*best_first())
        .limit(1)
    )


def parameter_columns() -> list[Column]:
    """Extract one typed column per tuned hyperparameter from `params`, null where the key is missing."""
    return [
        col("params")[p.name].try_cast("int" if p.whole else "double").alias(p.column)
        for p in PARAMETERS
    ]


def best_trials(runs: DataFrame) -> DataFrame:
    """Return the best trial of each search, along with the search's number of valid trials."""
    search_keys = ["batch_id", "family"]
    valid_trials = usable_trials(runs)
    return (
        top_runs_per_group(valid_trials, search_keys)
        .join(
            valid_trials.groupBy(*search_keys).agg(count("*").alias("trials")),
            search_keys,
        )
        .select(
            *search_keys,
            "run_id",
            "trials",
            (-col("area_under_pr")).alias("loss"),
            *parameter_columns()
        )
    )


def progress_by_trial(runs: DataFrame) -> DataFrame:
    """Compute the mean running-best PR AUC and improvement count across searches, per family and trial number."""
    valid_trials = usable_trials(runs).select(
        "batch_id", "family", "seq", "run_id", "area_under_pr"
    )
    pr_auc = col("area_under_pr")
    previous_best = col("area_under_pr_before")
    return (
        with_row_number(
            valid_trials,
            ["batch_id", "family"],
            ["seq", "run_id"],
            "trial",
            peaks=["area_under_pr"],
        )
        .groupBy("family", col("trial").cast("int").alias("trial"))
        .agg(
            count("*").alias("searches"),
            avg(greatest(pr_auc, previous_best)).alias("mean_best_pr"),
            count_if(previous_best.isNull() | (pr_auc > previous_best)).alias(
                "improved"
            ),
        )
    )


def effects_by_range_quarter(runs: DataFrame) -> DataFrame:
    """Aggregate trial PR AUC over four equal-width bins of each hyperparameter's search range."""
    bounds = create_map(
        *(part for p in PARAMETERS for part in (lit(p.name), lit([p.low, p.high])))
    )
    value = col("value")
    low = col("bounds")[0]
    high = col("bounds")[1]
    return (
        usable_trials(runs)
        .select(
            "family", "area_under_pr", explode("params").alias("param_name", "value")
        )
        .withColumn("bounds", bounds[col("param_name")])
        .filter((value >= low) & (value < high))
        .withColumn(
            "range_quarter", (1 + floor(4 * (value - low) / (high - low))).cast("int")
        )
        .groupBy("family", "param_name", "range_quarter")
        .agg(
            count("*").alias("trials"),
            avg("area_under_pr").alias("mean_pr"),
            F.max("area_under_pr").alias("best_pr"),
        )
    )


def list_run_hierarchy(runs: DataFrame) -> DataFrame:
    """List every run with its parent-qualified path, child run count and parameter names."""
    parents = runs.select(
        col("run_id").alias("parent_run_id"), col("run_name").alias("parent_name")
    )
    child_counts = runs.groupBy(col("parent_run_id").alias("run_id")).agg(
        count("*").alias("child_runs")
    )
    return (
        runs.join(child_counts, "run_id", "left")
        .join(parents, "parent_run_id", "left")
        .select(
            "run_id",
            "experiment",
            "batch_id",
            "status",
            concat_ws("/", "parent_name", "run_name").alias("run_path"),
            zeroifnull("child_runs").alias("child_runs"),
            array_join(sort_array(map_keys("params")), ",").alias("param_names"),
            nan_to_null("area_under_pr").alias("area_under_pr"),
            nan_to_null("area_under_roc").alias("area_under_roc"),
        )
    )


def rank_final_runs(runs: DataFrame) -> DataFrame:
    """Return every final run with its overall rank (`place`) and its current and expected `best_model` tags."""
    final_runs = runs.filter(col("experiment") == FINAL).select(
        "experiment",
        "batch_id",
        "seq",
        "run_id",
        nan_to_null("area_under_pr").alias("area_under_pr"),
        "best_model",
    )
    ranked = with_row_number(final_runs, ["experiment"], best_first(), "place")
    rank = when(_has_area_under_pr(), col("place"))
    return ranked.select(
        "run_id",
        "area_under_pr",
        rank.alias("place"),
        col("best_model").alias("was_tagged"),
        rank.eqNullSafe(1).alias("best_model"),
    )


def batch_winners(runs: DataFrame) -> DataFrame:
    """Return each batch's best refit, with `candidates`, `runner_up_pr`, `next_seq` and `is_published` columns."""
    is_final = col("experiment") == FINAL
    batch_stats = runs.groupBy("batch_id").agg(
        count_if(is_final & isnotnull("family") & _has_area_under_pr()).alias(
            "candidates"
        ),
        bool_or(is_final & (col("run_name") == WINNER_RUN)).alias("is_published"),
        (F.max("seq") + 1).alias("next_seq"),
    )
    runner_up_pr = lead("area_under_pr").over(
        Window.partitionBy("batch_id").orderBy("place")
    )
    return (
        top_runs_per_group(
            refits(runs).filter(_has_area_under_pr()), ["batch_id"], places=2
        )
        .withColumn("runner_up_pr", runner_up_pr)
        .filter(col("place") == 1)
        .join(batch_stats, "batch_id")
    )


def missing_winner_runs(winners: DataFrame) -> DataFrame:
    """Build a `WINNER_RUN` row, with a deterministic run ID, for each unpublished result of `batch_winners`."""
    null_string = lit(None).cast("string")
    overrides = {
        "run_id": md5(concat_ws("/", "batch_id", lit(WINNER_RUN))),
        "parent_run_id": null_string,
        "run_name": lit(WINNER_RUN),
        "family": null_string,
        "seq": col("next_seq"),
        "status": lit("finished"),
        "started_at": localtimestamp(),
        "area_under_roc": lit(None).cast("double"),
        "best_model": lit(False),
    }
    return (
        winners.filter(~col("is_published"))
        .withColumns(overrides)
        .select(*MODEL_RUNS.names)
    )


def latest_stopped_batch(runs: DataFrame) -> str | None:
    """Return the ID of the most recent batch with a tuning run still marked as running, if any."""
    unfinished_runs = runs.filter(
        (col("experiment") == TUNING) & (col("status") == "running")
    )
    return unfinished_runs.agg(F.max("batch_id")).first()[0]


def annotate_trials(batch_trials: DataFrame) -> DataFrame:
    """Add a per-family `trial` number to one batch's trials and flag each family's best with `is_best`."""
    best_runs = top_runs_per_group(batch_trials, ["family"]).select(
        "family", col("run_id").alias("best_run_id")
    )
    return (
        lookup_join(
            with_row_number(batch_trials, ["family"], ["seq", "run_id"], "trial"),
            best_runs,
            ["family"],
        )
        .withColumns(
            {
                "trial": col("trial").cast("int"),
                "is_best": col("run_id") == col("best_run_id"),
            }
        )
        .drop("best_run_id")
    )
