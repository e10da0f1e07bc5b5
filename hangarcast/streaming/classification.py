"""Streaming classification of aircraft-days as sensor files arrive."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hangarcast.domain import KEY_COLUMNS
from hangarcast.ml.saved_model import SavedModel
from hangarcast.ml.scoring import classify
from hangarcast.operators.sensor_days import add_totals, daily_totals
from hangarcast.operators.sensor_lines import parse_readings
from hangarcast.operators.utilization import current_figures
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import StoredTable
from hangarcast.sources.workspace import Scratch
from hangarcast.streaming.micro_batches import AVAILABLE_NOW, Trigger, for_each_batch


def maintain_predictions(
    files: DataFrame,
    utilization: DataFrame,
    best_model: DataFrame,
    output_dir: str,
    period: Period = Period.DAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `output_dir/predictions` with one current row per aircraft-day that has readings and utilization data.

    Only `files` is a streaming DataFrame. The `best_model` row is pinned in `output_dir` the first time the
    query starts with a model available, so a restart never mixes scores from different models. That start
    also backfills predictions for the days ingested while there was no model.
    """
    spark = files.sparkSession
    model = _get_or_pin_model(StoredTable(spark, f"{output_dir}/model"), best_model)
    daily_means = StoredTable(spark, f"{output_dir}/daily_means", period.partitioning())
    predictions = StoredTable(spark, f"{output_dir}/predictions", period.partitioning())

    def score_partitions(partitions: Collection[str], batch_id: int) -> None:
        current_utilization = current_figures(
            utilization.filter(period.spanned_by(partitions, col("timeid")))
        )
        scored = classify(
            daily_means.read(partitions).join(current_utilization, list(KEY_COLUMNS)),
            model,
        )
        predictions.replace(
            scored.select(*KEY_COLUMNS, "sensor_avg", "run_id", "score", "prediction"),
            partitions,
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not predictions.is_behind(batch_id):
            return
        with Scratch(spark, "landed-days") as scratch:
            batch_totals = scratch.stage(daily_totals(batch_df))
            if daily_means.is_behind(batch_id):
                daily_means.merge(batch_totals, add_totals, batch_id)
            score_partitions(daily_means.partitions_of(batch_totals), batch_id)

    if model is not None and predictions.exists and predictions.read().isEmpty():
        score_partitions(daily_means.partitions, predictions.position)
    return for_each_batch(
        parse_readings(files).drop("file_name"), output_dir, process_batch, trigger
    )


def _get_or_pin_model(
    model_table: StoredTable, best_model: DataFrame
) -> SavedModel | None:
    pinned_model = (
        SavedModel.first_of(model_table.read()) if model_table.exists else None
    )
    return pinned_model or SavedModel.first_of(model_table.replace(best_model).read())
