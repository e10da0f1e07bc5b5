"""Batch inference jobs that apply saved models without training.

Models are loaded from the fleet tables, or from a training job's output if `store` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hangarcast.domain import (
    DEFAULT_TARGET,
    FEATURES,
    UTILIZATION_COLUMNS,
    KEY_COLUMNS,
    Target,
)
from hangarcast.ml.explanation import explain, compute_feature_medians
from hangarcast.ml.fitting import with_rounded_score
from hangarcast.ml.saved_model import SavedModel
from hangarcast.ml.scoring import classify, classify_with_models
from hangarcast.operators.curves import compute_exact_auc
from hangarcast.operators.matrix import build_matrix, feature_rows, is_complete
from hangarcast.operators.sensor_lines import parse_readings
from hangarcast.sources.stored_table import write_table
from hangarcast.sources.tables import FleetTables
from hangarcast.sources.workspace import output_folder, stage_as_parquet
from hangarcast.tracking.model_reports import (
    latest_models,
    latest_versions,
    registered_versions,
)
from hangarcast.tracking.store import model_in_use, resolve_tracking_source


def runtime_classify(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Classify the unlabelled aircraft-days from newly landed files with the best saved model."""
    tables = FleetTables(spark, data_dir)
    model = SavedModel.first_of(model_in_use(tables, store))
    scored_df = classify(
        feature_rows(parse_readings(tables.files), tables.utilization), model
    )
    predictions_df = scored_df.select(
        *KEY_COLUMNS,
        *UTILIZATION_COLUMNS,
        "sensor_avg",
        "run_id",
        "score",
        "prediction",
    )
    return write_table(predictions_df, output_folder(spark, output, "predictions"))


def explain_predictions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute feature contributions for each new prediction, using the feature medians as the baseline."""
    tables = FleetTables(spark, data_dir)
    model = SavedModel.first_of(model_in_use(tables, store))
    features_df = feature_rows(parse_readings(tables.files), tables.utilization).filter(
        is_complete()
    )
    score_cols = ["score", "base_score", *(f"from_{feature}" for feature in FEATURES)]
    if model is None:
        explained_df = features_df.limit(0).withColumns(
            dict.fromkeys(score_cols, lit(0.0))
        )
    else:
        features_df = stage_as_parquet(features_df, "classified-days")
        explained_df = explain(features_df, model, compute_feature_medians(features_df))
    return explained_df.select(
        *KEY_COLUMNS,
        lit(model and model.run_id).cast("string").alias("run_id"),
        *score_cols,
    )


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Score the full history of complete aircraft-days with the latest version of each registered model."""
    tables = FleetTables(spark, data_dir)
    features_df = feature_rows(tables.readings, tables.utilization).filter(
        is_complete()
    )
    scored_df = classify_with_models(
        features_df, latest_models(resolve_tracking_source(tables, store).models)
    )
    predictions_df = scored_df.select(
        "name", "version", *KEY_COLUMNS, "score", "prediction"
    )
    return write_table(predictions_df, output_folder(spark, output, "batch-scores"))


def registered_model_comparison(
    spark: SparkSession,
    data_dir: str,
    target: Target = DEFAULT_TARGET,
    store: str | None = None,
) -> DataFrame:
    """Evaluate the latest registered models on the same data, since their logged AUCs came from different splits."""
    tables = FleetTables(spark, data_dir)
    model_keys = ["name", "version"]
    models_df = resolve_tracking_source(tables, store).models
    matrix_df = build_matrix(*tables.matrix_sources, target).filter(is_complete())
    scored_df = classify_with_models(matrix_df, latest_models(models_df))
    metrics_df = compute_exact_auc(with_rounded_score(scored_df), model_keys)
    return (
        latest_versions(registered_versions(models_df))
        .join(
            metrics_df.withColumnRenamed("scored_rows", "complete_rows"),
            model_keys,
            "left",
        )
        .fillna(0, ["complete_rows", "positives"])
        .select(
            *model_keys, "complete_rows", "positives", "area_under_roc", "area_under_pr"
        )
    )
