"""Jobs that prepare training data, and fit and validate classifiers with fixed hyperparameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hangarcast.domain import (
    DEFAULT_SEED,
    DEFAULT_TARGET,
    KEY_COLUMNS,
    MATRIX_COLUMNS,
    Target,
)
from hangarcast.ml import logistic, validation, vectors
from hangarcast.ml.families import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Family,
)
from hangarcast.ml.fitting import (
    fit,
    repartition_for_training,
    with_prediction,
    with_score,
)
from hangarcast.ml.pipelines import load_pipeline, save_pipeline
from hangarcast.operators import splits
from hangarcast.operators.matrix import build_matrix, feature_rows, is_complete
from hangarcast.parallel import run_concurrently
from hangarcast.sources.stored_table import Partitioning, StoredTable, write_table
from hangarcast.sources.tables import FleetTables
from hangarcast.sources.workspace import Scratch, output_folder


def _build_training_matrix(
    spark: SparkSession, data_dir: str, target: Target
) -> DataFrame:
    return build_matrix(*FleetTables(spark, data_dir).matrix_sources, target)


def _write_splits(split_df: DataFrame, folder: str) -> DataFrame:
    split_partitioning = Partitioning("split", col("split_name"), gather=False)
    return (
        StoredTable(split_df.sparkSession, folder, split_partitioning)
        .replace(split_df)
        .read()
    )


def feature_vector(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
) -> DataFrame:
    """Write complete rows to `vectors` and the rest to `incomplete`, and return their union with vectors unpacked."""
    folder = output_folder(spark, output, "feature-vectors")
    with Scratch(spark, "matrix") as scratch:
        matrix = scratch.stage(_build_training_matrix(spark, data_dir, target))
        assembled_df, incomplete_df = run_concurrently(
            spark,
            lambda: write_table(vectors.assemble_features(matrix), f"{folder}/vectors"),
            lambda: write_table(
                vectors.incomplete_rows(matrix), f"{folder}/incomplete"
            ),
        )
    excluded_df = incomplete_df.select(*KEY_COLUMNS, "label", "missing_feature")
    return vectors.unpack_vectors(assembled_df).unionByName(
        excluded_df, allowMissingColumns=True
    )


def train_validation_test_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the matrix by aircraft-day into 64% training, 16% validation and 20% test, and write the splits."""
    split_df = splits.split_fit_validation_test(
        _build_training_matrix(spark, data_dir, target), seed
    )
    return _write_splits(split_df, output_folder(spark, output, "splits"))


def aircraft_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write an 80/20 train/test split grouped by aircraft and return each aircraft's split assignment."""
    split_df = splits.split_train_test(
        _build_training_matrix(spark, data_dir, target), seed, splits.AIRCRAFT_KEY
    )
    return (
        _write_splits(split_df, output_folder(spark, output, "aircraft-splits"))
        .groupBy("aircraftid", "split_name")
        .agg(count("*").alias("matrix_rows"), F.sum("label").alias("positives"))
    )


def _fit_and_score(
    matrix: DataFrame, family: Family, output: str | None, seed: int
) -> DataFrame:
    """Fit on 80% of the complete rows, then save and reload the pipeline and score all complete rows."""
    split_df = repartition_for_training(
        splits.split_train_test(matrix.filter(is_complete()), seed)
    )
    train_df = split_df.filter(col("split_name") == "train")
    model = None
    if not train_df.isEmpty():
        folder = output_folder(matrix.sparkSession, output, family.name)
        save_pipeline(matrix.sparkSession, fit(family, train_df, seed=seed), folder)
        model = load_pipeline(matrix.sparkSession, folder)
    return with_prediction(with_score(model, split_df))


def decision_tree(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a decision tree, save it to `output`, and score the training and test sets."""
    return _fit_and_score(
        _build_training_matrix(spark, data_dir, target), DECISION_TREE, output, seed
    )


def random_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a random forest, save it in `output`, and score training and held-out days."""
    return _fit_and_score(
        _build_training_matrix(spark, data_dir, target), RANDOM_FOREST, output, seed
    )


def logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit an elastic-net logistic regression, save it to `output`, and score the training and test sets."""
    return _fit_and_score(
        _build_training_matrix(spark, data_dir, target),
        LOGISTIC_REGRESSION,
        output,
        seed,
    )


def logistic_regularization_path(
    spark: SparkSession,
    data_dir: str,
    target: Target = DEFAULT_TARGET,
    reg_params: Sequence[float] = (0.001, 0.01, 0.1, 0.5),
    elastic_nets: Sequence[float] = (0.0, 0.5),
) -> DataFrame:
    """Fit logistic regression to convergence for each penalty, to show which coefficients remain non-zero."""
    return logistic.fit_regularization_path(
        _build_training_matrix(spark, data_dir, target), reg_params, elastic_nets
    )


def subsystem_logistic_models(
    spark: SparkSession,
    data_dir: str,
    target: Target = DEFAULT_TARGET,
    reg_param: float = 0.01,
) -> DataFrame:
    """Fit one ridge logistic regression per subsystem, to assess which subsystems the same features can predict."""
    tables = FleetTables(spark, data_dir)
    features_df = feature_rows(tables.readings, tables.utilization)
    return logistic.fit_models_by_subsystem(
        features_df, tables.interruptions, target.horizon_days, reg_param
    )


def aircraft_cross_validation(
    spark: SparkSession,
    data_dir: str,
    target: Target = DEFAULT_TARGET,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return out-of-fold random forest scores from k-fold cross-validation grouped by aircraft."""
    complete_df = _build_training_matrix(spark, data_dir, target).filter(is_complete())
    return validation.cross_validate(complete_df, RANDOM_FOREST, folds, seed).select(
        *MATRIX_COLUMNS, "fold", "score"
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    target: Target = DEFAULT_TARGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest monthly retraining, scoring each month with a random forest fitted on labels finalized before it."""
    complete_df = _build_training_matrix(spark, data_dir, target).filter(is_complete())
    return validation.walk_forward(
        complete_df, RANDOM_FOREST, target.horizon_days, seed
    )
