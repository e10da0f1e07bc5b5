"""Fit an MLlib pipeline, score rows with it and evaluate the scores."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, pmod, xxhash64, zeroifnull

from hangarcast.domain import DEFAULT_SEED, FEATURES
from hangarcast.functions.numeric import is_alert
from hangarcast.ml.families import Family, Params
from hangarcast.ml.vectors import build_assembler
from hangarcast.operators.curves import compute_exact_auc
from hangarcast.sources.workspace import checkpoint_rows

# Declaring both classes saves MLlib a pass to count them, and keeps the model binary if one class is absent.
BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Training uses on the order of a hundred bytes of memory per row, far more than the row's size on disk.
MAX_ROWS_PER_TASK = 1_000_000
# Each task adds overhead to every pass, so above this size the task count grows as the square root of the row count.
SINGLE_TASK_ROWS = 4_000

SCORE_DECIMALS = 9

# The column in which `with_cached_vectors` stores the assembled features.
_VECTOR_COLUMN = "_vector"

# A loss function over rows with `score` and `label` (lower is better). Returns None if the loss is undefined.
Objective = Callable[[DataFrame], float | None]


class AucMetrics(NamedTuple):
    area_under_pr: float | None = None
    area_under_roc: float | None = None


def repartition_for_training(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` in evenly sized partitions, since training reads them many times.

    Random forest sampling depends on partitioning and row order, so both are derived from the row values alone. This
    makes models independent of core count and input layout. Duplicate rows are distributed round-robin to avoid skew.
    """
    row_counts = rows.groupBy(*rows.columns).agg(count("*").alias("_repeats")).persist()
    try:
        total_rows = row_counts.agg(zeroifnull(F.sum("_repeats"))).first()[0]
        num_partitions = max(
            math.isqrt(total_rows // SINGLE_TASK_ROWS),
            math.ceil(total_rows / MAX_ROWS_PER_TASK),
            1,
        )
        salted = row_counts.withColumn(
            "_turn",
            expr(f"explode(sequence(0, least(_repeats, {num_partitions}) - 1))"),
        )
        partition_id = (
            (pmod(xxhash64(*rows.columns), lit(num_partitions)) + col("_turn"))
            % num_partitions
        ).cast("int")
        partitioned = salted.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions(*rows.columns)
        copy_index = expr(f"explode(sequence(_turn, _repeats - 1, {num_partitions}))")
        return checkpoint_rows(
            partitioned.withColumn("_copy", copy_index).select(*rows.columns)
        )
    finally:
        row_counts.unpersist()


@contextmanager
def with_cached_vectors(rows: DataFrame) -> Iterator[DataFrame]:
    """Add feature vectors to complete `rows` and cache them until the context exits, preserving partitioning and order.

    MLlib reads its input several times per model. `fit` and `with_score` reuse the cached vectors instead of
    reassembling them on every pass.
    """
    cached = build_assembler().setOutputCol(_VECTOR_COLUMN).transform(rows).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def fit(
    family: Family,
    rows: DataFrame,
    params: Params | None = None,
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Fit a pipeline of the assembler and a classifier on complete, labelled rows."""
    label = col("label").cast("double").alias("label", metadata=BINARY_LABEL)
    assembler = build_assembler()
    if _VECTOR_COLUMN in rows.columns:
        assembled = rows.select(
            *FEATURES, label, col(_VECTOR_COLUMN).alias(assembler.getOutputCol())
        )
    else:
        assembled = assembler.transform(rows.select(*FEATURES, label))
    return PipelineModel(
        [assembler, family.classifier(params or {}, seed).fit(assembled)]
    )


def with_score(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add `score`, the positive class probability, to complete rows. The score is null if `model` is None."""
    base_df = rows.drop(_VECTOR_COLUMN)
    if model is None:
        return base_df.withColumn("score", lit(None).cast("double"))
    if _VECTOR_COLUMN in rows.columns:
        assembler, classifier = model.stages
        scored = classifier.transform(
            rows.withColumnRenamed(_VECTOR_COLUMN, assembler.getOutputCol())
        )
    else:
        scored = model.transform(rows)
    return scored.select(
        *base_df.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def with_rounded_score(scored: DataFrame) -> DataFrame:
    """Round `score` before comparing models, so that floating-point summation order can't break ties."""
    return scored.withColumn("score", F.round("score", SCORE_DECIMALS))


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add `prediction`: 1 for an alert, 0 for no alert, null if the score is null."""
    return scored.withColumn("prediction", is_alert(col("score")).cast("int"))


def evaluate_auc(scored: DataFrame) -> AucMetrics:
    """Compute the exact PR AUC and ROC AUC of a single model's `score` against `label`."""
    auc_df = compute_exact_auc(
        scored.select(lit(0).alias("model"), "score", "label"), ["model"]
    )
    auc_rows = auc_df.select(*AucMetrics._fields).collect()
    return AucMetrics(*auc_rows[0]) if auc_rows else AucMetrics()


def brier_score(scored: DataFrame) -> float | None:
    """Return the mean squared error between scores and labels. Usable as an `Objective`."""
    return scored.agg(avg((col("score") - col("label")) ** 2)).first()[0]
