"""Reporting queries over the saved models table.

A forest's `nodes` column is far larger than the rest of its row, so models are selected using their
metadata columns and the nodes are joined back afterwards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    row_number,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hangarcast.domain import FEATURES
from hangarcast.operators.joins import lookup_join
from hangarcast.operators.ordered import with_row_number
from hangarcast.tracking.run_reports import best_final_run


def is_registered() -> Column:
    return isnotnull("name") & isnotnull("version")


def registered_versions(models: DataFrame) -> DataFrame:
    return models.filter(is_registered()).select("run_id", "name", "version")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the highest version of each model name, breaking ties by the smallest run ID."""
    window = Window.partitionBy("name").orderBy(desc("version"), "run_id")
    return (
        versions.withColumn("_age", row_number().over(window))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def latest_models(models: DataFrame) -> DataFrame:
    return models.join(
        latest_versions(registered_versions(models)).select("run_id"), "run_id"
    )


def best_saved_model(
    runs: DataFrame, models: DataFrame, require_metric: bool = True
) -> DataFrame:
    """Return the model and `area_under_pr` of the best final run that has a saved model (at most one row)."""
    best_run = best_final_run(runs.join(models, "run_id", "left_semi"), require_metric)
    return models.join(broadcast(best_run.select("run_id", "area_under_pr")), "run_id")


def next_versions(pending: DataFrame, versions: DataFrame) -> DataFrame:
    """Number `pending` (run_id, family, started_at) by start time, continuing from each name's latest version."""
    pending_models = pending.select("run_id", col("family").alias("name"), "started_at")
    numbered = with_row_number(
        pending_models, ["name"], [asc_nulls_last("started_at"), "run_id"], "turn"
    )
    max_versions = versions.groupBy("name").agg(F.max("version").alias("highest"))
    return lookup_join(numbered, max_versions, ["name"], "left").select(
        "run_id", "name", (zeroifnull("highest") + col("turn")).alias("version")
    )


def model_size_columns() -> list[Column]:
    """Return columns for a model's weight count, tree count, leaf count and maximum depth."""
    # The depth of node n is its bit length minus one.
    depth = length(F.bin(array_max("nodes.node"))) - 1
    return [
        size("weights").alias("weight_count"),
        size(array_distinct("nodes.tree")).alias("trees"),
        (size("nodes") - size(array_compact("nodes.feature"))).alias("leaves"),
        zeroifnull(depth).alias("tree_depth"),
    ]


def feature_importance(models: DataFrame) -> DataFrame:
    """Compute the split count and share of total impurity decrease for each tree model and feature."""

    def build_feature_stats(index: int, name: str) -> Column:
        uses_feature = col("feature") == index
        importance = try_divide(
            F.sum(when(uses_feature, col("gain")).otherwise(0.0)), F.sum("gain")
        )
        return struct(
            lit(name).alias("feature"),
            count_if(uses_feature).alias("splits"),
            F.round(importance, 9).alias("importance"),
        )

    features = array(
        *(build_feature_stats(index, name) for index, name in enumerate(FEATURES))
    )
    return (
        _split_gains(models)
        .groupBy("run_id")
        .agg(features.alias("features"))
        .select("run_id", inline("features"))
    )


def _split_gains(models: DataFrame) -> DataFrame:
    """Return each split's `feature` and `gain`. Every tree, even one without splits, also gets a row with both null."""
    node, split = col("node"), col("split")
    sample_count = (col("positives") + col("negatives")).cast("double")
    (left_count, left_positive_rate), (right_count, right_positive_rate) = (
        [
            F.max(when(node == 2 * split + side, value))
            for value in (sample_count, col("positives") / sample_count)
        ]
        for side in (0, 1)
    )
    # Gini impurity decrease, in a form that is exactly 0 when both children have the same label distribution.
    gain = (
        2
        * left_count
        * right_count
        / (left_count + right_count)
        * (left_positive_rate - right_positive_rate) ** 2
    )

    # Emit each node for its own split and its parent's, so one aggregation covers a split and both children.
    return (
        models.select("run_id", inline("nodes"))
        .withColumn(
            "split",
            explode(array(when(isnotnull("feature"), node), shiftright(node, 1))),
        )
        .filter(split.isNotNull())
        .groupBy("run_id", "tree", "split")
        .agg(
            F.max(when(node == split, col("feature"))).alias("feature"),
            gain.alias("gain"),
        )
    )
