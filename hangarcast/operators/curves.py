"""Precision-recall and ROC curves for any number of models at once.

The input has `score` and `label`; `group_cols` identifies the model. Tied scores form one point,
points are linearly interpolated, and the precision-recall curve starts at recall 0 with the
precision of its first point. An AUC that is undefined for the given labels is null.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    min_by,
    percentile_approx,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hangarcast.functions.numeric import is_alert
from hangarcast.operators.joins import lookup_join
from hangarcast.operators.ordered import with_running_totals
from hangarcast.sources.workspace import stage_as_parquet


def _count_labels(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scored.groupBy(*group_cols, "score").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def _with_alert_counts(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {
            "true_positives": col("positives_before") + col("positives"),
            "false_positives": col("negatives_before") + col("negatives"),
        }
    ).withColumn("alerts", col("true_positives") + col("false_positives"))


def curve_points(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per model and distinct score, with cumulative counts of rows at or above that score."""
    counts = _count_labels(scored, group_cols)
    return _with_alert_counts(
        with_running_totals(
            counts, group_cols, [desc("score")], ["positives", "negatives"]
        )
    )


def binned_curve_points(
    scored: DataFrame, group_cols: Sequence[str], num_bins: int
) -> DataFrame:
    """Approximate `curve_points` with about `num_bins` points per model, in two scans and without sorting scores.

    Bin edges are quantiles of the positive-class scores and of all scores. Each edge gets its own bin, so a
    heavily tied score is never merged with its neighbours; each interval between two edges is another bin.
    A model whose distinct score count barely exceeds `num_bins` is not binned. The output `score` only orders the bins.
    """
    max_edges = max(num_bins * 6 // 10, 2)
    # Sketches depend on row order, so materialize the edges once to keep them consistent across tasks and retries.
    bin_edges = stage_as_parquet(
        _compute_score_bin_edges(scored, group_cols, max_edges), "score-cuts"
    )
    indexed = _assign_score_bins(lookup_join(scored, bin_edges, group_cols), max_edges)
    bin_number = 2 * col("cuts_below") + get("cuts", "cuts_below").eqNullSafe(
        col("score")
    ).cast("int")
    binned = indexed.withColumn(
        "score", when(isnull("cuts"), col("score")).otherwise(bin_number)
    )

    model_window = Window.partitionBy(*group_cols)
    higher_scores_window = model_window.orderBy(desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = {
        f"{c}_before": zeroifnull(F.sum(c).over(higher_scores_window))
        for c in ("positives", "negatives")
    }
    totals |= {
        f"{c}_total": F.sum(c).over(model_window) for c in ("positives", "negatives")
    }
    return _with_alert_counts(_count_labels(binned, group_cols).withColumns(totals))


def _compute_score_bin_edges(
    scored: DataFrame, group_cols: Sequence[str], max_edges: int
) -> DataFrame:
    """Compute each model's sorted bin edges as `cuts`, or null if it has no more distinct scores than bins."""
    num_quantiles = 2 * max_edges
    probabilities = lit(np.arange(1, num_quantiles + 1) / num_quantiles)
    sketches = scored.groupBy(*group_cols).agg(
        hll_sketch_estimate(hll_sketch_agg(xxhash64("score"), 14)).alias(
            "distinct_scores"
        ),
        percentile_approx("score", probabilities, 2 * num_quantiles).alias("of_all"),
        percentile_approx(
            when(col("label") == 1, col("score")), probabilities, 2 * num_quantiles
        ).alias("of_positives"),
    )

    def subsample_quantiles(stride: int) -> Column:
        quantile_arrays = (col("of_all"), coalesce("of_positives", "of_all"))
        return array_union(
            *(
                F.filter(scores, lambda _, index: (index + 1) % stride == 0)
                for scores in quantile_arrays
            )
        )

    # Tied scores produce duplicate quantiles. Deduplicating them can let a smaller stride fit within `max_edges`.
    finest_edges = coalesce(
        *(
            when(
                size(subsample_quantiles(stride)) <= max_edges,
                subsample_quantiles(stride),
            )
            for stride in (1, 2, 3, 4)
        )
    )
    return sketches.select(
        *group_cols,
        when(col("distinct_scores") > num_quantiles, sort_array(finest_edges)).alias(
            "cuts"
        ),
    )


def _assign_score_bins(df: DataFrame, max_edges: int) -> DataFrame:
    """Add `cuts_below`, the number of sorted `cuts` below `score`, using a codegen-compatible binary search."""
    edges_below = col("cuts_below")
    df = df.withColumn("cuts_below", lit(0))
    for power in reversed(range(max_edges.bit_length())):
        candidate = edges_below + 2**power
        df = df.withColumn(
            "cuts_below",
            when(get("cuts", candidate - 1) < col("score"), candidate).otherwise(
                edges_below
            ),
        )
    return df


def compute_auc(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the areas under the precision-recall and ROC curves for each model."""
    positives = col("positives").cast("double")
    negatives = col("negatives").cast("double")
    precision = col("true_positives") / col("alerts")
    previous_precision = try_divide(
        "positives_before", col("positives_before") + col("negatives_before")
    )
    pr_trapezoids = (
        positives * (precision + coalesce(previous_precision, precision)) / 2
    )
    roc_trapezoids = negatives * (col("positives_before") + positives / 2)
    return points.groupBy(*group_cols).agg(
        (F.sum("positives") + F.sum("negatives")).alias("scored_rows"),
        F.sum("positives").alias("positives"),
        count("*").try_cast("int").alias("curve_points"),
        try_divide(F.sum(pr_trapezoids), F.sum(positives)).alias("area_under_pr"),
        try_divide(F.sum(roc_trapezoids), F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
    )


def compute_exact_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact precision-recall and ROC AUCs, using every distinct score as a threshold."""
    return compute_auc(curve_points(scored, group_cols), group_cols).drop(
        "curve_points"
    )


def rates_by_threshold(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall and false positive rate when alerting at or above each score."""
    return points.select(
        *group_cols,
        col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        (col("true_positives") / col("alerts")).alias("alert_precision"),
        try_divide("true_positives", "positives_total").alias("recall"),
        try_divide("false_positives", "negatives_total").alias("false_positive_rate"),
    )


def best_f1_threshold(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each model's highest threshold that maximizes F1, along with its F1 at the default threshold.

    Models with no positive labels are omitted.
    """
    f1 = 2 * col("true_positives") / (col("alerts") + col("positives_total"))
    candidate = struct(
        f1.alias("f1"), col("score").alias("threshold"), "alerts", "true_positives"
    )
    default_f1 = min_by(f1, when(is_alert(col("score")), col("score")))
    return (
        points.filter(col("positives_total") > 0)
        .groupBy(*group_cols)
        .agg(F.max(candidate).alias("best"), zeroifnull(default_f1).alias("default_f1"))
        .select(
            *group_cols,
            "best.threshold",
            "best.alerts",
            "best.true_positives",
            "best.f1",
            "default_f1",
        )
    )
