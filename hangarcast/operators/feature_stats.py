"""Summary statistics, correlations and drift metrics for model features."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    shiftright,
    sqrt,
    stddev,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from hangarcast.domain import FEATURES
from hangarcast.operators.matrix import is_complete
from hangarcast.operators.ordered import with_running_totals
from hangarcast.sources.workspace import stage_as_parquet

# Drift bin edges, in standard deviations from the baseline mean.
DRIFT_BIN_EDGES = (-1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5)

# Quantile bin edges have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _unpivot_features(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the feature columns to long format: (`id_cols`..., feature, value)."""
    as_doubles = df.select(*id_cols, *(col(name).cast("double") for name in FEATURES))
    return as_doubles.unpivot(list(id_cols), list(FEATURES), "feature", "value")


def profile_by_label(matrix: DataFrame) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact median per feature and label.

    Spark's built-in `median` collects a group's values in one task. To avoid that, the distinct values
    are ranked across tasks, and the median is taken from the values at the middle ranks.
    """
    group_cols = ("feature", "label")
    value = col("value")
    distinct_values = (
        _unpivot_features(matrix, "label")
        .groupBy(*group_cols, "value")
        .agg(
            count("*").alias("rows"),
            count("value").alias("count"),
            F.sum("value").alias("sum"),
        )
    )
    ranked = with_running_totals(
        distinct_values, group_cols, ["value"], sums=["count", "sum"]
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            when((rank - col("count_before")).between(0, col("count") - 1), value)
        )

    mean = try_divide("sum_total", "count_total")
    total_count = col("count_total")
    sum_squared_deviations = F.sum(col("count") * (value - mean) * (value - mean))
    return ranked.groupBy(*group_cols).agg(
        F.sum("rows").alias("matrix_rows"),
        (F.sum("rows") - F.sum("count")).alias("null_rows"),
        F.max(mean).alias("mean_value"),
        sqrt(try_divide(sum_squared_deviations, F.sum("count") - 1)).alias(
            "stddev_value"
        ),
        F.min(value).alias("min_value"),
        (
            (
                value_at_rank(shiftright(total_count - 1, 1))
                + value_at_rank(shiftright(total_count, 1))
            )
            / 2
        ).alias("median_value"),
        F.max(value).alias("max_value"),
    )


def compute_correlations(matrix: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and the label in a single aggregation."""

    def pearson(a: str, b: str) -> Column:
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return when(
            both_vary, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        )

    pairs = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            count("*").alias("complete_rows"),
            pearson(a, b).alias("correlation"),
        )
        for a, b in combinations(sorted((*FEATURES, "label")), 2)
    ]
    return (
        matrix.filter(is_complete())
        .agg(array(*pairs).alias("pairs"))
        .select(inline("pairs"))
    )


def compute_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the baseline and current data."""
    bins = range(len(DRIFT_BIN_EDGES) + 1)

    def build_aggregates(prefix: str, in_dataset: Column) -> list[Column]:
        def count_values(condition: Column) -> Column:
            return zeroifnull(F.sum(when(condition, col("count"))))

        return [
            count_values(in_dataset).alias(f"{prefix}_values"),
            try_divide(
                F.sum(when(in_dataset, col("sum"))), count_values(in_dataset)
            ).alias(f"{prefix}_mean"),
            array(
                *(
                    count_values(in_dataset & (col("bin") == bin_number))
                    for bin_number in bins
                )
            ).alias(f"{prefix}_bins"),
        ]

    def psi_term(baseline_count: Column, current_count: Column) -> Column:
        baseline_fraction = (baseline_count + 1) / (col("old_values") + len(bins))
        current_fraction = (current_count + 1) / (col("new_values") + len(bins))
        return (current_fraction - baseline_fraction) * log(
            current_fraction / baseline_fraction
        )

    psi = aggregate(
        zip_with("old_bins", "new_bins", psi_term), lit(0.0), lambda acc, x: acc + x
    )
    all_features = baseline.sparkSession.range(1).select(
        explode(lit(list(FEATURES))).alias("feature")
    )
    return (
        all_features.unionByName(
            _drift_histogram(baseline, current), allowMissingColumns=True
        )
        .groupBy("feature")
        .agg(
            *build_aggregates("old", col("is_old")),
            *build_aggregates("new", ~col("is_old")),
        )
        .withColumn(
            "stability_index",
            when((col("old_values") > 1) & (col("new_values") > 0), psi),
        )
        .select(
            "feature",
            "old_values",
            "new_values",
            "old_mean",
            "new_mean",
            "stability_index",
        )
    )


def _drift_histogram(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Count and sum the values per feature, dataset and bin. A value on an edge falls in the lower bin."""
    tagged_baseline = baseline.select(*FEATURES, lit(True).alias("is_old"))
    tagged_current = current.select(*FEATURES, lit(False).alias("is_old"))
    value = col("value")
    values = _unpivot_features(
        stage_as_parquet(tagged_baseline.unionByName(tagged_current), "drift-rows"),
        "is_old",
    ).filter(value.isNotNull())

    # Clamp to [min, max] so that floating-point error in the sum cannot shift the mean of a constant feature.
    clamped_mean = least(greatest(avg(value), F.min(value)), F.max(value)).alias(
        "centre"
    )
    baseline_stats = (
        values.filter("is_old")
        .groupBy("feature")
        .agg(clamped_mean, stddev(value).alias("spread"))
    )
    bin_number = sum(
        (value > col("centre") + edge * col("spread")).cast("int")
        for edge in DRIFT_BIN_EDGES
    )
    return (
        values.join(broadcast(baseline_stats), "feature", "left")
        .groupBy("feature", "is_old", bin_number.alias("bin"))
        .agg(count("*").alias("count"), F.sum(value).alias("sum"))
    )


def compute_bin_edges(df: DataFrame, num_bins: int) -> DataFrame:
    """Compute the edges of `num_bins` equal-frequency bins per feature, using only complete rows."""
    probabilities = [i / num_bins for i in range(1, num_bins)]
    sketches = (
        percentile_approx(
            col(c).cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias(c)
        for c in FEATURES
    )
    return (
        df.filter(is_complete())
        .agg(count("*").alias("complete_rows"), *sketches)
        .unpivot("complete_rows", list(FEATURES), "feature", "edges")
        .select(
            "feature", "complete_rows", posexplode("edges").alias("index", "edge_value")
        )
        .select(
            "feature",
            (col("index") + 1).alias("edge_number"),
            "complete_rows",
            "edge_value",
        )
    )
