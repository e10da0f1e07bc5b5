"""Explain daily scores with exact Shapley values, using a typical day as the baseline."""

from itertools import combinations
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hangarcast.domain import FEATURES
from hangarcast.ml.fitting import SCORE_DECIMALS
from hangarcast.ml.saved_model import SavedModel
from hangarcast.operators.ordered import with_running_totals


def compute_feature_medians(df: DataFrame) -> dict[str, float]:
    """Return the exact lower median of each feature. Expects complete rows; empty input gives an empty dict."""
    values = df.select(*(col(name).cast("double") for name in FEATURES)).unpivot(
        [], FEATURES, "feature", "value"
    )
    running_counts = with_running_totals(
        values.groupBy("feature", "value").count(), ["feature"], ["value"], ["count"]
    )
    reaches_median = 2 * (col("count_before") + col("count")) >= col("count_total")
    return dict(
        running_counts.filter(reaches_median)
        .groupBy("feature")
        .agg(F.min("value"))
        .collect()
    )


def explain(df: DataFrame, model: SavedModel, baseline: dict[str, float]) -> DataFrame:
    """Add `score`, the baseline's `base_score`, and each feature's contribution to the difference as `from_<feature>`.

    A coalition's value is the score with its features taken from the row and all others from `baseline`. A feature's
    Shapley value is its marginal contribution averaged over all feature permutations.
    """
    coalitions = [
        frozenset(subset)
        for size in range(len(FEATURES) + 1)
        for subset in combinations(FEATURES, size)
    ]
    scored, scores = df, {}
    for index, subset in enumerate(coalitions):
        overrides = {
            name: lit(baseline.get(name)) for name in FEATURES if name not in subset
        }
        scored, scores[subset] = model.with_score(
            scored, f"worth_{index}", overrides
        ), col(f"worth_{index}")

    def shapley_value(feature: str):
        subsets = [subset for subset in coalitions if feature not in subset]
        contributions = (
            (scores[s | {feature}] - scores[s]) / comb(len(FEATURES) - 1, len(s))
            for s in subsets
        )
        return F.round(sum(contributions) / len(FEATURES), SCORE_DECIMALS).alias(
            f"from_{feature}"
        )

    score_columns = scores[coalitions[-1]].alias("score"), scores[coalitions[0]].alias(
        "base_score"
    )
    return scored.select(*df.columns, *score_columns, *map(shapley_value, FEATURES))
