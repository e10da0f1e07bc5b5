"""Out-of-sample scoring without label leakage.

Consecutive days of one aircraft share an interruption, so a random split leaks near-duplicates of
test rows into the training set. Splitting by aircraft or by date avoids this.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hangarcast.domain import DEFAULT_SEED
from hangarcast.ml.families import Family
from hangarcast.ml.fitting import fit, repartition_for_training, with_score
from hangarcast.operators.joins import union_all
from hangarcast.operators.splits import assign_folds
from hangarcast.parallel import map_concurrently
from hangarcast.sources.periods import Period, add_days
from hangarcast.sources.workspace import Scratch


class _Holdout(NamedTuple):
    training: DataFrame | None
    held_out: DataFrame


def _score_holdouts(
    family: Family, holdouts: Sequence[_Holdout], seed: int
) -> DataFrame:
    def fit_and_score(holdout: _Holdout) -> DataFrame:
        model = (
            None
            if holdout.training is None
            else fit(family, holdout.training, seed=seed)
        )
        return with_score(model, holdout.held_out)

    scored = map_concurrently(
        holdouts[0].held_out.sparkSession, fit_and_score, holdouts
    )
    return union_all(scored)


def cross_validate(
    df: DataFrame, family: Family, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `fold` and the out-of-fold `score`, which is null if the training folds are missing a class."""
    with Scratch(df.sparkSession, "unfolded-rows") as scratch:
        folds_df = repartition_for_training(
            assign_folds(scratch.stage(df), num_folds, seed)
        )
    fold_labels = folds_df.select("fold", "label").distinct().collect()
    holdouts = []
    for fold in range(1, num_folds + 1):
        train_labels = {row.label for row in fold_labels if row.fold != fold}
        train_df = (
            folds_df.filter(col("fold") != fold) if len(train_labels) == 2 else None
        )
        holdouts.append(_Holdout(train_df, folds_df.filter(col("fold") == fold)))
    return _score_holdouts(family, holdouts, seed)


def walk_forward(
    df: DataFrame, family: Family, horizon_days: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score each month with a model trained on the rows whose label horizon ended before that month.

    `train_rows` holds the training set size. Months whose training set is missing a class are skipped.
    """
    df = repartition_for_training(df)
    counts_by_day = df.groupBy("timeid", "label").count().collect()
    holdouts = []
    for month in sorted({Period.MONTH.first_day(day) for day, _, _ in counts_by_day}):
        cutoff = add_days(month, -horizon_days)
        label_counts = sum(
            (Counter({label: n}) for day, label, n in counts_by_day if day < cutoff),
            Counter(),
        )
        if len(label_counts) == 2:
            train_df = df.filter(col("timeid") < cutoff)
            test_df = df.filter(
                col("timeid").between(month, Period.MONTH.last_day(month))
            )
            holdouts.append(
                _Holdout(train_df, _with_train_rows(test_df, label_counts.total()))
            )
    return _score_holdouts(
        family, holdouts or [_Holdout(None, _with_train_rows(df.limit(0), 0))], seed
    )


def _with_train_rows(df: DataFrame, count: int) -> DataFrame:
    return df.withColumn("train_rows", lit(count).cast("bigint"))
