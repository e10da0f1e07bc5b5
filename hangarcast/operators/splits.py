"""Split the feature matrix for training and evaluation.

Splits use a deterministic hash of the key instead of random sampling. A row is therefore assigned
to the same split regardless of input partitioning, other rows in the input, or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when

from hangarcast.domain import DEFAULT_SEED, KEY_COLUMNS
from hangarcast.functions.numeric import unit_hash
from hangarcast.operators.joins import lookup_join
from hangarcast.operators.ordered import with_row_number

TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.2

# Grouping keys for splits. Rows of one aircraft-day share a sensor mean and label, so that is the finest safe grain.
AIRCRAFT_KEY = ("aircraftid",)
AIRCRAFT_DAY_KEY = KEY_COLUMNS


def _is_test(unit: Sequence[str], seed: int) -> Column:
    return unit_hash(*unit, salt=f"test:{seed}") < TEST_FRACTION


def split_train_test(
    rows: DataFrame, seed: int = DEFAULT_SEED, unit: Sequence[str] = AIRCRAFT_DAY_KEY
) -> DataFrame:
    """Add `split_name`: `train` or `test`."""
    return rows.withColumn(
        "split_name", when(_is_test(unit, seed), "test").otherwise("train")
    )


def split_fit_validation_test(
    rows: DataFrame, seed: int = DEFAULT_SEED, unit: Sequence[str] = AIRCRAFT_DAY_KEY
) -> DataFrame:
    """Add `split_name`: the same `test` rows as `split_train_test`, with the rest split into `fit` and `validation`."""
    is_validation = unit_hash(*unit, salt=f"validation:{seed}") < VALIDATION_FRACTION
    split_name = (
        when(_is_test(unit, seed), "test")
        .when(is_validation, "validation")
        .otherwise("fit")
    )
    return rows.withColumn("split_name", split_name)


def assign_folds(
    rows: DataFrame, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a one-based `fold`, assigned round-robin in hash order so fold sizes differ by at most one aircraft."""
    aircraft = rows.select("aircraftid", lit(0).alias("fleet")).distinct()
    ranked = with_row_number(
        aircraft,
        ["fleet"],
        [unit_hash("aircraftid", salt=f"fold:{seed}"), "aircraftid"],
        "turn",
    )
    fold = (pmod(col("turn") - 1, num_folds) + 1).cast("int")
    return lookup_join(
        rows, ranked.select("aircraftid", fold.alias("fold")), ["aircraftid"]
    )
