"""Small numeric expressions for splits, scores and metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    exp,
    isnan,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from hangarcast.domain import ALERT_THRESHOLD


def unit_hash(*columns: str | Column, salt: str) -> Column:
    """Hash the columns and salt to a deterministic, uniformly distributed value in (0, 1).

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    bits = shiftrightunsigned(xxhash64(lit(salt), *columns), 12)
    return (bits + 0.5) / float(2**52)


def logistic(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-margin))


def is_alert(score: Column) -> Column:
    return score > ALERT_THRESHOLD


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so an undefined metric would otherwise rank highest."""
    return when(~isnan(column), col(column))
