"""Month-by-month backfill of the feature matrix."""

from collections.abc import Iterable
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hangarcast.domain import DEFAULT_TARGET, Target
from hangarcast.functions.calendar import month_of
from hangarcast.operators.matrix import (
    build_matrix,
    build_daily_summary,
    label_matrix_days,
    join_utilization,
)
from hangarcast.sources.periods import Period, add_days
from hangarcast.sources.stored_table import StoredTable
from hangarcast.sources.workspace import Scratch

# Number of months processed per scan of the readings. If readings are stored in time order, so that scans
# can skip other months, a value of 1 adds little overhead and minimizes the work lost on failure.
MONTHS_PER_SCAN = 6


def backfill_matrix(
    readings: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    path: str,
    target: Target = DEFAULT_TARGET,
    rebuild: Iterable[date] = (),
    months_per_scan: int = MONTHS_PER_SCAN,
) -> StoredTable:
    """Backfill the months missing from the matrix at `path`, and rebuild those containing a date in `rebuild`.

    Each month is committed separately, so a restart resumes where the previous run stopped.
    """
    matrix = StoredTable(
        readings.sparkSession, path, Period.MONTH.partitioning(gather=False), target
    )
    matrix.check_definition()
    missing_months = {
        date.fromisoformat(name)
        for name in matrix.partitions_of(utilization) - matrix.partitions
    }
    pending_months = iter(
        sorted(missing_months | {Period.MONTH.first_day(day) for day in rebuild})
    )
    daily_summary = build_daily_summary(readings, utilization, interruptions, target)

    while months := list(islice(pending_months, months_per_scan)):
        with Scratch(readings.sparkSession, "backfill-days") as scratch:
            days = scratch.stage(
                _build_labelled_months(
                    daily_summary, months[0], months[-1], target.horizon_days
                ),
                "month",
            )
            for month in months:
                month_utilization = utilization.filter(
                    col("timeid").between(month, Period.MONTH.last_day(month))
                )
                month_matrix = join_utilization(
                    days.filter(col("month") == month).drop("month"), month_utilization
                )
                matrix.replace(month_matrix, [month.isoformat()])
    if not matrix.exists:
        matrix.replace(
            build_matrix(readings, utilization, interruptions, target).limit(0)
        )
    return matrix


def _build_labelled_months(
    daily_summary: DataFrame, first_month: date, last_month: date, horizon_days: int
) -> DataFrame:
    """Label the days in a range of months, reading an extra `horizon_days` to cover the label lookahead."""
    in_range = col("timeid").between(
        first_month, add_days(Period.MONTH.last_day(last_month), horizon_days)
    )
    return label_matrix_days(daily_summary.filter(in_range), horizon_days).withColumn(
        "month", month_of("timeid")
    )
