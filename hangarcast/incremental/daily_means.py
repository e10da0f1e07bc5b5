"""Daily sensor means, updated incrementally from new, late-arriving and redelivered files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, try_divide, when, zeroifnull

from hangarcast.domain import KEY_COLUMNS
from hangarcast.operators.joins import lookup_join
from hangarcast.operators.sensor_days import add_totals, daily_totals
from hangarcast.parallel import run_concurrently
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import StoredTable
from hangarcast.sources.workspace import Scratch, stage_as_parquet

FILE_DAY_KEY = (*KEY_COLUMNS, "file_name")


class DailyMeanStore:
    """Stores daily means (`means`) and partial aggregates per file and day (`shares`).

    The partial aggregates allow a file's previous version to be retracted without rescanning old readings.
    They are committed after the means, so an update that fails between the two commits is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: Period = Period.MONTH
    ) -> None:
        self.means = StoredTable(spark, f"{path}/daily_means", period.partitioning())
        self.shares = StoredTable(spark, f"{path}/file_shares", period.partitioning())

    def start_from(self, readings: DataFrame) -> None:
        """Initialize the store from historical readings. Does nothing if both tables already exist."""
        if self.means.exists and self.shares.exists:
            return
        with Scratch(readings.sparkSession, "file-shares") as scratch:
            file_totals = scratch.stage(daily_totals(readings, FILE_DAY_KEY))
            means = add_totals(file_totals).select(
                *KEY_COLUMNS, "readings", "sensor_avg"
            )
            run_concurrently(
                readings.sparkSession,
                partial(self.means.replace, means),
                partial(self.shares.replace, file_totals),
            )

    def apply(self, incoming: DataFrame) -> DataFrame:
        """Merge the `incoming` readings, retracting earlier readings from the same files.

        Returns each aircraft-day that gained or lost a reading, with its count and mean before and after the update.
        """
        with Scratch(incoming.sparkSession, "changed-shares") as scratch:
            added = scratch.stage(daily_totals(incoming, FILE_DAY_KEY))
            retracted = scratch.stage(
                lookup_join(self.shares.read(), added, ["file_name"], "left_semi")
            )
            retraction_partitions = self.shares.partitions_of(retracted)
            affected_partitions = retraction_partitions | self.shares.partitions_of(
                added
            )

            def read_unchanged(partitions: set[str]) -> DataFrame:
                return lookup_join(
                    self.shares.read(partitions), retracted, ["file_name"], "left_anti"
                )

            days = scratch.stage(
                _aggregate_before_and_after(
                    read_unchanged(affected_partitions), retracted, added
                )
            )
            self.means.replace(
                days.filter(col("readings") > 0).select(
                    *KEY_COLUMNS, "readings", "sensor_avg"
                ),
                affected_partitions,
            )
            self.shares.replace(
                added.unionByName(read_unchanged(retraction_partitions)),
                retraction_partitions,
            )
            return stage_as_parquet(
                days.filter("is_changed").drop("is_changed"), "changed-days"
            )


def _aggregate_before_and_after(
    unchanged: DataFrame, retracted: DataFrame, added: DataFrame
) -> DataFrame:
    def with_inclusion_flags(
        file_totals: DataFrame, before: bool, after: bool
    ) -> DataFrame:
        return file_totals.withColumns(
            {"counts_before": lit(before), "counts": lit(after)}
        )

    agg_exprs = [bool_or(col("counts_before") != col("counts")).alias("is_changed")]
    for suffix in ("_before", ""):
        reading_count, value_sum, value_count = (
            F.sum(when(col(f"counts{suffix}"), col(name)))
            for name in ("readings", "value_sum", "value_count")
        )
        agg_exprs.append(zeroifnull(reading_count).alias(f"readings{suffix}"))
        agg_exprs.append(
            try_divide(value_sum, value_count).alias(f"sensor_avg{suffix}")
        )
    return (
        with_inclusion_flags(unchanged, before=True, after=True)
        .unionByName(with_inclusion_flags(retracted, before=True, after=False))
        .unionByName(with_inclusion_flags(added, before=False, after=True))
        .groupBy(*KEY_COLUMNS)
        .agg(*agg_exprs)
    )
