"""Archive of all sensor readings, where a redelivered file replaces its previous version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from hangarcast.operators.joins import lookup_join
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import StoredTable
from hangarcast.sources.workspace import Scratch, stage_as_parquet


class SensorArchive:
    """Sensor readings partitioned by landing time, so that new files go to the latest partitions."""

    def __init__(
        self, spark: SparkSession, path: str, period: Period = Period.MONTH
    ) -> None:
        # Readings arrive clustered by landing time, and the volume is too large to shuffle just to optimize file sizes.
        self.table = StoredTable(
            spark, path, period.partitioning("landed_at", gather=False)
        )

    def merge(self, incoming: DataFrame, initial: DataFrame) -> DataFrame:
        """Upsert the `incoming` readings in a single commit, replacing all existing rows with the same file name.

        A new archive is seeded from `initial`. Later merges rewrite only the partitions that gain or
        lose rows. Returns one row per incoming file, with an `outcome` of `replaced` or `inserted`.
        """
        with Scratch(incoming.sparkSession, "delivery") as scratch:
            incoming = scratch.stage(incoming)
            # Staging gives Spark size statistics, so it broadcasts the file names only if they are small enough.
            file_names = scratch.stage(incoming.select("file_name").distinct())
            existing = self.table.read() if self.table.exists else initial
            replaced = scratch.stage(
                existing.select("file_name", "landed_at")
                .distinct()
                .join(file_names, "file_name")
            )

            partitions = None
            if self.table.exists:
                partitions = self.table.partitions_of(
                    replaced.select("landed_at").union(incoming.select("landed_at"))
                )
                existing = self.table.read(partitions)
            unchanged = lookup_join(existing, replaced, ["file_name"], "left_anti")
            self.table.replace(incoming.unionByName(unchanged), partitions)

            outcomes = replaced.select(
                "file_name", lit("replaced").alias("outcome")
            ).distinct()
            return stage_as_parquet(
                file_names.join(outcomes, "file_name", "left").fillna(
                    "inserted", ["outcome"]
                ),
                "outcomes",
            )

    def summary(self, outcomes: DataFrame) -> DataFrame:
        """Return one summary row per archived file. Files missing from `outcomes` are marked `kept`."""
        file_stats = (
            self.table.read()
            .groupBy("file_name")
            .agg(
                count("*").alias("readings"),
                avg("value").alias("sensor_avg"),
                F.max("landed_at").alias("landed_at"),
            )
        )
        return (
            file_stats.join(outcomes, "file_name", "left")
            .fillna("kept", ["outcome"])
            .select("file_name", "outcome", "readings", "sensor_avg", "landed_at")
        )
