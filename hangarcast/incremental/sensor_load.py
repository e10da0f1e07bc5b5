"""Load sensor files into a readings table and quarantine malformed lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from hangarcast.operators.sensor_lines import parse_readings, get_rejected_lines
from hangarcast.parallel import run_concurrently
from hangarcast.sources.stored_table import Position, StoredTable


class SensorLoader:
    """Routes each data line of a sensor file to exactly one table, `readings` or `quarantine`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.readings = StoredTable(spark, f"{path}/readings")
        self.quarantine = StoredTable(spark, f"{path}/quarantine")

    def replace(self, files: DataFrame) -> None:
        """Overwrite both tables with the lines from `files`."""
        run_concurrently(
            self.spark,
            *(partial(table.replace, df) for table, df in self._divide(files)),
        )

    def append(self, files: DataFrame, position: Position) -> None:
        """Append the lines from `files`, skipping any table that has already reached `position`."""
        pending_writes = [
            (table, df)
            for table, df in self._divide(files)
            if table.is_behind(position)
        ]
        run_concurrently(
            self.spark,
            *(partial(table.append, df, position) for table, df in pending_writes),
        )

    def _divide(self, files: DataFrame) -> list[tuple[StoredTable, DataFrame]]:
        return [
            (self.readings, parse_readings(files)),
            (self.quarantine, get_rejected_lines(files)),
        ]

    def summary(self) -> DataFrame:
        """Summarize the loaded readings and rejected lines per aircraft."""
        rejected = self.quarantine.read().select("aircraftid", "file_name", "reason")
        return (
            self.readings.read()
            .unionByName(rejected, allowMissingColumns=True)
            .groupBy("aircraftid")
            .agg(
                count_distinct("file_name").alias("files"),
                count("date").alias("readings"),
                count("reason").alias("rejected_lines"),
                F.min("date").alias("first_reading"),
                F.max("date").alias("last_reading"),
                avg("value").alias("sensor_avg"),
            )
        )
