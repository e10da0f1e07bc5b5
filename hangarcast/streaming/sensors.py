"""Streaming ingestion of sensor files and daily aggregation of their readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hangarcast.incremental.sensor_load import SensorLoader
from hangarcast.operators.sensor_days import add_totals, daily_totals
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import StoredTable
from hangarcast.streaming.micro_batches import AVAILABLE_NOW, Trigger, for_each_batch


def ingest_files(
    files: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the lines of each incoming file to the `SensorLoader` tables in `output_dir`."""
    return for_each_batch(
        files, output_dir, SensorLoader(files.sparkSession, output_dir).append, trigger
    )


def maintain_daily_means(
    readings: DataFrame,
    output_dir: str,
    period: Period = Period.DAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `output_dir/daily_means` with one current row per aircraft-day."""
    daily_means = StoredTable(
        readings.sparkSession, f"{output_dir}/daily_means", period.partitioning()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if daily_means.is_behind(batch_id):
            daily_means.merge(daily_totals(batch_df), add_totals, batch_id)

    return for_each_batch(
        readings.select("aircraftid", "date", "value", "landed_at"),
        output_dir,
        process_batch,
        trigger,
    )
