"""Streaming jobs that process all available files in the fleet tables and then stop.

Rerunning a job with the same `output` processes only the files added since the last run. To run a job
continuously, start it from `hangarcast.streaming` with a custom trigger.
"""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import DEFAULT_TARGET, KEY_COLUMNS, Target
from hangarcast.incremental.sensor_load import SensorLoader
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import StoredTable
from hangarcast.sources.tables import FleetStreams, FleetTables
from hangarcast.sources.workspace import output_folder
from hangarcast.streaming import alerts, classification, labels, sensors
from hangarcast.tracking.store import model_in_use


def stream_sensor_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each landed file exactly once, quarantine invalid lines, and return a per-aircraft summary."""
    out_dir = output_folder(spark, output, "sensor-ingest")
    sensors.ingest_files(
        FleetStreams(spark, data_dir).files, out_dir
    ).awaitTermination()
    return SensorLoader(spark, out_dir).summary()


def stream_daily_sensor_mean(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = Period.DAY,
) -> DataFrame:
    """Incrementally update each aircraft's daily sensor mean, with no cutoff for late-arriving readings."""
    out_dir = output_folder(spark, output, "streamed-means")
    sensors.maintain_daily_means(
        FleetStreams(spark, data_dir).readings, out_dir, period
    ).awaitTermination()
    means_df = StoredTable(spark, f"{out_dir}/daily_means").read()
    return means_df.select(*KEY_COLUMNS, "readings", "sensor_avg", "last_landed_at")


def stream_interruption_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    period: Period = Period.DAY,
) -> DataFrame:
    """Emit each aircraft-day with an interruption exactly once, despite late and duplicate reports."""
    out_dir = output_folder(spark, output, "streamed-event-days")
    interruptions_df = FleetStreams(spark, data_dir).interruptions
    labels.append_new_event_days(
        interruptions_df, out_dir, target, period
    ).awaitTermination()
    return StoredTable(spark, f"{out_dir}/event_days").read()


def stream_training_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    period: Period = Period.DAY,
) -> DataFrame:
    """Maintain the labelled training matrix from three streams, updating means and labels as late data arrives."""
    out_dir = output_folder(spark, output, "streamed-matrix")
    labels.maintain_matrix(
        *FleetStreams(spark, data_dir).matrix_sources, out_dir, target, period
    ).awaitTermination()
    return StoredTable(spark, f"{out_dir}/matrix").read()


def stream_runtime_classify(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
    period: Period = Period.DAY,
) -> DataFrame:
    """Classify aircraft-days with the best saved model, rescoring a day as more of its flight files arrive."""
    out_dir = output_folder(spark, output, "streamed-predictions")
    tables = FleetTables(spark, data_dir)
    files_df = FleetStreams(spark, data_dir).files
    model = model_in_use(tables, store)
    classification.maintain_predictions(
        files_df, tables.utilization, model, out_dir, period
    ).awaitTermination()
    return StoredTable(spark, f"{out_dir}/predictions").read()


def stream_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap_days: int = 7,
    period: Period = Period.DAY,
) -> DataFrame:
    """Sessionize each aircraft's daily alerts into episodes, so planners open only one case per episode."""
    out_dir = output_folder(spark, output, "alert-episodes")
    alerts.maintain_episodes(
        FleetStreams(spark, data_dir).predictions, out_dir, gap_days, period
    ).awaitTermination()
    return StoredTable(spark, f"{out_dir}/episodes").read()


def stream_alert_confirmations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    period: Period = Period.DAY,
) -> DataFrame:
    """Join alerts to interruption reports, regardless of arrival order, to identify confirmed alerts."""
    out_dir = output_folder(spark, output, "alert-confirmations")
    inputs = FleetStreams(spark, data_dir)
    alerts.maintain_confirmations(
        inputs.predictions, inputs.interruptions, out_dir, target, period
    ).awaitTermination()
    return StoredTable(spark, f"{out_dir}/confirmations").read()
