"""Ingestion jobs and data quality checks for sensor files and nightly loads."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import UTILIZATION_COLUMNS, KEY_COLUMNS
from hangarcast.incremental.archive import SensorArchive
from hangarcast.incremental.daily_means import DailyMeanStore
from hangarcast.incremental.increments import split_by_time
from hangarcast.incremental.sensor_load import SensorLoader
from hangarcast.operators.file_checks import audit_files, infer_column_types
from hangarcast.operators.sensor_days import daily_means
from hangarcast.operators.sensor_lines import parse_readings
from hangarcast.operators.source_quality import quality_report
from hangarcast.operators.utilization import current_figures
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import StoredTable
from hangarcast.sources.tables import FleetTables
from hangarcast.sources.workspace import output_folder


def sensor_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each header layout, with value counts per type to identify type conflicts."""
    return infer_column_types(FleetTables(spark, data_dir).files)


def sensor_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the name, header and content of every landed file."""
    tables = FleetTables(spark, data_dir)
    return audit_files(tables.files, tables.utilization)


def sensor_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the landed files and return the quarantined lines with their location and rejection reason."""
    loader = SensorLoader(spark, output_folder(spark, output, "sensor-load"))
    loader.replace(FleetTables(spark, data_dir).files)
    return loader.quarantine.read().drop("aircraftid")


def sensor_archive_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = Period.MONTH,
) -> DataFrame:
    """Merge the landed files into the sensor archive and return the merge outcome for each archived file."""
    tables = FleetTables(spark, data_dir)
    archive = SensorArchive(
        spark, output_folder(spark, output, "sensor-archive"), period
    )
    return archive.summary(
        archive.merge(parse_readings(tables.files), initial=tables.readings)
    )


def utilization_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = Period.MONTH,
    increments: int = 2,
) -> DataFrame:
    """Upsert the nightly loads in incremental commits, keeping the latest row per aircraft-day."""
    utilization = FleetTables(spark, data_dir).utilization.select(
        *KEY_COLUMNS, *UTILIZATION_COLUMNS, "loaded_at"
    )
    target_table = StoredTable(
        spark, output_folder(spark, output, "current-figures"), period.partitioning()
    )
    for increment in split_by_time(utilization, "loaded_at", increments):
        target_table.merge(increment, current_figures)
    return target_table.read()


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pre-build quality checks, counting source rows that training would drop, duplicate or reject."""
    tables = FleetTables(spark, data_dir)
    return quality_report(tables.readings, tables.utilization, tables.interruptions)


def daily_sensor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sensor reading per aircraft-day."""
    return daily_means(FleetTables(spark, data_dir).readings)


def daily_sensor_mean_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = Period.MONTH,
) -> DataFrame:
    """Upsert the daily means from the landed files and return the affected aircraft-days."""
    tables = FleetTables(spark, data_dir)
    store = DailyMeanStore(spark, output_folder(spark, output, "daily-means"), period)
    store.start_from(tables.readings)
    return store.apply(parse_readings(tables.files))
