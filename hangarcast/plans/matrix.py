"""Jobs that build, refresh and backfill the labelled aircraft-day training matrix."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hangarcast.domain import DEFAULT_TARGET, KEY_COLUMNS, Target
from hangarcast.incremental.backfill import MONTHS_PER_SCAN, backfill_matrix
from hangarcast.incremental.matrix import MatrixStore
from hangarcast.operators.joins import lookup_join
from hangarcast.operators.label_checks import monthly_label_balance
from hangarcast.operators.matrix import (
    build_matrix,
    build_matrix_all_events,
    build_censored_matrix,
    feature_rows,
)
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import write_table
from hangarcast.sources.tables import FleetTables
from hangarcast.sources.workspace import output_folder, stage_as_parquet

# Default cut-off for the initial build of an incrementally refreshed matrix.
FIRST_CUT_OFF = datetime(2024, 5, 1)


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
) -> DataFrame:
    """Write daily utilization and sensor means, labelled 1 if an interruption follows within the horizon."""
    matrix = build_matrix(*FleetTables(spark, data_dir).matrix_sources, target)
    return write_table(matrix, output_folder(spark, output, "matrix"))


def unlabelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily utilization to daily sensor means to produce the unlabelled feature rows."""
    tables = FleetTables(spark, data_dir)
    return feature_rows(tables.readings, tables.utilization)


def training_matrix_all_events(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Label the matrix using all interruptions, including those on days without sensor or utilization data."""
    return build_matrix_all_events(*FleetTables(spark, data_dir).matrix_sources, target)


def training_matrix_settled(
    spark: SparkSession, data_dir: str, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Build the matrix with null labels for right-censored rows, so they are not treated as negatives.

    A row is censored if the aircraft's data ends before its horizon does and no interruption was observed.
    """
    return build_censored_matrix(*FleetTables(spark, data_dir).matrix_sources, target)


def matrix_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    period: Period = Period.DAY,
    first_cut_off: datetime = FIRST_CUT_OFF,
) -> DataFrame:
    """Refresh the matrix with rows that arrived since its cut-off and return current and previous values.

    If the folder has no matrix, it is first initialized from the rows that arrived before `first_cut_off`.
    """
    sources = FleetTables(spark, data_dir).matrix_sources
    store = MatrixStore(
        spark, output_folder(spark, output, "refreshed-matrix"), target, period
    )
    store.refresh(*sources, first_cut_off)
    before_df = store.matrix.read().select(
        *KEY_COLUMNS, *(col(c).alias(f"{c}_before") for c in ("sensor_avg", "label"))
    )
    before_df = stage_as_parquet(before_df.distinct(), "matrix-before")
    store.refresh(*sources)
    return lookup_join(store.matrix.read(), before_df, KEY_COLUMNS, "left")


def matrix_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = DEFAULT_TARGET,
    rebuild: Sequence[date] = (),
    months_per_scan: int = MONTHS_PER_SCAN,
) -> DataFrame:
    """Backfill the stored matrix's missing months and return the row count and label balance for every month."""
    sources = FleetTables(spark, data_dir).matrix_sources
    folder = output_folder(spark, output, "monthly-matrix")
    return monthly_label_balance(
        backfill_matrix(*sources, folder, target, rebuild, months_per_scan).read()
    )
