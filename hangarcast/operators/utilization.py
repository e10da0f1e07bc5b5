"""Daily aircraft utilization metrics from the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from hangarcast.domain import UTILIZATION_COLUMNS, KEY_COLUMNS


def select_daily_metrics(utilization: DataFrame) -> DataFrame:
    """Select the key columns and the metrics used by the models, without deduplicating."""
    return utilization.select(*KEY_COLUMNS, *UTILIZATION_COLUMNS)


def current_figures(utilization: DataFrame) -> DataFrame:
    """Return the most recently loaded row per aircraft-day, breaking ties by the highest metric values.

    Taking the maximum gives the same row regardless of how loads are ordered, batched or replayed.
    """
    latest = utilization.groupBy(*KEY_COLUMNS).agg(
        F.max(struct("loaded_at", *UTILIZATION_COLUMNS)).alias("latest")
    )
    return latest.select(
        *KEY_COLUMNS,
        *(f"latest.{name}" for name in (*UTILIZATION_COLUMNS, "loaded_at")),
    )


def known_aircraft(utilization: DataFrame) -> DataFrame:
    """Return the distinct aircraft in the utilization table, with `is_known` set to true."""
    return utilization.select("aircraftid").distinct().withColumn("is_known", lit(True))
