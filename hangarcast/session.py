"""Recommended Spark configuration for these jobs. The CLI applies it; pass it in when building your own session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

OPTIONS = {
    "spark.ui.enabled": "false",
    # Clean up checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tables partitioned by day have many partitions: list several per task, and write small ones in parallel.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


@contextmanager
def preferring(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `options` without overriding any that are already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
