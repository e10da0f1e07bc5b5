"""Checkpointing and staging of intermediate results on shared storage that survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from hangarcast.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="hangarcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return `output` if set, otherwise a unique path under the shared directory."""
    return new_folder(spark, purpose) if output is None else str(output)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so all downstream actions see the same data."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Like `checkpoint_rows`, but write Parquet to enable column pruning, partition pruning and size statistics."""
    return _written(rows, new_folder(rows.sparkSession, purpose), partition_by)


def _written(rows: DataFrame, path: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Write `rows` as Parquet and read them back, letting Spark clean up shuffle files that are no longer needed."""
    spark = rows.sparkSession
    cleanup_was_enabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.partitionBy(*partition_by).parquet(path)
    finally:
        if not cleanup_was_enabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


class Scratch:
    """Temporary directory for the intermediate tables of a single job step.

    The directory is deleted when the `with` block exits, so write any data needed afterwards elsewhere first.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._name = f"{purpose}-{uuid.uuid4().hex}"
        self._shared = FileSystem(spark, shared_folder(spark))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._shared.remove(self._name)

    def stage(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Like `stage_as_parquet`, but the result is only valid inside the `with` block."""
        return _written(
            rows, f"{self._shared.root}/{self._name}/{uuid.uuid4().hex}", partition_by
        )
