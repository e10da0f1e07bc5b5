"""Batch and streaming readers for a directory of fleet Parquet tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hangarcast.sources import schemas

# Cap the micro-batch size to limit reprocessing if a job restarts while catching up on a backlog.
DEFAULT_STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}


@dataclass(frozen=True)
class FleetTables:
    """Batch reader for the tables under `data_dir`, each a file or directory named `<name>.parquet`."""

    spark: SparkSession
    data_dir: str

    @property
    def readings(self) -> DataFrame:
        return self._open("sensor_readings", schemas.SENSOR_READINGS)

    @property
    def files(self) -> DataFrame:
        return self._open("sensor_files", schemas.SENSOR_FILES)

    @property
    def utilization(self) -> DataFrame:
        return self._open("aircraft_utilization", schemas.AIRCRAFT_UTILIZATION)

    @property
    def interruptions(self) -> DataFrame:
        return self._open("operation_interruption", schemas.OPERATION_INTERRUPTION)

    @property
    def runs(self) -> DataFrame:
        return self._open("model_runs", schemas.MODEL_RUNS)

    @property
    def models(self) -> DataFrame:
        return self._open("saved_models", schemas.SAVED_MODELS)

    @property
    def predictions(self) -> DataFrame:
        return self._open("prediction_log", schemas.PREDICTION_LOG)

    @property
    def matrix_sources(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Readings, utilization and interruptions, in the argument order the matrix builders expect."""
        return self.readings, self.utilization, self.interruptions

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _open(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))


@dataclass(frozen=True)
class FleetStreams(FleetTables):
    """Streaming reader for the fleet tables that picks up Parquet files as they are added."""

    options: Mapping[str, str] | None = None

    def _open(self, name: str, schema: StructType) -> DataFrame:
        # The file source requires a plain path to be a directory; a glob pattern can also match a single file.
        return (
            file_stream_reader(self.spark, self.options)
            .schema(schema)
            .parquet(self.path("{" + name + "}"))
        )


def file_stream_reader(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files over a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d").options(
        **(options or DEFAULT_STREAM_OPTIONS)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. runs or fitted weights) via Arrow, so no Python worker is needed."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
