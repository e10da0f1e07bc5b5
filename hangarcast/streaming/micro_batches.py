"""Helpers for starting streaming queries that store their checkpoint alongside their output."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

Trigger = Mapping[str, Any]

AVAILABLE_NOW: Trigger = {"availableNow": True}


def stream_writer(
    stream: DataFrame, output_dir: str, trigger: Trigger
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).trigger(**trigger)


def for_each_batch(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with each micro-batch and its batch ID."""
    return (
        stream_writer(stream, output_dir, trigger).foreachBatch(process_batch).start()
    )
