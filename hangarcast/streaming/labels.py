"""Streaming jobs that maintain the interruption event days and the labelled feature matrix."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hangarcast.domain import DEFAULT_TARGET, KEY_COLUMNS, Target
from hangarcast.incremental.matrix import MatrixStore
from hangarcast.operators.events import event_days, filter_by_subsystem
from hangarcast.operators.matrix import build_summary_entries
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import StoredTable
from hangarcast.sources.workspace import Scratch
from hangarcast.streaming.micro_batches import AVAILABLE_NOW, Trigger, for_each_batch


def append_new_event_days(
    interruptions: DataFrame,
    output_dir: str,
    target: Target = DEFAULT_TARGET,
    period: Period = Period.DAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each event day to `output_dir/event_days` exactly once, when it is first reported."""
    table = StoredTable(
        interruptions.sparkSession,
        f"{output_dir}/event_days",
        period.partitioning(),
        target.subsystem,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.is_behind(batch_id):
            return
        days = event_days(batch_df, target)
        with Scratch(table.spark, "event-days") as scratch:
            if table.exists:
                days = scratch.stage(days)
                days = days.join(
                    table.read(table.partitions_of(days)),
                    list(KEY_COLUMNS),
                    "left_anti",
                )
            table.append(days, batch_id)

    events = filter_by_subsystem(interruptions, target.subsystem).select(
        "aircraftregistration", "starttime", "subsystem"
    )
    return for_each_batch(events, output_dir, process_batch, trigger)


def maintain_matrix(
    readings: DataFrame,
    utilization: DataFrame,
    interruptions: DataFrame,
    output_dir: str,
    target: Target = DEFAULT_TARGET,
    period: Period = Period.DAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `output_dir/matrix` over all data received, regardless of arrival order across streams.

    The three streams are unioned into one query, so they share a checkpoint and a single writer.
    """
    store = MatrixStore(readings.sparkSession, output_dir, target, period)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.advance(batch_id, lambda _since: batch_df)

    return for_each_batch(
        build_summary_entries(readings, utilization, interruptions, target),
        output_dir,
        process_batch,
        trigger,
    )
