"""Incremental feature matrix that handles late-arriving readings, utilization metrics and interruptions."""

from collections.abc import Callable
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hangarcast.domain import DEFAULT_TARGET, Target
from hangarcast.functions.calendar import in_time_range
from hangarcast.incremental.increments import just_after
from hangarcast.operators.events import explode_day_offsets
from hangarcast.operators.matrix import (
    aggregate_entries,
    label_matrix_days,
    build_summary_entries,
    join_utilization,
)
from hangarcast.operators.utilization import select_daily_metrics
from hangarcast.parallel import run_concurrently
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import Position, StoredTable
from hangarcast.sources.workspace import Scratch


class MatrixStore:
    """Stores the feature `matrix` and its inputs: the daily summary (`ledger`) and utilization metrics (`figures`).

    Each increment is merged into the daily summary, so old readings are never rescanned, and only partitions
    within the label horizon of a changed day are rebuilt. Each table tracks its own position, so after a
    failure it processes exactly the data it is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        target: Target = DEFAULT_TARGET,
        period: Period = Period.DAY,
    ) -> None:
        self.spark = spark
        self.target = target
        self.period = period
        self.ledger = StoredTable(
            spark, f"{path}/ledger", period.partitioning(), target
        )
        # Utilization metrics are append-only, so coarse partitions cause no extra rewrites.
        self.figures = StoredTable(
            spark, f"{path}/figures", Period.MONTH.partitioning()
        )
        self.matrix = StoredTable(
            spark, f"{path}/matrix", period.partitioning(), target
        )

    def refresh(
        self,
        readings: DataFrame,
        utilization: DataFrame,
        interruptions: DataFrame,
        cutoff: datetime | None = None,
    ) -> None:
        """Ingest the rows that arrived since the last refresh and, if given, before `cutoff`.

        Each source has its own high watermark, which never advances beyond its latest row, so a lagging source
        loses no data. Within a source, rows must become visible in arrival-time order.
        """
        sources = {
            "landed_at": readings,
            "loaded_at": utilization,
            "recorded_at": interruptions,
        }
        end_times = run_concurrently(
            self.spark,
            *(partial(just_after, df.select(column)) for column, df in sources.items()),
        )
        position = {
            column: min(end or datetime.min, cutoff or datetime.max).isoformat(
                timespec="microseconds"
            )
            for column, end in zip(sources, end_times)
        }
        for committed_position in filter(
            None, (self.ledger.position, self.figures.position)
        ):
            position = {
                column: max(position[column], committed_position[column])
                for column in sources
            }

        def get_new_rows(column: str, since: Position) -> DataFrame:
            start = None if since is None else datetime.fromisoformat(since[column])
            return sources[column].filter(
                in_time_range(column, start, datetime.fromisoformat(position[column]))
            )

        self.advance(
            position,
            lambda since: build_summary_entries(
                *(get_new_rows(column, since) for column in sources), self.target
            ),
        )

    def advance(
        self, position: Position, get_entries_since: Callable[[Position], DataFrame]
    ) -> None:
        """Advance all three tables to `position`.

        `get_entries_since` returns the daily summary entries between an earlier position and `position`.
        """
        if not self.matrix.is_behind(position):
            return
        # The daily summary and the matrix are at the same position unless a run failed between their commits.
        start_positions = [self.ledger.position, self.matrix.position]

        @cache
        def get_changed_days(start_index: int) -> DataFrame:
            return scratch.stage(
                aggregate_entries(get_entries_since(start_positions[start_index]))
            )

        def update_daily_summary() -> None:
            if not self.ledger.exists:
                self.ledger.replace(
                    aggregate_entries(get_entries_since(None)), position=position
                )
            elif self.ledger.is_behind(position):
                affected_partitions = self.ledger.partitions_of(get_changed_days(0))
                merged = aggregate_entries(
                    self.ledger.read(affected_partitions).unionByName(
                        get_changed_days(0)
                    )
                )
                self.ledger.replace(merged, affected_partitions, position)

        def update_utilization() -> None:
            if self.figures.is_behind(position):
                entries = get_entries_since(self.figures.position)
                self.figures.append(
                    select_daily_metrics(entries.filter(col("figure_rows") > 0)),
                    position,
                )

        with Scratch(self.spark, "changed-days") as scratch:
            run_concurrently(self.spark, update_daily_summary, update_utilization)
            self._relabel(
                (
                    get_changed_days(start_positions.index(start_positions[1]))
                    if self.matrix.exists
                    else None
                ),
                position,
            )

    def _relabel(self, changes: DataFrame | None, position: Position) -> None:
        """Rebuild the partitions whose rows or labels `changes` can affect, or all partitions if it is None."""
        horizon = self.target.horizon_days
        stale_partitions = None
        input_partitions = None
        if changes is None:
            utilization = self.figures.read()
        else:
            stale_partitions = self.matrix.partitions_of(
                explode_day_offsets(changes.select("timeid"), -horizon, 0)
            )
            input_partitions = self.period.extended(stale_partitions, horizon)
            is_stale = self.matrix.partitioning.value.isin(
                *map(date.fromisoformat, stale_partitions)
            )
            utilization = self.figures.read(
                self.period.months(stale_partitions)
            ).filter(is_stale)
        self.matrix.replace(
            join_utilization(
                label_matrix_days(self.ledger.read(input_partitions), horizon),
                utilization,
            ),
            stale_partitions,
            position,
        )
