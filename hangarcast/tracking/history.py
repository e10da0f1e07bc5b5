"""Persistent run history and the training batches that write to it."""

import hashlib
import threading
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hangarcast.ml.families import FAMILIES, Family, Params
from hangarcast.ml.fitting import Objective
from hangarcast.sources.schemas import MODEL_RUNS
from hangarcast.sources.stored_table import Partitioning, StoredTable
from hangarcast.sources.tables import create_local_dataframe
from hangarcast.tracking import run_reports
from hangarcast.tracking.run_reports import FINAL, TUNING

RUNS = StructType(list(MODEL_RUNS)).add("loss", "double")

# Replaces the batch suffix in the name of the partition shared by active runs from multiple batches.
_POOLED = "pooled"


@dataclass(frozen=True)
class Run:
    """One row of the run history table."""

    run_id: str
    experiment: str
    batch_id: str
    parent_run_id: str | None
    run_name: str
    family: str | None
    seq: int
    started_at: datetime
    params: Params
    status: str = "running"
    area_under_pr: float | None = None
    area_under_roc: float | None = None
    best_model: bool = False
    loss: float | None = None

    def finished(
        self,
        area_under_pr: float | None = None,
        area_under_roc: float | None = None,
        loss: float | None = None,
    ) -> "Run":
        return replace(
            self,
            status="finished",
            area_under_pr=area_under_pr,
            area_under_roc=area_under_roc,
            loss=loss,
        )

    def failed(self) -> "Run":
        return replace(self, status="failed")

    def without_family(self) -> "Run":
        return replace(self, family=None)


class RunHistory:
    """Table of runs, partitioned by experiment. Writes are thread-safe within a single job.

    Each batch's active runs have their own partition, so closing them rewrites no other data. Imported
    active runs share a single partition, so reads don't have to list a directory for every interrupted
    batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = StoredTable(
            spark,
            path,
            Partitioning(
                "experiment_name", _partition_value(lit(_POOLED)), gather=False
            ),
        )
        self._writing = threading.Lock()

    def read(self, experiment: str | None = None) -> DataFrame:
        return self.read_with_losses(experiment).drop("loss")

    def read_with_losses(self, experiment: str | None = None) -> DataFrame:
        if not self.table.exists:
            return create_local_dataframe(self.spark, [], RUNS)
        partitions = sorted(self.table.partitions)
        return self.table.read(
            [
                name
                for name in partitions
                if experiment in (None, name.partition("-open-")[0])
            ]
        )

    def append(self, runs: DataFrame) -> None:
        """Append the runs whose IDs are not already stored, so replays are idempotent."""
        with self._writing:
            self.table.append(
                run_reports.with_loss(runs)
                .join(self.read(), "run_id", "left_anti")
                .select(*RUNS.names)
            )

    def record(self, *runs: Run) -> None:
        """Append runs from the current job in a single commit."""
        runs_df = create_local_dataframe(self.spark, map(asdict, runs), RUNS).coalesce(
            1
        )
        with self._writing:
            self.table.append(runs_df, into=_partition_value(md5("batch_id")))

    def close(self, experiment: str, batch_id: str) -> None:
        """Close a batch's active runs, marking top-level runs as finished and child runs as failed."""
        batch_partition, shared_partition = (
            f"{experiment}-open-{suffix}"
            for suffix in (hashlib.md5(batch_id.encode()).hexdigest(), _POOLED)
        )
        in_batch = col("batch_id").eqNullSafe(batch_id)
        new_status = (
            when(~in_batch, col("status"))
            .when(isnull("parent_run_id"), "finished")
            .otherwise("failed")
        )
        with self._writing:
            partitions = (
                [batch_partition]
                if self.table.read([shared_partition]).filter(in_batch).isEmpty()
                else [batch_partition, shared_partition]
            )
            self.table.replace(
                self.table.read(partitions).withColumn("status", new_status), partitions
            )

    def retag(self) -> None:
        """Set `best_model` on the best final run across all batches and clear it on every other run."""
        best_run = run_reports.best_final_run(self.read(FINAL)).select("run_id").first()
        is_best = col("run_id").eqNullSafe(
            None if best_run is None else best_run.run_id
        )
        with self._writing:
            candidate_partitions = explode(
                array(_partition_value(lit(_POOLED)), _partition_value(md5("batch_id")))
            )
            partition_rows = (
                self.read()
                .filter(col("best_model") != is_best)
                .select(candidate_partitions)
                .distinct()
                .collect()
            )
            if (
                stale_partitions := {row[0] for row in partition_rows}
                & self.table.partitions
            ):
                self.table.replace(
                    self.table.read(stale_partitions).withColumn("best_model", is_best),
                    stale_partitions,
                )


def _partition_value(batch_suffix: Column) -> Column:
    """Return a run's partition value: its experiment, plus `batch_suffix` while the run is active."""
    return concat_ws(
        "-",
        "experiment",
        when(col("status") == "running", concat(lit("open-"), batch_suffix)),
    )


class Search(NamedTuple):
    """State of one model family's hyperparameter search: its parent run and trial progress."""

    run_id: str | None = None
    finished_trials: int = 0
    last_trial: int = 0


class Batch:
    """One training invocation over `families`. `batch_id` defaults to a new ID that sorts after all existing ones.

    Its hyperparameter searches minimise `objective`, which defaults to negative PR AUC.
    """

    def __init__(
        self,
        history: RunHistory,
        batch_id: str | None = None,
        families: Mapping[str, Family] = FAMILIES,
        objective: Objective | None = None,
    ) -> None:
        self.history = history
        self.families = families
        self.objective = objective
        in_batch = col("batch_id").eqNullSafe(batch_id)
        self.predecessor, self._last_seq = (
            history.read()
            .agg(
                F.max(when(~in_batch, col("batch_id"))),
                zeroifnull(F.max(when(in_batch, col("seq")))),
            )
            .first()
        )
        self.batch_id = batch_id or max(
            f"{_utc_now():%Y%m%dT%H%M%S-%f}", f"{self.predecessor or ''}+"
        )

    def new_run(
        self,
        experiment: str,
        run_name: str,
        family: str | None = None,
        params: Params | None = None,
        parent_run_id: str | None = None,
    ) -> Run:
        """Create the next run in this batch without recording it."""
        self._last_seq += 1
        return Run(
            run_id=uuid.uuid4().hex,
            experiment=experiment,
            batch_id=self.batch_id,
            parent_run_id=parent_run_id,
            run_name=run_name,
            family=family,
            seq=self._last_seq,
            started_at=_utc_now(),
            params=dict(params or {}),
        )

    def runs(self, experiment: str | None = None) -> DataFrame:
        return self.history.read_with_losses(experiment).filter(
            col("batch_id") == self.batch_id
        )

    def trials(self) -> DataFrame:
        return run_reports.trials(self.runs(TUNING)).filter(
            col("family").isin(*self.families)
        )

    def finished_trials(self) -> DataFrame:
        return self.trials().filter(col("status") == "finished")

    def refits(self) -> DataFrame:
        return run_reports.refits(self.runs(FINAL))

    def best_params(self) -> dict[str, Params]:
        """Return the hyperparameters of each family's best finished trial."""
        trials = run_reports.with_loss(self.finished_trials())
        sort_key = struct(isnull("loss"), "loss", "seq", "run_id")
        return dict(trials.groupBy("family").agg(min_by("params", sort_key)).collect())

    def open_searches(self) -> dict[str, Search]:
        """Return each family's search state, recording a parent run for searches that haven't started."""
        is_trial = isnotnull("parent_run_id")
        trial_number = regexp_extract("run_name", r"_iteration_(\d+)\z", 1).try_cast(
            "int"
        )
        search_states = (
            self.runs(TUNING)
            .filter(col("family").isin(*self.families))
            .groupBy("family")
            .agg(
                F.min(when(col("run_name") == col("family"), col("run_id"))),
                count_if(is_trial & (col("status") == "finished")),
                greatest(F.max(trial_number), count_if(is_trial)),
            )
        )
        searches = dict.fromkeys(self.families, Search())
        searches |= {name: Search(*state) for name, *state in search_states.collect()}
        new_runs = [
            self.new_run(TUNING, name, name)
            for name, search in searches.items()
            if search.run_id is None
        ]
        if new_runs:
            self.history.record(*new_runs)
        return searches | {
            run.family: searches[run.family]._replace(run_id=run.run_id)
            for run in new_runs
        }

    def close_searches(self) -> None:
        """Mark the searches as finished, and any trials left running by an interrupted job as failed."""
        self.history.close(TUNING, self.batch_id)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
