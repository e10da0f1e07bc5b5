"""Plain Parquet tables with a commit log for safe updates.

Overwriting a directory deletes the old data before the new data exists, and a job can't overwrite its own input. Each
write therefore goes to `_staged` and is committed by an entry in `_commits` before its files are swapped into place.
If the swap is interrupted, it is completed the next time the table is accessed.

Replaced files are deleted if the same `StoredTable` instance wrote them. Files from previous runs are archived in
`_retired`, which readers ignore. Concurrent writers are not supported.
"""

import json
import threading
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hangarcast.session import preferring
from hangarcast.sources.filesystem import FileSystem
from hangarcast.sources.workspace import Scratch

# High-water mark of a table's processed input: a micro-batch ID, a batch name, or a cutoff timestamp per source.
Position = int | str | dict[str, str] | None

# One open writer per output partition lets a task skip sorting. Above this limit, it sorts the remaining rows.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class Partitioning(NamedTuple):
    """Hive-style `name=value` partitioning. `name` must not collide with an existing column.

    If `gather` is set, rows are rebalanced before writing to reduce the number of files per partition.
    """

    name: str
    value: Column
    gather: bool = True


class _Commit(NamedTuple):
    number: int = 0
    schema: dict | None = None
    folders: dict[str, str | None] = {}
    position: Position = None
    definition: str = ""
    staging: str = ""
    replaced: list[str] = []


class StoredTable:
    """A Parquet table at `path` that is updated through atomic commits.

    Writers specify the `partitioning` and pass any settings the data depends on as `built_for`. Changing either
    requires a full overwrite, so data written with different settings is never mixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        built_for: object = None,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partitioning = partitioning
        self._definition = (
            f"partitioning={partitioning and partitioning.name}, built_for={built_for}"
        )
        self._files = FileSystem(spark, self.path)
        self._last_seen = _Commit()
        self._written = set()
        self._publishing = threading.Lock()

    @property
    def exists(self) -> bool:
        return self._latest().number > 0

    @property
    def position(self) -> Position:
        """The input position of the latest write, committed atomically with the data."""
        return self._latest().position

    @property
    def partitions(self) -> set[str]:
        """The partitions written so far, including empty ones."""
        return set(self._latest().folders)

    def check_definition(self) -> None:
        """Raise `ValueError` if the existing table was written with different settings."""
        commit = self._latest()
        if commit.number > 0 and commit.definition != self._definition:
            raise ValueError(
                f"{self.path} has {commit.definition} and can't be updated with {self._definition}"
            )

    def is_behind(self, position: Position) -> bool:
        """Return whether any input up to `position` is uncommitted. False when committed input is replayed."""
        self.check_definition()
        if isinstance(committed := self.position, dict):
            return any(committed[source] < position[source] for source in position)
        return committed is None or committed < position

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is valid until its files are replaced."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        folders = map(
            commit.folders.get, commit.folders if partitions is None else partitions
        )
        paths = [
            f"{self.path}/{folder or 'part-*'}"
            for folder in folders
            if folder is not None
        ]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of `df`. Assumes low cardinality, such as calendar dates."""
        return {
            row[0]
            for row in df.select(self.partitioning.value.cast("string"))
            .distinct()
            .collect()
        }

    def append(
        self, df: DataFrame, position: Position = None, into: Column | None = None
    ) -> "StoredTable":
        return self.replace(df, partitions=(), position=position, into=into)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        position: Position = None,
        into: Column | None = None,
    ) -> "StoredTable":
        """Overwrite the whole table or the given partitions with `df`. Rows for other partitions are appended.

        If set, `into` overrides the table's partition expression for this write.
        """
        previous = self._latest()
        staging = f"_staged/{uuid.uuid4().hex}"
        if partitions is not None:
            self.check_definition()
        old_dirs = map(
            previous.folders.get, previous.folders if partitions is None else partitions
        )
        old_files = [
            file
            for folder in old_dirs
            if folder is not None
            for file in self._files.glob(f"{folder}part-*")
        ]
        folders = (
            {} if partitions is None else previous.folders | dict.fromkeys(partitions)
        )
        folders |= self._write(df, staging, into)
        version = previous.number + 1
        schema = df.schema.jsonValue()
        commit = _Commit(
            version, schema, folders, position, self._definition, staging, old_files
        )
        self._files.publish_text(
            self._commit_path(version), json.dumps(commit._asdict())
        )
        self._latest()
        return self

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        position: Position = None,
    ) -> "StoredTable":
        """Upsert `df`. `combine` reduces the new and existing rows of the affected partitions to one row per key."""
        if not self.exists:
            return self.replace(combine(df), position=position)
        with Scratch(self.spark, "merged-rows") as scratch:
            df = scratch.stage(df)
            affected_partitions = self.partitions_of(df)
            return self.replace(
                combine(self.read(affected_partitions).unionByName(df)),
                affected_partitions,
                position,
            )

    def compact(self) -> "StoredTable":
        """Compact the small files left by appends, preserving the data and position."""
        return self.replace(self.read(), self.partitions, self.position)

    def _write(
        self, df: DataFrame, staging: str, into: Column | None
    ) -> dict[str, str]:
        """Write `df` to `staging` and return a mapping from each non-empty partition to its directory."""
        cols, rebalance = [], True
        if self.partitioning is not None:
            partition_col, partition_expr, rebalance = self.partitioning
            df, cols = df.withColumn(
                partition_col, partition_expr if into is None else into
            ), [partition_col]
            df = df.hint("rebalance", partition_col) if rebalance else df
        with preferring(df.sparkSession, {} if rebalance else _UNSORTED_WRITES):
            df.write.partitionBy(*cols).parquet(f"{self.path}/{staging}")
        files = [
            file.removeprefix(f"{staging}/")
            for file in self._files.glob(f"{staging}/{'*/' * len(cols)}part-*")
        ]
        self._written |= {staging, *files}
        folders = {file.rpartition("part-")[0] for file in files}
        return {folder.partition("=")[2].rstrip("/"): folder for folder in folders}

    def _latest(self) -> _Commit:
        """Return the latest commit, first completing its file swap if one is pending.

        Commit numbers are contiguous, so an exponential search finds the latest without a directory listing.
        """
        with self._publishing:
            version, step = self._last_seen.number, 1
            while step:
                found = self._files.exists(self._commit_path(version + step))
                version, step = (
                    (version + step, step * 2) if found else (version, step // 2)
                )
            if version != self._last_seen.number:
                commit = _Commit(
                    **json.loads(self._files.read_text(self._commit_path(version)))
                )
                if self._files.exists(commit.staging):
                    self._retire(*commit.replaced)
                    self._files.move_contents(commit.staging, ".")
                    self._retire(commit.staging)
                self._last_seen = commit
            return self._last_seen

    def _retire(self, *paths: str) -> None:
        for path in paths:
            if path in self._written:
                self._written.remove(path)
                self._files.remove(path)
            else:
                self._files.move(path, f"_retired/{path}")

    def _commit_path(self, version: int) -> str:
        return f"_commits/{version:06d}.json"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    return StoredTable(df.sparkSession, path).replace(df).read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read `path` as a `StoredTable`, falling back to plain Parquet if it has no commits."""
    table = StoredTable(spark, path)
    return table.read() if table.exists else spark.read.parquet(str(path))
