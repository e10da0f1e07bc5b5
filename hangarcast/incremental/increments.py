"""Helpers for splitting a backlog into increments that are committed sequentially."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.functions.calendar import in_time_range


def split_by_time(df: DataFrame, time_column: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into equal, disjoint time ranges covering all rows, oldest first. `time_column` must be non-null."""
    earliest, latest = df.agg(F.min(time_column), F.max(time_column)).first()
    if earliest is None:
        return [df]
    bounds = [
        earliest + (latest - earliest) * i / num_splits for i in range(1, num_splits)
    ]
    return [
        df.filter(in_time_range(time_column, start, end))
        for start, end in zip([None, *bounds], [*bounds, None])
    ]


def just_after(times: DataFrame) -> datetime | None:
    """Return the smallest exclusive upper bound of a single-column timestamp DataFrame, or None if it is empty."""
    latest = times.agg(F.max(times.columns[0])).first()[0]
    return None if latest is None else latest + timedelta(microseconds=1)
