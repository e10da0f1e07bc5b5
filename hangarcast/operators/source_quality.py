"""Data quality checks that count the source rows a build would drop, duplicate or reject."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from hangarcast.domain import UTILIZATION_COLUMNS, KEY_COLUMNS
from hangarcast.operators.joins import union_all
from hangarcast.operators.utilization import known_aircraft

HOURS_PER_DAY = 24

# Deduplicating this many distinct keys takes about 100 MB of memory per task.
ROWS_PER_TASK = 500_000
# Number of hash buckets in which rows are counted to detect hot keys.
BUCKETS = 1024


def quality_report(
    readings: DataFrame, utilization: DataFrame, interruptions: DataFrame
) -> DataFrame:
    """Return one row per source table and check, with the total and failing row counts."""
    known = known_aircraft(utilization)
    event_key = ("aircraftid", "starttime", "subsystem")
    out_of_range = (least(*UTILIZATION_COLUMNS) < 0) | (
        col("flighthours") > HOURS_PER_DAY
    )
    reports = [
        _check_table(
            "sensor_readings",
            readings,
            identity=("aircraftid", "date", "value"),
            checks={"null_date": isnull("date"), "null_value": isnull("value")},
            known=known,
        ),
        _check_table(
            "aircraft_utilization",
            utilization,
            identity=KEY_COLUMNS,
            checks={
                "null_figure": _any_null(UTILIZATION_COLUMNS),
                "out_of_range": out_of_range,
            },
        ),
        _check_table(
            "operation_interruption",
            interruptions.withColumnRenamed("aircraftregistration", "aircraftid"),
            identity=event_key,
            checks={"null_key": _any_null(event_key)},
            known=known,
        ),
    ]
    return union_all(reports)


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, (isnull(name) for name in columns))


def _deduplicate(df: DataFrame) -> DataFrame:
    """Return distinct rows, optimized for input that is almost entirely unique.

    A plain `distinct` partially aggregates before the shuffle, so each task would hold every row it scans in memory.
    Instead, rows are first repartitioned, with the partition count scaled to the row count. A hot key would then
    overload one task, so skewed buckets fall back to a plain `distinct`.
    """
    bucket = pmod(xxhash64(*df.columns), lit(BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    is_skewed = bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > total_rows / BUCKETS + ROWS_PER_TASK
        ]
    )
    num_partitions = max(
        total_rows // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = df.filter(~is_skewed).repartition(num_partitions, *df.columns)
    return repartitioned.distinct().union(df.filter(is_skewed).distinct())


def _check_table(
    table_name: str,
    df: DataFrame,
    identity: Sequence[str],
    checks: Mapping[str, Column],
    known: DataFrame | None = None,
) -> DataFrame:
    """Count the rows that fail each check, aggregating per aircraft and then for the whole table.

    Duplicates on the `identity` columns, excluding the first occurrence, count as `repeated`. If `known` is given,
    rows for aircraft missing from it count as `unknown_aircraft`; that join runs on one row per aircraft.
    """
    check_names = [*checks]
    per_aircraft = df.groupBy("aircraftid").agg(
        count("*").alias("total_rows"),
        *(count_if(is_failing).alias(check) for check, is_failing in checks.items()),
    )
    if known is not None:
        check_names.append("unknown_aircraft")
        is_unknown = isnotnull("aircraftid") & isnull("is_known")
        per_aircraft = per_aircraft.join(known, "aircraftid", "left").withColumn(
            "unknown_aircraft", when(is_unknown, col("total_rows"))
        )
    distinct_count = _deduplicate(df.select(*identity)).agg(count("*")).scalar()
    return (
        per_aircraft.agg(
            *(
                zeroifnull(F.sum(column)).alias(column)
                for column in ("total_rows", *check_names)
            )
        )
        .withColumn("repeated", col("total_rows") - zeroifnull(distinct_count))
        .unpivot("total_rows", [*check_names, "repeated"], "check_name", "failing_rows")
        .select(
            lit(table_name).alias("source_table"),
            "check_name",
            "total_rows",
            "failing_rows",
        )
    )
