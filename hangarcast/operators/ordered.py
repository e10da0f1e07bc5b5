"""Running totals and row numbers for groups of any size.

A window function processes each group in one task, which doesn't scale to a model family or feature
with billions of rows. Instead, rows are range-partitioned on the sort order into similarly sized
partitions. Each is scanned by its own task and offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from hangarcast.sources.workspace import checkpoint_rows


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sums: Sequence[str] = (),
    peaks: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group.

    For each column `c` in `sums`, add `c_before`, the sum over the preceding rows, and `c_total`,
    the sum over the group. For each in `peaks`, add `c_before`, the maximum preceding value or null.
    The columns in `group_cols` must not be null, and `order_cols` should leave no ties.

    Set `many_groups` if the groups far outnumber the tasks. An extra pass then finds the few groups that may span
    multiple partitions, and only their totals are exchanged. The result is the same.
    """
    # Range boundaries are sampled, so checkpoint to ensure both downstream plans see the same partitions.
    partitioned = checkpoint_rows(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols)
    preceding_ranges_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spanning_rows = (
        _filter_boundary_groups(partitioned, group_cols) if many_groups else partitioned
    )
    partition_offsets = (
        spanning_rows.groupBy(*group_cols, "_range")
        .agg(*(F.sum(c).alias(c) for c in sums), *(F.max(c).alias(c) for c in peaks))
        .select(
            *group_cols,
            "_range",
            *(F.sum(c).over(group_window).alias(f"{c}_total") for c in sums),
            *(
                F.sum(c).over(preceding_ranges_window).alias(f"{c}_before")
                for c in sums
            ),
            *(
                F.max(c).over(preceding_ranges_window).alias(f"{c}_before")
                for c in peaks
            ),
        )
    )

    range_window = Window.partitionBy(*group_cols, "_range")
    preceding_rows_window = range_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_aggs = {
        f"{c}_before": zeroifnull(f"{c}_before")
        + zeroifnull(F.sum(c).over(preceding_rows_window))
        for c in sums
    }
    running_aggs |= {
        f"{c}_before": greatest(f"{c}_before", F.max(c).over(preceding_rows_window))
        for c in peaks
    }
    if not many_groups:
        return (
            partitioned.join(partition_offsets, [*group_cols, "_range"])
            .withColumns(running_aggs)
            .drop("_range")
        )

    # As in `partition_offsets`, sum the totals before sorting by `order_cols` so that floating-point rounding matches.
    # This requires two sorts, so use two tasks per range partition.
    local_totals = {f"_{c}_total": F.sum(c).over(range_window) for c in sums}
    summed = partitioned.repartition(
        2 * partitioned.rdd.getNumPartitions() or 1, *group_cols, "_range"
    ).withColumns(local_totals)
    totals = {f"{c}_total": coalesce(f"{c}_total", f"_{c}_total") for c in sums}
    # Safe to broadcast: `partition_offsets` has at most two rows per partition, for its first and last group.
    return (
        summed.join(broadcast(partition_offsets), [*group_cols, "_range"], "left")
        .withColumns(totals | running_aggs)
        .drop("_range", *local_totals)
    )


def _filter_boundary_groups(
    partitioned: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Keep all rows of groups that come first in any range partition. No other group can span partitions."""
    first_groups = (
        partitioned.groupBy("_range")
        .agg(F.min(struct(*group_cols)).alias("group"))
        .select("group.*")
    )
    return partitioned.join(broadcast(first_groups), list(group_cols), "left_semi")


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    output_col: str,
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`. See `with_running_totals` for `peaks`."""
    counted = with_running_totals(
        df.withColumn("_row", lit(1)), group_cols, order_cols, ["_row"], peaks
    )
    return counted.withColumn(output_col, col("_row_before") + 1).drop(
        "_row", "_row_before", "_row_total"
    )
