"""Streaming jobs that sessionize alerts into episodes and match them to subsequent interruptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from hangarcast.domain import DEFAULT_TARGET, KEY_COLUMNS, Target
from hangarcast.functions.numeric import is_alert
from hangarcast.operators.alerts import confirm_alerts, daily_max_scores, merge_episodes
from hangarcast.operators.events import explode_day_offsets, get_target_events
from hangarcast.sources.periods import Period
from hangarcast.sources.stored_table import StoredTable
from hangarcast.sources.workspace import Scratch
from hangarcast.streaming.micro_batches import AVAILABLE_NOW, Trigger, for_each_batch

ALERT_KEY = ["family", *KEY_COLUMNS]


def _filter_alerts(predictions: DataFrame) -> DataFrame:
    return predictions.filter(is_alert(col("score"))).select(*ALERT_KEY, "score")


def maintain_episodes(
    predictions: DataFrame,
    output_dir: str,
    gap_days: int = 7,
    period: Period = Period.DAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `output_dir/episodes` with one row per sequence of alert days at most `gap_days` apart.

    Episodes are partitioned by their last day, and each micro-batch rewrites only the changed partitions.
    Alert days are also stored, and committed last, so that duplicate alerts can be detected.
    """
    spark = predictions.sparkSession
    episodes = StoredTable(
        spark,
        f"{output_dir}/episodes",
        period.partitioning("last_day"),
        f"gaps of {gap_days} days",
    )
    alert_days = StoredTable(spark, f"{output_dir}/alert_days", period.partitioning())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not alert_days.is_behind(batch_id):
            return
        with Scratch(spark, "alert-days") as scratch:
            alerts = scratch.stage(daily_max_scores(batch_df))
            existing = (
                alert_days.read(alert_days.partitions_of(alerts))
                if alert_days.exists
                else alerts.limit(0)
            )
            existing_keys = existing.select(
                *ALERT_KEY, lit(0).cast("bigint").alias("alert_days")
            )
            alerts = alerts.join(existing_keys, ALERT_KEY, "left").fillna(
                1, ["alert_days"]
            )
            if episodes.is_behind(batch_id):
                _extend_episodes(episodes, alerts, gap_days, batch_id, scratch)
            alert_days.append(
                alerts.filter(col("alert_days") == 1).select(*ALERT_KEY), batch_id
            )

    return for_each_batch(
        _filter_alerts(predictions), output_dir, process_batch, trigger
    )


def _extend_episodes(
    episodes: StoredTable,
    alerts: DataFrame,
    gap_days: int,
    batch_id: int,
    scratch: Scratch,
) -> None:
    intervals = alerts.select(
        "family",
        "aircraftid",
        col("timeid").alias("first_day"),
        col("timeid").alias("last_day"),
        "alert_days",
        col("score").alias("peak_score"),
    )
    if not episodes.exists:
        episodes.replace(merge_episodes(intervals, gap_days), position=batch_id)
        return
    lower_bounds = episodes.partitions_of(
        alerts.select(date_sub("timeid", gap_days).alias("last_day"))
    )
    candidates = episodes.read(
        [
            name
            for name in episodes.partitions
            if lower_bounds and name >= min(lower_bounds)
        ]
    )
    existing = candidates.join(alerts, ["family", "aircraftid"], "left_semi")
    merged = scratch.stage(merge_episodes(existing.unionByName(intervals), gap_days))
    inserts = merged.subtract(existing)
    deletes = existing.subtract(merged)
    changed_partitions = episodes.partitions_of(inserts.union(deletes))
    episodes.replace(
        episodes.read(changed_partitions).subtract(deletes).union(inserts),
        changed_partitions,
        batch_id,
    )


def maintain_confirmations(
    predictions: DataFrame,
    interruptions: DataFrame,
    output_dir: str,
    target: Target = DEFAULT_TARGET,
    period: Period = Period.DAY,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `output_dir/confirmations` with one row per alert, matched to the interruptions in its horizon."""
    spark = predictions.sparkSession
    horizon = target.horizon_days
    event_starts = StoredTable(
        spark,
        f"{output_dir}/interruption_starts",
        period.partitioning(),
        target.subsystem,
    )
    confirmations = StoredTable(
        spark, f"{output_dir}/confirmations", period.partitioning(), target
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if confirmations.is_behind(batch_id):
            with Scratch(spark, "alerts-and-reports") as scratch:
                update_confirmations(scratch.stage(batch_df.distinct()), batch_id)

    def update_confirmations(batch_df: DataFrame, batch_id: int) -> None:
        alerts = batch_df.filter(isnull("starttime")).select(*ALERT_KEY)
        events = batch_df.filter(isnotnull("starttime")).select(
            *KEY_COLUMNS, "starttime"
        )
        if event_starts.is_behind(batch_id):
            event_starts.merge(events, lambda df: df.distinct(), batch_id)

        stale_partitions = event_partitions = None
        if confirmations.exists:
            affected_days = (
                explode_day_offsets(events, -horizon, 0)
                .select("timeid")
                .union(alerts.select("timeid"))
            )
            stale_partitions = confirmations.partitions_of(affected_days)
            event_partitions = period.extended(stale_partitions, horizon)
            alerts = (
                confirmations.read(stale_partitions)
                .select(*ALERT_KEY)
                .unionByName(alerts)
                .distinct()
            )
        confirmations.replace(
            confirm_alerts(alerts, event_starts.read(event_partitions), horizon),
            stale_partitions,
            batch_id,
        )

    target_events = get_target_events(interruptions, target).select(
        *KEY_COLUMNS, "starttime"
    )
    combined_stream = (
        _filter_alerts(predictions)
        .drop("score")
        .unionByName(target_events, allowMissingColumns=True)
    )
    return for_each_batch(combined_stream, output_dir, process_batch, trigger)
