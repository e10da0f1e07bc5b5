"""Evaluate logged predictions of deployed models against actual outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hangarcast.domain import DEFAULT_TARGET, KEY_COLUMNS, Target
from hangarcast.functions.calendar import week_of
from hangarcast.functions.numeric import is_alert
from hangarcast.operators.events import (
    event_days,
    explode_day_offsets,
    with_outcome_label,
)
from hangarcast.operators.joins import lookup_join
from hangarcast.operators.ordered import with_row_number

CALIBRATION_BINS = 10


def filter_scored(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col("score").isNotNull())


def outcomes(
    predictions: DataFrame, interruptions: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return all logged scores, including duplicates, with `label` 1 if an interruption fell within the horizon."""
    return with_outcome_label(
        filter_scored(predictions).select(*KEY_COLUMNS, "family", "score"),
        interruptions,
        target,
    )


def confusion_by_week(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision, recall and accuracy per model family and week."""
    alerted = is_alert(col("score"))
    positive = col("label") == 1
    true_positives = count_if(alerted & positive)
    return scored.groupBy("family", week_of("timeid").alias("week_start")).agg(
        true_positives.alias("true_positives"),
        count_if(alerted & ~positive).alias("false_positives"),
        count_if(~alerted & positive).alias("false_negatives"),
        count_if(~alerted & ~positive).alias("true_negatives"),
        try_divide(true_positives, count_if(alerted)).alias("alert_precision"),
        try_divide(true_positives, count_if(positive)).alias("recall"),
        (count_if(alerted == positive) / count("*")).alias("accuracy"),
    )


def calibration_curve(scored: DataFrame) -> DataFrame:
    """Compute the mean score, observed positive rate and Brier score per family and equal-width score bin."""
    score_bin = least(floor(CALIBRATION_BINS * col("score")), lit(CALIBRATION_BINS - 1))
    error = col("score") - col("label")
    return scored.groupBy("family", score_bin.cast("int").alias("score_bin")).agg(
        count("*").alias("scored_rows"),
        avg("score").alias("mean_score"),
        avg("label").alias("observed_rate"),
        avg(error * error).alias("brier_score"),
    )


def daily_max_scores(predictions: DataFrame) -> DataFrame:
    """Return the maximum `score` per family and scored aircraft-day."""
    return (
        filter_scored(predictions)
        .groupBy("family", *KEY_COLUMNS)
        .agg(F.max("score").alias("score"))
    )


def warning_lead_times(
    predictions: DataFrame, interruptions: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Report whether each family in the log raised an alert for each event day, and its lead time in days."""
    events = event_days(interruptions, target).select(
        *KEY_COLUMNS, col("timeid").alias("event_day")
    )
    alerted = is_alert(col("score"))
    group_cols = ["family", "aircraftid", "event_day"]
    lookback_stats = (
        explode_day_offsets(events, -target.horizon_days, 0)
        .join(daily_max_scores(predictions), list(KEY_COLUMNS))
        .groupBy(*group_cols)
        .agg(
            count("*").cast("int").alias("scored_days"),
            count_if(alerted).cast("int").alias("alert_days"),
            F.max(when(alerted, -col("day_offset"))).alias("lead_days"),
        )
    )
    outcome = when(col("alert_days") > 0, "warned").when(
        col("scored_days") > 0, "missed"
    )
    return (
        _replicate_per_family(events.drop("timeid"), predictions)
        .join(lookback_stats, group_cols, "left")
        .fillna(0, ["scored_days", "alert_days"])
        .withColumn("outcome", outcome.otherwise("unscored"))
    )


def _replicate_per_family(df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Replicate each row for every family in the log, without assuming that the number of families is small."""
    families = with_row_number(
        predictions.select("family", lit(0).alias("log")).distinct(),
        ["log"],
        ["family"],
        "copy",
    )
    replicated = df.withColumn(
        "copy", explode(sequence(lit(1).cast("bigint"), lit(families.count())))
    )
    return lookup_join(replicated, families, ["copy"]).drop("copy", "log")


def top_risk_aircraft_per_day(predictions: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` aircraft per family and day, ranked by their latest score.

    Spark applies the limit on `place` in each task before the shuffle, so a full day is never shuffled to one task.
    """
    risk_window = Window.partitionBy("family", "timeid").orderBy(
        desc("score"), "aircraftid"
    )
    return (
        filter_scored(predictions)
        .groupBy("family", *KEY_COLUMNS)
        .agg(F.max(struct("scored_at", "score"))["score"].alias("score"))
        .select(
            "family",
            "timeid",
            row_number().over(risk_window).alias("place"),
            "aircraftid",
            "score",
        )
        .filter(col("place") <= top_n)
    )


def merge_episodes(intervals: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge alert intervals that overlap or are at most `max_gap_days` apart, per family and aircraft.

    An interval has `first_day`, `last_day`, `alert_days` and `peak_score`, and can be a single alert day
    or a previously merged episode. A window partition holds at most two intervals per calendar day.
    """
    time_window = Window.partitionBy("family", "aircraftid").orderBy(
        "first_day", "last_day", "alert_days"
    )
    max_previous_end = F.max("last_day").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = coalesce(
        datediff("first_day", max_previous_end) > max_gap_days, lit(True)
    )
    return (
        intervals.withColumn("opens_episode", is_new_episode)
        .withColumn("episode", count_if("opens_episode").over(time_window))
        .groupBy("family", "aircraftid", "episode")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("alert_days").alias("alert_days"),
            F.max("peak_score").alias("peak_score"),
        )
        .drop("episode")
    )


def confirm_alerts(
    alerts: DataFrame, event_starts: DataFrame, horizon_days: int
) -> DataFrame:
    """Return each alert with the count and earliest time of the distinct `event_starts` within its horizon."""
    daily_starts = event_starts.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("starts"), F.min("starttime").alias("starttime")
    )
    starts_in_horizon = (
        explode_day_offsets(daily_starts, -horizon_days, 0)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("starts").alias("interruptions"),
            F.min("starttime").alias("first_starttime"),
        )
    )
    return alerts.join(starts_in_horizon, list(KEY_COLUMNS), "left").select(
        "family",
        *KEY_COLUMNS,
        zeroifnull("interruptions").alias("interruptions"),
        "first_starttime",
        isnotnull("first_starttime").alias("confirmed"),
    )
