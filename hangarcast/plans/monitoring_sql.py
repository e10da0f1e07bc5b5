"""DuckDB reference queries for the jobs in `monitoring` that produce exact results."""

from hangarcast.plans import common_sql as common

_OUTCOMES = common.with_labels(
    "SELECT * FROM prediction_log WHERE score IS NOT NULL", common.EVENT_DAYS
)
_POINTS = common.curve_points(_OUTCOMES, "family")

CURVE_AREAS = common.curve_areas(_OUTCOMES, "family")

THRESHOLD_CURVE = f"""
SELECT family, score AS threshold, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
       tp / (tp + fp) AS alert_precision, tp / nullif(all_p, 0) AS recall, fp / nullif(all_n, 0) AS false_positive_rate
FROM ({_POINTS})
"""

BEST_ALERT_THRESHOLD = f"""
SELECT family, score AS threshold, (tp + fp)::BIGINT AS alerts, tp::BIGINT AS true_positives,
       2 * tp / (tp + fp + all_p) AS f1, default_f1
FROM ({_POINTS})
JOIN (SELECT family, 2 * sum(label * (score > 0.5)::INT) / sum(label + (score > 0.5)::INT) AS default_f1
      FROM ({_OUTCOMES}) GROUP BY ALL HAVING sum(label) > 0) USING (family)
QUALIFY row_number() OVER (PARTITION BY family ORDER BY f1 DESC, score DESC) = 1
"""

WEEKLY_CONFUSION = f"""
SELECT family, date_trunc('week', timeid)::DATE AS week_start,
       count(*) FILTER (score > 0.5 AND label = 1) AS true_positives,
       count(*) FILTER (score > 0.5 AND label = 0) AS false_positives,
       count(*) FILTER (score <= 0.5 AND label = 1) AS false_negatives,
       count(*) FILTER (score <= 0.5 AND label = 0) AS true_negatives,
       avg(label) FILTER (score > 0.5) AS alert_precision, avg((score > 0.5)::INT) FILTER (label = 1) AS recall,
       (true_positives + true_negatives) / count(*) AS accuracy
FROM ({_OUTCOMES}) GROUP BY 1, 2
"""

SCORE_CALIBRATION = f"""
SELECT family, (CASE WHEN score = 1 THEN 9 ELSE floor(10 * score) END)::INT AS score_bin, count(*) AS scored_rows,
       avg(score) AS mean_score, avg(label) AS observed_rate, avg(pow(score - label, 2)) AS brier_score
FROM ({_OUTCOMES}) GROUP BY ALL
"""

INTERRUPTION_WARNING_LEAD = f"""
SELECT e.family, e.aircraftid, e.timeid AS event_day, count(DISTINCT p.timeid)::INT AS scored_days,
       (count(DISTINCT p.timeid) FILTER (score > 0.5))::INT AS alert_days,
       (e.timeid - min(p.timeid) FILTER (score > 0.5))::INT AS lead_days,
       CASE WHEN alert_days > 0 THEN 'warned' WHEN scored_days = 0 THEN 'unscored' ELSE 'missed' END AS outcome
FROM (SELECT *, unnest((SELECT list(DISTINCT family) FROM prediction_log)) AS family FROM ({common.EVENT_DAYS})) e
LEFT JOIN prediction_log p
  ON p.family = e.family AND p.aircraftid = e.aircraftid AND e.timeid - p.timeid BETWEEN 0 AND 7
 AND score IS NOT NULL
GROUP BY e.family, e.aircraftid, e.timeid
"""

DAILY_RISKIEST_AIRCRAFT = """
SELECT family, timeid, (row_number() OVER (PARTITION BY family, timeid ORDER BY score DESC, aircraftid))::INT AS place,
       aircraftid, score
FROM (SELECT * FROM prediction_log WHERE score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY family, timeid, aircraftid ORDER BY scored_at DESC, score DESC) = 1)
QUALIFY place <= 10
"""

_LATEST_METRICS = """
first(struct_pack(flightcycles, flighthours, delayedminutes)
      ORDER BY loaded_at DESC, flightcycles DESC NULLS LAST, flighthours DESC NULLS LAST,
               delayedminutes DESC NULLS LAST)
"""

PREDICTION_INPUT_AUDIT = f"""
WITH logged AS (SELECT DISTINCT family, aircraftid, timeid, scored_at FROM prediction_log),
levels AS (
    SELECT logged.*, count(*) FILTER (landed_at <= scored_at) AS known_readings,
           count(*) FILTER (landed_at > scored_at) AS late_readings,
           avg(value) FILTER (landed_at <= scored_at) AS sensor_avg, avg(value) AS final_sensor_avg
    FROM logged LEFT JOIN sensor_readings r ON r.aircraftid = logged.aircraftid AND r.date::DATE = logged.timeid
    GROUP BY ALL),
loads AS (
    SELECT logged.*, {_LATEST_METRICS} FILTER (loaded_at <= scored_at) AS known, {_LATEST_METRICS} AS latest
    FROM logged LEFT JOIN aircraft_utilization USING (aircraftid, timeid) GROUP BY ALL)
SELECT levels.*, known.*,
       CASE WHEN known IS NULL THEN 'missing' WHEN known IS DISTINCT FROM latest THEN 'restated' ELSE 'current' END
           AS figures_status
FROM levels JOIN loads USING (family, aircraftid, timeid, scored_at)
"""
