"""DuckDB SQL for the expected output of the jobs in `streams` once all available input is processed."""

from hangarcast.plans import common_sql as common

STREAM_SENSOR_INGEST = f"""
SELECT aircraftid, files, readings, rejected_lines, first_reading, last_reading, sensor_avg
FROM (SELECT aircraftid, count(DISTINCT file_name) AS files, count(*) - count(reason) AS readings,
             count(reason) AS rejected_lines
      FROM ({common.DATA_LINES}) GROUP BY ALL)
LEFT JOIN (SELECT aircraftid, min(date) AS first_reading, max(date) AS last_reading, avg(value) AS sensor_avg
           FROM ({common.LANDED_READINGS}) GROUP BY ALL) USING (aircraftid)
"""

STREAM_DAILY_SENSOR_MEAN = """
SELECT aircraftid, date::DATE AS timeid, count(*) AS readings, avg(value) AS sensor_avg,
       max(landed_at) AS last_landed_at
FROM sensor_readings WHERE date IS NOT NULL GROUP BY ALL
"""

STREAM_INTERRUPTION_DAYS = common.EVENT_DAYS

STREAM_TRAINING_MATRIX = common.MATRIX

_CURRENT_FEATURES = f"""
SELECT * FROM ({common.LATEST_UTILIZATION})
JOIN ({common.daily_means(f"({common.LANDED_READINGS})")}) USING (aircraftid, timeid)
"""

STREAM_RUNTIME_CLASSIFY = f"""
SELECT aircraftid, timeid, sensor_avg, run_id, score, prediction
FROM ({common.with_scores(_CURRENT_FEATURES, common.BEST_MODEL)})
"""

_ALERT_DAYS = """
SELECT family, aircraftid, timeid, max(score) AS score FROM prediction_log WHERE score > 0.5 GROUP BY ALL
"""

STREAM_ALERT_EPISODES = f"""
WITH alerts AS ({_ALERT_DAYS}),
openers AS (
    SELECT family, aircraftid, timeid FROM alerts a
    WHERE NOT EXISTS (FROM alerts b WHERE b.family = a.family AND b.aircraftid = a.aircraftid
                                      AND a.timeid - b.timeid BETWEEN 1 AND 7))
SELECT a.family, a.aircraftid, o.timeid AS first_day, max(a.timeid) AS last_day, count(*) AS alert_days,
       max(score) AS peak_score
FROM alerts a ASOF JOIN openers o ON a.family = o.family AND a.aircraftid = o.aircraftid AND a.timeid >= o.timeid
GROUP BY ALL
"""

STREAM_ALERT_CONFIRMATIONS = f"""
SELECT family, aircraftid, timeid, count(DISTINCT starttime) AS interruptions, min(starttime) AS first_starttime,
       count(starttime) > 0 AS confirmed
FROM ({_ALERT_DAYS})
LEFT JOIN operation_interruption
  ON aircraftregistration = aircraftid AND subsystem = '3453' AND starttime::DATE - timeid BETWEEN 0 AND 7
GROUP BY ALL
"""
