"""DuckDB reference queries for the jobs in `matrix`."""

from hangarcast.plans import common_sql as common

TRAINING_MATRIX = common.MATRIX

UNLABELLED_FEATURES = common.FEATURE_ROWS

TRAINING_MATRIX_ALL_EVENTS = common.with_labels(common.FEATURE_ROWS, common.EVENT_DAYS)

TRAINING_MATRIX_SETTLED = f"""
WITH matrix AS ({common.MATRIX})
SELECT * EXCLUDE (label),
       CASE WHEN label = 1 THEN 1
            WHEN EXISTS (SELECT 1 FROM matrix later
                         WHERE later.aircraftid = m.aircraftid AND later.timeid >= m.timeid + 7)
            THEN 0 END AS settled_label
FROM matrix m
"""

MATRIX_INCREMENTAL_REFRESH = f"""
WITH early_readings AS (SELECT * FROM sensor_readings WHERE landed_at < '2024-05-01'),
early_figures AS (SELECT * FROM aircraft_utilization WHERE loaded_at < '2024-05-01'),
early_reports AS (SELECT * FROM operation_interruption WHERE recorded_at < '2024-05-01'),
early_days AS (
    WITH aircraft_utilization AS (FROM early_figures), operation_interruption AS (FROM early_reports)
    SELECT aircraftid, timeid, any_value(sensor_avg) AS sensor_avg_before, any_value(label) AS label_before
    FROM ({common.matrix("early_readings")}) GROUP BY ALL)
SELECT * FROM ({common.MATRIX}) LEFT JOIN early_days USING (aircraftid, timeid)
"""

MATRIX_MONTHLY_BACKFILL = f"""
SELECT date_trunc('month', timeid)::DATE AS month_start, count(*) AS matrix_rows,
       count(DISTINCT aircraftid) AS aircraft, sum(label)::BIGINT AS positives,
       count(*) FILTER (NOT {common.IS_COMPLETE}) AS incomplete_rows, avg(sensor_avg) AS mean_sensor_avg
FROM ({common.MATRIX}) GROUP BY ALL
"""
