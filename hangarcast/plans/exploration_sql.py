"""DuckDB reference queries for the exact (non-approximate) reports in `exploration`."""

from hangarcast.plans import common_sql as common

_NON_NULL_DAILY_MEANS = f"SELECT aircraftid, timeid, sensor_avg FROM ({common.DAILY_MEANS}) WHERE sensor_avg IS NOT NULL"
_FEATURE_VALUES = (
    f"unnest({common.FEATURE_NAMES}) AS feature, unnest({common.FEATURE_LIST}) AS value"
)

FLIGHT_SENSOR_SUMMARY = """
SELECT aircraftid, file_name, count(*) AS readings, count(*) - count(value) AS null_values,
       avg(value) AS sensor_avg, min(value) AS sensor_min, max(value) AS sensor_max,
       min(date) AS first_reading, max(date) AS last_reading, max(nullif(gap, 0)) // 1000000 AS longest_gap_seconds
FROM (SELECT *, epoch_us(date) - lag(epoch_us(date)) OVER (PARTITION BY aircraftid, file_name ORDER BY date) AS gap
      FROM sensor_readings)
GROUP BY ALL
"""

SENSOR_BASELINE_DEVIATION = f"""
WITH levels AS ({_NON_NULL_DAILY_MEANS})
SELECT d.aircraftid, d.timeid, d.sensor_avg, count(past.timeid) AS baseline_days,
       median(past.sensor_avg) AS baseline, d.sensor_avg / nullif(baseline, 0) AS level_ratio
FROM levels d LEFT JOIN levels past ON past.aircraftid = d.aircraftid AND d.timeid - past.timeid BETWEEN 1 AND 28
GROUP BY d.aircraftid, d.timeid, d.sensor_avg
"""

SENSOR_LEAD_PROFILE = f"""
SELECT day_offset::INT AS day_offset, count(sensor_avg) AS event_days, avg(sensor_avg) AS mean_level,
       stddev_samp(sensor_avg) AS stddev_level
FROM range(-21, 8) offsets(day_offset)
LEFT JOIN (SELECT l.timeid - e.timeid AS day_offset, sensor_avg
           FROM ({common.EVENT_DAYS}) e JOIN ({_NON_NULL_DAILY_MEANS}) l USING (aircraftid)) USING (day_offset)
GROUP BY 1
"""

DAYS_TO_NEXT_INTERRUPTION = f"""
SELECT aircraftid, u.timeid,
       (min(e.timeid - u.timeid) FILTER (e.timeid >= u.timeid))::INT AS days_to_next,
       (min(u.timeid - e.timeid) FILTER (e.timeid < u.timeid))::INT AS days_since_previous
FROM aircraft_utilization u LEFT JOIN ({common.EVENT_DAYS}) e USING (aircraftid)
GROUP BY ALL
"""

INTERRUPTION_RATES = f"""
WITH counts AS (
    SELECT subsystem, date_trunc('month', starttime)::DATE AS month_start,
           count(DISTINCT (aircraftregistration, starttime)) AS interruptions,
           count(DISTINCT aircraftregistration) AS aircraft
    FROM operation_interruption WHERE aircraftregistration || starttime || subsystem IS NOT NULL GROUP BY ALL),
flown AS (SELECT date_trunc('month', timeid)::DATE AS month_start, sum(flighthours) AS total
          FROM ({common.LATEST_UTILIZATION}) GROUP BY ALL)
SELECT counts.*, coalesce(total, 0) AS fleet_hours, 1000 * interruptions / nullif(total, 0) AS per_1000_hours
FROM counts LEFT JOIN flown USING (month_start)
"""

USAGE_BETWEEN_INTERRUPTIONS = f"""
SELECT e.aircraftid, e.timeid, previous_event_day, count(u.timeid) AS reported_days,
       coalesce(sum(u.flighthours), 0) AS flighthours, coalesce(sum(u.flightcycles), 0)::BIGINT AS flightcycles
FROM (SELECT *, lag(timeid) OVER (PARTITION BY aircraftid ORDER BY timeid) AS previous_event_day
      FROM ({common.EVENT_DAYS})) e
LEFT JOIN ({common.LATEST_UTILIZATION}) u
  ON u.aircraftid = e.aircraftid AND u.timeid <= e.timeid AND coalesce(u.timeid > previous_event_day, true)
GROUP BY ALL
"""

FEATURE_PROFILE_BY_LABEL = f"""
SELECT feature, label, count(*) AS matrix_rows, count(*) - count(value) AS null_rows, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, median(value) AS median_value,
       max(value) AS max_value
FROM (SELECT label, {_FEATURE_VALUES} FROM ({common.MATRIX})) GROUP BY ALL
"""

FEATURE_CORRELATION = f"""
WITH complete AS (SELECT {common.FEATURE_LIST} || [label] AS x FROM ({common.MATRIX}) WHERE {common.IS_COMPLETE}),
names AS (SELECT unnest({common.FEATURE_NAMES} || ['label']) AS name, unnest(range(1, 6)) AS i)
SELECT a.name AS column_a, b.name AS column_b, count(x) AS complete_rows,
       CASE WHEN count(DISTINCT x[a.i]) > 1 AND count(DISTINCT x[b.i]) > 1
            THEN corr(x[a.i], x[b.i]) END AS correlation
FROM names a JOIN names b ON a.name < b.name LEFT JOIN complete ON true
GROUP BY 1, 2
"""

FEATURE_DRIFT = f"""
WITH feature_values AS (
    SELECT * FROM (SELECT true AS is_old, {_FEATURE_VALUES} FROM ({common.FEATURE_ROWS})
                   UNION ALL SELECT false, {_FEATURE_VALUES} FROM ({common.LANDED_FEATURE_ROWS}))
    WHERE value IS NOT NULL),
sides AS (
    SELECT feature, count(*) FILTER (is_old) AS old_values, count(*) FILTER (NOT is_old) AS new_values,
           avg(value) FILTER (is_old) AS old_mean, avg(value) FILTER (NOT is_old) AS new_mean,
           stddev_samp(value) FILTER (is_old) AS spread
    FROM (SELECT unnest({common.FEATURE_NAMES}) AS feature) LEFT JOIN feature_values USING (feature) GROUP BY ALL),
bins AS (
    SELECT *, CASE WHEN k > 0 THEN old_mean + (k - 4) / 2 * spread ELSE '-inf' END AS above,
           CASE WHEN k < 7 THEN old_mean + (k - 3) / 2 * spread ELSE 'inf' END AS up_to
    FROM (SELECT *, unnest(range(8)) AS k FROM sides)),
shares AS (
    SELECT b.feature, (count(*) FILTER (is_old) + 1) / (old_values + 8) AS old_share,
           (count(*) FILTER (NOT is_old) + 1) / (new_values + 8) AS new_share
    FROM bins b LEFT JOIN feature_values v ON v.feature = b.feature AND value > above AND value <= up_to
    GROUP BY b.feature, k, old_values, new_values)
SELECT * EXCLUDE (spread),
       CASE WHEN old_values > 1 AND new_values > 0
            THEN (SELECT sum((new_share - old_share) * ln(new_share / old_share))
                  FROM shares WHERE shares.feature = sides.feature) END AS stability_index
FROM sides
"""
