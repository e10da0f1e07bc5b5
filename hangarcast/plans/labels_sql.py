"""DuckDB reference queries for the jobs in `labels`."""

from hangarcast.plans import common_sql as common

HORIZON_DAYS = f"""
SELECT aircraftid, timeid - ahead::INT AS timeid, count(*)::INT AS event_days, min(ahead)::INT AS days_to_event
FROM (SELECT *, unnest(range(8)) AS ahead FROM ({common.EVENT_DAYS})) GROUP BY 1, 2
"""

SUBSYSTEM_LABELS = f"""
SELECT subsystem, f.aircraftid, f.timeid, min(e.timeid) AS next_event_day
FROM ({common.FEATURE_ROWS}) f
JOIN ({common.observed_event_days(common.SUBSYSTEM_DAYS, common.FEATURE_ROWS)}) e
  ON e.aircraftid = f.aircraftid AND e.timeid - f.timeid BETWEEN 0 AND 7
GROUP BY ALL
"""

HORIZON_SWEEP = f"""
WITH features AS ({common.FEATURE_ROWS}),
distances AS (
    SELECT (SELECT min(e.timeid) FROM ({common.observed_event_days(common.EVENT_DAYS, "FROM features")}) e
            WHERE e.aircraftid = f.aircraftid AND e.timeid >= f.timeid) - f.timeid AS to_observed,
           (SELECT min(e.timeid) FROM ({common.EVENT_DAYS}) e
            WHERE e.aircraftid = f.aircraftid AND e.timeid >= f.timeid) - f.timeid AS to_any
    FROM features f)
SELECT h::INT AS horizon_days, (SELECT count(*) FROM distances) AS matrix_rows,
       (SELECT count(*) FROM distances WHERE to_observed <= h) AS positives,
       (SELECT count(*) FROM distances WHERE to_any <= h) AS positives_all,
       (SELECT avg(coalesce(to_observed <= h, false)::INT) FROM distances) AS positive_share
FROM range(31) horizons(h)
"""

JOIN_COVERAGE = f"""
SELECT aircraftid, count(*) FILTER (reported AND readings > 0) AS matched_days,
       count(*) FILTER (readings IS NULL) AS figures_only_days, count(*) FILTER (reported IS NULL) AS sensor_only_days,
       coalesce(sum(readings) FILTER (reported IS NULL), 0)::BIGINT AS lost_readings,
       matched_days / (matched_days + figures_only_days + sensor_only_days) AS coverage
FROM (SELECT DISTINCT aircraftid, timeid, true AS reported FROM aircraft_utilization)
FULL JOIN ({common.DAILY_MEANS}) USING (aircraftid, timeid)
GROUP BY aircraftid
"""

SAME_DAY_INTERRUPTIONS = f"""
SELECT * FROM ({common.FEATURE_ROWS}) LEFT JOIN ({common.EVENT_DAYS}) USING (aircraftid, timeid)
"""

OBSERVED_INTERRUPTIONS = f"""
SELECT * FROM ({common.FEATURE_ROWS}) SEMI JOIN ({common.EVENT_DAYS}) USING (aircraftid, timeid)
"""

UNOBSERVED_INTERRUPTIONS = f"""
WITH matrix AS ({common.MATRIX})
SELECT aircraftid, timeid,
       EXISTS (FROM aircraft_utilization u WHERE u.aircraftid = e.aircraftid AND u.timeid = e.timeid) AS has_figures,
       EXISTS (FROM sensor_readings r WHERE r.aircraftid = e.aircraftid AND r.date::DATE = e.timeid) AS has_readings,
       (SELECT count(*) FROM matrix m
        WHERE m.aircraftid = e.aircraftid AND e.timeid - m.timeid BETWEEN 1 AND 7 AND label = 0) AS missed_rows
FROM ({common.EVENT_DAYS}) e ANTI JOIN matrix USING (aircraftid, timeid)
"""
