"""DuckDB reference queries for the jobs in `ingest`."""

from hangarcast.plans import common_sql as common

SENSOR_SCHEMA_INFERENCE = rf"""
WITH cells AS (
    SELECT header, is_header, generate_subscripts(names, 1)::INT AS column_number,
           unnest(names) AS column_name, unnest(fields) AS field
    FROM ({common.SENSOR_LINES}) WHERE len(fields) = len(names)),
counts AS (
    SELECT header, column_number, column_name, count(*) FILTER (is_header) AS files,
           count(*) FILTER (NOT is_header AND field = '') AS empties,
           count(*) FILTER (NOT is_header AND regexp_full_match(field, '-?[0-9]+')) AS integers,
           count(*) FILTER (NOT is_header AND regexp_full_match(field, '-?[0-9]+\.[0-9]+')) AS decimals,
           count(*) FILTER (NOT is_header AND {common.is_valid_timestamp("field")}) AS timestamps,
           count(*) - files - empties - integers - decimals - timestamps AS other_texts
    FROM cells GROUP BY header, column_number, column_name)
SELECT *, CASE WHEN other_texts > 0 OR (timestamps > 0 AND integers + decimals > 0) THEN 'string'
               WHEN timestamps > 0 THEN 'timestamp' WHEN decimals > 0 THEN 'double'
               WHEN integers > 0 THEN 'bigint' ELSE 'string' END AS inferred_type
FROM counts
"""

SENSOR_FILE_AUDIT = f"""
WITH files AS (
    SELECT file_name, CASE WHEN file_name LIKE '%.csv'
                           THEN right(left(file_name, length(file_name) - 4), 6) END AS aircraftid
    FROM sensor_files),
lines AS (SELECT file_name, bool_and({common.VALID_HEADER}) AS valid, count(*) - 1 AS data_lines
          FROM ({common.SENSOR_LINES}) GROUP BY ALL),
accepted AS (SELECT file_name, count(*) AS readings, min(date) AS first_reading, max(date) AS last_reading
             FROM ({common.LANDED_READINGS}) GROUP BY ALL)
SELECT file_name, aircraftid,
       CASE WHEN aircraftid IS NULL THEN 'not_csv' WHEN valid IS NULL THEN 'empty' WHEN NOT valid THEN 'bad_header'
            WHEN NOT regexp_full_match(aircraftid, '[A-Z][A-Z]-[A-Z][A-Z][A-Z]') THEN 'bad_name'
            WHEN a.readings IS NULL THEN 'no_readings'
            WHEN aircraftid NOT IN (SELECT aircraftid FROM aircraft_utilization) THEN 'unknown_aircraft'
            ELSE 'ok' END AS status,
       coalesce(l.data_lines, 0) AS data_lines, coalesce(a.readings, 0) AS readings, first_reading, last_reading
FROM files LEFT JOIN lines l USING (file_name) LEFT JOIN accepted a USING (file_name)
"""

SENSOR_LINE_QUARANTINE = f"""
SELECT file_name, line_number, line_text, reason FROM ({common.DATA_LINES}) WHERE reason IS NOT NULL
"""

_MERGED_READINGS = f"""
SELECT * FROM sensor_readings ANTI JOIN ({common.LANDED_READINGS}) USING (file_name)
UNION ALL BY NAME {common.LANDED_READINGS}
"""

SENSOR_ARCHIVE_MERGE = f"""
SELECT file_name,
       CASE WHEN file_name NOT IN (SELECT file_name FROM ({common.LANDED_READINGS})) THEN 'kept'
            WHEN file_name IN (SELECT file_name FROM sensor_readings) THEN 'replaced'
            ELSE 'inserted' END AS outcome,
       count(*) AS readings, avg(value) AS sensor_avg, max(landed_at) AS landed_at
FROM ({_MERGED_READINGS}) GROUP BY file_name
"""

UTILIZATION_UPSERT = common.LATEST_UTILIZATION


def _quality_check_sql(table: str, check_name: str, failure_count_expr: str) -> str:
    return f"""
    SELECT '{table}' AS source_table, '{check_name}' AS check_name, count(*) AS total_rows,
           {failure_count_expr} AS failing_rows FROM {table}
    """


def _count_unknown_aircraft(aircraft_column: str) -> str:
    return f"count({aircraft_column}) FILTER ({aircraft_column} NOT IN (SELECT aircraftid FROM aircraft_utilization))"


SOURCE_QUALITY_REPORT = " UNION ALL ".join(
    _quality_check_sql(table, check_name, failure_count_expr)
    for table, checks in {
        "sensor_readings": {
            "null_date": "count(*) - count(date)",
            "null_value": "count(*) - count(value)",
            "unknown_aircraft": _count_unknown_aircraft("aircraftid"),
            "repeated": "count(*) - count(DISTINCT (aircraftid, date, value))",
        },
        "aircraft_utilization": {
            "null_figure": "count(*) - count(flighthours + flightcycles + delayedminutes)",
            "out_of_range": (
                "count(*) FILTER (flightcycles < 0 OR delayedminutes < 0 OR flighthours NOT BETWEEN 0 AND 24)"
            ),
            "repeated": "count(*) - count(DISTINCT (aircraftid, timeid))",
        },
        "operation_interruption": {
            "null_key": "count(*) - count(aircraftregistration || starttime || subsystem)",
            "unknown_aircraft": _count_unknown_aircraft("aircraftregistration"),
            "repeated": "count(*) - count(DISTINCT (aircraftregistration, starttime, subsystem))",
        },
    }.items()
    for check_name, failure_count_expr in checks.items()
)

DAILY_SENSOR_MEAN = common.DAILY_MEANS

DAILY_SENSOR_MEAN_UPSERT = f"""
WITH landed AS ({common.LANDED_READINGS}),
touched AS (
    SELECT aircraftid, date::DATE AS timeid FROM landed
    UNION SELECT aircraftid, date::DATE FROM sensor_readings SEMI JOIN landed USING (file_name)
          WHERE date IS NOT NULL)
SELECT aircraftid, timeid, coalesce(b.readings, 0) AS readings_before, b.sensor_avg AS sensor_avg_before,
       coalesce(a.readings, 0) AS readings, a.sensor_avg
FROM touched
LEFT JOIN ({common.DAILY_MEANS}) b USING (aircraftid, timeid)
LEFT JOIN ({common.daily_means(f"({_MERGED_READINGS})")}) a USING (aircraftid, timeid)
"""
