"""Shared DuckDB SQL fragments for the jobs' reference queries, assuming the default target."""

# The non-empty lines of the sensor files, each with its file's header.
SENSOR_LINES = r"""
SELECT file_name, landed_at, right(left(file_name, length(file_name) - 4), 6) AS aircraftid,
       line_number, line_text, string_split(line_text, ';') AS fields,
       first_value(line_text) OVER in_file AS header,
       string_split(first_value(line_text) OVER in_file, ';') AS names,
       row_number() OVER in_file = 1 AS is_header
FROM (SELECT file_name, landed_at, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_number
      FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines
            FROM sensor_files WHERE file_name LIKE '%.csv'))
WHERE line_text <> ''
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_number)
"""

VALID_HEADER = """
len(list_filter(names, lambda n: n = 'date')) = 1 AND len(list_filter(names, lambda n: n = 'value')) = 1
"""


def is_valid_timestamp(field: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"coalesce(regexp_full_match({field}, '{pattern}') AND year(try_cast({field} AS TIMESTAMP)) > 0, false)"


DATA_LINES = rf"""
SELECT *, CASE WHEN NOT ({VALID_HEADER}) THEN 'bad_header'
               WHEN len(fields) <> len(names) THEN 'field_count'
               WHEN NOT {is_valid_timestamp("date_text")} THEN 'bad_date'
               WHEN NOT regexp_full_match(value_text, '(-?[0-9]+(\.[0-9]+)?)?') THEN 'bad_value' END AS reason
FROM (SELECT *, fields[list_position(names, 'date')] AS date_text,
             fields[list_position(names, 'value')] AS value_text
      FROM ({SENSOR_LINES}) WHERE NOT is_header)
"""

LANDED_READINGS = f"""
SELECT aircraftid, file_name, try_cast(date_text AS TIMESTAMP) AS date, try_cast(value_text AS DOUBLE) AS value,
       landed_at
FROM ({DATA_LINES}) WHERE reason IS NULL
"""

SUBSYSTEM_DAYS = """
SELECT DISTINCT subsystem, aircraftregistration AS aircraftid, starttime::DATE AS timeid
FROM operation_interruption
WHERE subsystem IS NOT NULL AND aircraftregistration IS NOT NULL AND starttime IS NOT NULL
"""

EVENT_DAYS = f"SELECT aircraftid, timeid, 1 AS flag FROM ({SUBSYSTEM_DAYS}) WHERE subsystem = '3453'"

LATEST_UTILIZATION = """
SELECT aircraftid, timeid, flightcycles, flighthours, delayedminutes, loaded_at
FROM aircraft_utilization
QUALIFY row_number() OVER (
    PARTITION BY aircraftid, timeid
    ORDER BY loaded_at DESC, flightcycles DESC NULLS LAST, flighthours DESC NULLS LAST,
             delayedminutes DESC NULLS LAST) = 1
"""


def daily_means(readings: str) -> str:
    return f"""
    SELECT aircraftid, date::DATE AS timeid, count(*) AS readings, avg(value) AS sensor_avg
    FROM {readings} WHERE date IS NOT NULL GROUP BY ALL
    """


def feature_rows(readings: str) -> str:
    return f"""
    SELECT aircraftid, timeid, flightcycles, flighthours, delayedminutes, sensor_avg
    FROM aircraft_utilization JOIN ({daily_means(readings)}) USING (aircraftid, timeid)
    """


def with_labels(features_sql: str, event_days_sql: str) -> str:
    return f"""
    SELECT r.*, EXISTS (SELECT 1 FROM ({event_days_sql}) e
                        WHERE e.aircraftid = r.aircraftid AND e.timeid - r.timeid BETWEEN 0 AND 7)::INT AS label
    FROM ({features_sql}) r
    """


def observed_event_days(event_days_sql: str, features_sql: str) -> str:
    return f"SELECT * FROM ({event_days_sql}) SEMI JOIN ({features_sql}) USING (aircraftid, timeid)"


def matrix(readings: str) -> str:
    return with_labels(
        feature_rows(readings), observed_event_days(EVENT_DAYS, feature_rows(readings))
    )


DAILY_MEANS = daily_means("sensor_readings")
FEATURE_ROWS = feature_rows("sensor_readings")
LANDED_FEATURE_ROWS = feature_rows(f"({LANDED_READINGS})")
MATRIX = matrix("sensor_readings")

FEATURE_LIST = "[flighthours, flightcycles::DOUBLE, delayedminutes::DOUBLE, sensor_avg]"
FEATURE_NAMES = "['flighthours', 'flightcycles', 'delayedminutes', 'sensor_avg']"
IS_COMPLETE = f"list_count({FEATURE_LIST}) = 4"

HAS_AREA_UNDER_PR = "area_under_pr IS NOT NULL AND NOT isnan(area_under_pr)"

BEST_MODEL = f"""
SELECT m.*, area_under_pr FROM saved_models m JOIN model_runs r USING (run_id)
WHERE experiment = 'final' AND {HAS_AREA_UNDER_PR}
ORDER BY area_under_pr DESC, batch_id, seq, run_id LIMIT 1
"""


def with_scores(features_sql: str, models_sql: str) -> str:
    """Build SQL adding each model's identifiers, score and prediction to every row; a recursive CTE traverses trees."""
    return f"""
    WITH RECURSIVE
    inputs AS MATERIALIZED (SELECT *, {FEATURE_LIST} AS x, row_number() OVER () AS id FROM ({features_sql})),
    models AS MATERIALIZED ({models_sql}),
    tree_nodes AS MATERIALIZED (SELECT run_id, unnest(nodes, recursive := true) FROM models),
    walk AS (
        SELECT id, x, n.* FROM inputs, tree_nodes n WHERE node = 1
        UNION ALL
        SELECT id, x, n.* FROM walk w JOIN tree_nodes n ON n.run_id = w.run_id AND n.tree = w.tree
            AND n.node = 2 * w.node + (x[w.feature + 1] > w.threshold)::INT),
    votes AS (SELECT id, run_id, avg(positives / (positives + negatives)) AS vote
              FROM walk WHERE feature IS NULL GROUP BY ALL)
    SELECT i.* EXCLUDE (x, id), m.run_id, name, version,
           CASE WHEN {IS_COMPLETE} THEN coalesce(vote, 1 / (1 + exp(-(weights[1] + weights[2] * x[1]
                + weights[3] * x[2] + weights[4] * x[3] + weights[5] * x[4])))) END AS score,
           (score > 0.5)::INT AS prediction
    FROM inputs i JOIN models m ON true LEFT JOIN votes v ON v.id = i.id AND v.run_id = m.run_id
    """


def curve_points(scores_sql: str, model_key: str) -> str:
    return f"""
    SELECT *, sum(p) OVER down AS tp, sum(n) OVER down AS fp,
           sum(p) OVER (PARTITION BY {model_key}) AS all_p, sum(n) OVER (PARTITION BY {model_key}) AS all_n
    FROM (SELECT {model_key}, score, sum(label) AS p, sum(1 - label) AS n FROM ({scores_sql}) GROUP BY ALL)
    WINDOW down AS (PARTITION BY {model_key} ORDER BY score DESC)
    """


def curve_areas(scores_sql: str, model_key: str) -> str:
    return f"""
    SELECT {model_key}, sum(p + n)::BIGINT AS scored_rows, sum(p)::BIGINT AS positives,
           sum(p * (tp / (tp + fp) + coalesce(previous, tp / (tp + fp))) / 2) / nullif(sum(p), 0) AS area_under_pr,
           sum(n * (tp - p / 2)) / nullif(sum(p) * sum(n), 0) AS area_under_roc
    FROM (SELECT *, lag(tp / (tp + fp)) OVER (PARTITION BY {model_key} ORDER BY score DESC) AS previous
          FROM ({curve_points(scores_sql, model_key)}))
    GROUP BY {model_key}
    """
