"""DuckDB reference query for `models.feature_vector`. Split and training jobs are tested via invariants instead."""

from hangarcast.plans import common_sql as common

FEATURE_VECTOR = f"""
SELECT aircraftid, timeid, x[1] AS feature_0, x[2] AS feature_1, x[3] AS feature_2, x[4] AS feature_3, label,
       CASE WHEN flighthours IS NULL THEN 'flighthours' WHEN flightcycles IS NULL THEN 'flightcycles'
            WHEN delayedminutes IS NULL THEN 'delayedminutes' WHEN sensor_avg IS NULL THEN 'sensor_avg'
       END AS missing_feature
FROM (SELECT *, CASE WHEN {common.IS_COMPLETE} THEN {common.FEATURE_LIST} END AS x FROM ({common.MATRIX}))
"""
