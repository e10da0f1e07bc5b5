"""DuckDB SQL equivalents of the jobs in `scoring`."""

from hangarcast.plans import common_sql as common

_LATEST_MODELS = """
SELECT * FROM saved_models WHERE name IS NOT NULL AND version IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY version DESC, run_id) = 1
"""


def _score_with_latest_models(rows_sql: str) -> str:
    return common.with_scores(
        f"SELECT * FROM ({rows_sql}) WHERE {common.IS_COMPLETE}", _LATEST_MODELS
    )


RUNTIME_CLASSIFY = f"""
SELECT * EXCLUDE (name, version) FROM ({common.with_scores(common.LANDED_FEATURE_ROWS, common.BEST_MODEL)})
"""

BATCH_SCORE = f"""
SELECT name, version, aircraftid, timeid, score, prediction FROM ({_score_with_latest_models(common.FEATURE_ROWS)})
"""

_LABELLED_SCORES = f"SELECT name, round(score, 9) AS score, label FROM ({_score_with_latest_models(common.MATRIX)})"

REGISTERED_MODEL_COMPARISON = f"""
SELECT name, version, coalesce(scored_rows, 0) AS complete_rows, coalesce(positives, 0) AS positives,
       area_under_roc, area_under_pr
FROM ({_LATEST_MODELS}) LEFT JOIN ({common.curve_areas(_LABELLED_SCORES, "name")}) USING (name)
"""
