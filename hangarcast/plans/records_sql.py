"""DuckDB reference queries for the jobs in `records`."""

from hangarcast.plans import common_sql as common

_USABLE_TRIALS = f"""
SELECT * FROM model_runs
WHERE experiment = 'tuning' AND parent_run_id IS NOT NULL AND family IS NOT NULL AND {common.HAS_AREA_UNDER_PR}
"""

_PARAMETERS = """
trunc(params['maxDepth'])::INT AS max_depth, trunc(params['maxBins'])::INT AS max_bins,
trunc(params['numTrees'])::INT AS num_trees, params['regParam'] AS reg_param,
params['elasticNetParam'] AS elastic_net, trunc(params['maxIter'])::INT AS max_iter
"""

BEST_TRIAL_PARAMS = f"""
SELECT batch_id, family, run_id, count(*) OVER (PARTITION BY batch_id, family) AS trials,
       -area_under_pr AS loss, {_PARAMETERS}
FROM ({_USABLE_TRIALS})
QUALIFY row_number() OVER (PARTITION BY batch_id, family ORDER BY area_under_pr DESC, seq, run_id) = 1
"""

TUNING_PROGRESS = f"""
WITH running AS (
    SELECT batch_id, family, (row_number() OVER in_order)::INT AS trial, max(area_under_pr) OVER in_order AS best
    FROM ({_USABLE_TRIALS}) WINDOW in_order AS (PARTITION BY batch_id, family ORDER BY seq, run_id))
SELECT family, trial, count(*) AS searches, avg(best) AS mean_best_pr,
       count(*) FILTER (best IS DISTINCT FROM earlier) AS improved
FROM (SELECT *, lag(best) OVER (PARTITION BY batch_id, family ORDER BY trial) AS earlier FROM running)
GROUP BY ALL
"""

HYPERPARAMETER_EFFECTS = f"""
SELECT family, param_name, (1 + floor(4 * (value - low) / (high - low)))::INT AS range_quarter,
       count(*) AS trials, avg(area_under_pr) AS mean_pr, max(area_under_pr) AS best_pr
FROM (SELECT *, unnest(map_keys(params)) AS param_name, unnest(map_values(params)) AS value FROM ({_USABLE_TRIALS}))
JOIN (VALUES ('maxDepth', 3, 11), ('maxBins', 8, 64), ('numTrees', 5, 50), ('regParam', 0, 1),
             ('elasticNetParam', 0, 1), ('maxIter', 5, 25)) ranges(param_name, low, high) USING (param_name)
WHERE value >= low AND value < high
GROUP BY ALL
"""

RUN_LOG = """
SELECT r.run_id, r.experiment, r.batch_id, r.status, coalesce(p.run_name || '/', '') || r.run_name AS run_path,
       (SELECT count(*) FROM model_runs c WHERE c.parent_run_id = r.run_id) AS child_runs,
       coalesce(array_to_string(list_sort(map_keys(r.params)), ','), '') AS param_names,
       if(isnan(r.area_under_pr), NULL, r.area_under_pr) AS area_under_pr,
       if(isnan(r.area_under_roc), NULL, r.area_under_roc) AS area_under_roc
FROM model_runs r LEFT JOIN model_runs p ON p.run_id = r.parent_run_id
"""

BEST_RUN = f"""
SELECT run_id, batch_id, run_name, area_under_pr, {_PARAMETERS}
FROM model_runs WHERE experiment = 'final' AND {common.HAS_AREA_UNDER_PR}
ORDER BY area_under_pr DESC, batch_id, seq, run_id LIMIT 1
"""

BEST_MODEL_TAG = f"""
SELECT run_id, if(isnan(area_under_pr), NULL, area_under_pr) AS area_under_pr, place,
       r.best_model AS was_tagged, coalesce(place = 1, false) AS best_model
FROM model_runs r
LEFT JOIN (SELECT run_id, row_number() OVER (ORDER BY area_under_pr DESC, batch_id, seq, run_id) AS place
           FROM model_runs WHERE experiment = 'final' AND {common.HAS_AREA_UNDER_PR}) USING (run_id)
WHERE experiment = 'final'
"""

PUBLISH_BATCH_WINNERS = f"""
SELECT batch_id, count(*) OVER (PARTITION BY batch_id) AS candidates, run_id, family, area_under_pr,
       lead(area_under_pr) OVER best_first AS runner_up_pr,
       batch_id NOT IN (SELECT batch_id FROM model_runs
                        WHERE experiment = 'final' AND run_name = 'final best models') AS newly_published
FROM model_runs WHERE experiment = 'final' AND family IS NOT NULL AND {common.HAS_AREA_UNDER_PR}
WINDOW best_first AS (PARTITION BY batch_id ORDER BY area_under_pr DESC, seq, run_id)
QUALIFY row_number() OVER best_first = 1
"""

MODEL_REGISTER = """
WITH kept AS (SELECT run_id, name, version FROM saved_models WHERE name IS NOT NULL AND version IS NOT NULL),
registry AS (
    SELECT *, false AS newly_registered FROM kept
    UNION ALL
    SELECT run_id, m.family,
           coalesce((SELECT max(version) FROM kept WHERE kept.name = m.family), 0)
               + row_number() OVER (PARTITION BY m.family ORDER BY started_at NULLS LAST, run_id),
           true
    FROM saved_models m LEFT JOIN model_runs USING (run_id) WHERE name IS NULL OR version IS NULL)
SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC, run_id) = 1 AS is_latest FROM registry
"""

LOAD_BEST_MODEL = f"""
SELECT run_id, family, name, version, area_under_pr, len(weights)::INT AS weight_count,
       list_unique([n.tree FOR n IN nodes])::INT AS trees,
       len([n FOR n IN nodes IF n.feature IS NULL])::INT AS leaves,
       coalesce(list_max([floor(log2(n.node)) FOR n IN nodes]), 0)::INT AS tree_depth
FROM ({common.BEST_MODEL})
"""

TREE_FEATURE_IMPORTANCE = f"""
WITH tree_nodes AS (
    SELECT *, 2 * positives * negatives / (positives + negatives) AS impurity
    FROM (SELECT run_id, unnest(nodes, recursive := true) FROM saved_models)),
gains AS (
    SELECT n.run_id, {common.FEATURE_NAMES}[n.feature + 1] AS feature,
           round(n.impurity - sum(child.impurity), 11) AS gain
    FROM tree_nodes n
    JOIN tree_nodes child ON child.run_id = n.run_id AND child.tree = n.tree AND child.node // 2 = n.node
    GROUP BY n.run_id, n.tree, n.node, n.feature, n.impurity)
SELECT run_id, feature, count(gain) AS splits,
       round(coalesce(sum(gain), 0) / nullif(sum(sum(gain)) OVER (PARTITION BY run_id), 0), 9) AS importance
FROM (SELECT run_id, unnest({common.FEATURE_NAMES}) AS feature FROM saved_models WHERE len(nodes) > 0)
LEFT JOIN gains USING (run_id, feature)
GROUP BY run_id, feature
"""
