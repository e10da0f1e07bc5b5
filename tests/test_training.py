"""Tests for model selection, run tracking and failure recovery in training batches."""

import json
import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import desc

from hangarcast.domain import FEATURES
from hangarcast.ml.families import FAMILIES
from hangarcast.ml.fitting import with_score
from hangarcast.plans import common_sql, scoring, training
from hangarcast.sources.schemas import MODEL_RUNS
from hangarcast.sources.tables import create_local_dataframe
from hangarcast.tracking.store import ModelStore
from hangarcast.tuning.candidates import (
    SearchSpaceExhausted,
    Surrogate,
    uniform_candidates,
)
from tests.compare import assert_results_equal, roc_area, sorted_rows, run_sql
from tests.tables import logistic_model, run, write_tables


def assert_in_range(family: str, params: dict) -> None:
    assert set(params) == {parameter.name for parameter in FAMILIES[family].parameters}
    for parameter in FAMILIES[family].parameters:
        value = params[parameter.name]
        assert parameter.low <= value < parameter.high and value == parameter.coerce(
            value
        )


def sensor_roc(matrix) -> float:
    return roc_area(matrix["sensor_avg"], matrix["label"])


def copy_fleet_with_tables(source_dir: str, target_dir, **overrides) -> str:
    """Copy the training matrix's source tables, adding or replacing the tables given in `overrides`."""
    names = (
        "sensor_readings",
        "sensor_files",
        "aircraft_utilization",
        "operation_interruption",
    )
    return write_tables(
        target_dir,
        **{name: run_sql(source_dir, f"FROM {name}").to_pylist() for name in names}
        | overrides,
    )


def test_better_refit_is_tagged_best_and_used_for_scoring(spark, small_fleet, tmp_path):
    weak_runs = [run("weak", "final", "zzz", 1, "decision_tree", 0.01, best_model=True)]
    result = training.train_and_select(
        spark,
        copy_fleet_with_tables(small_fleet, tmp_path, model_runs=weak_runs),
        tmp_path,
    ).collect()
    assert [row.version for row in result] == [1, 1, 1]
    assert [row.area_under_pr for row in result if row.best_model] == [
        max(row.area_under_pr for row in result)
    ]
    (best_run,) = (
        ModelStore(spark, str(tmp_path)).history.read().where("best_model").collect()
    )
    assert best_run.batch_id > "zzz"
    predictions = scoring.runtime_classify(spark, small_fleet, store=tmp_path)
    assert sorted_rows(predictions.select("run_id").distinct()) == [(best_run.run_id,)]


def test_no_interruptions_yields_null_auc_and_no_best_model(
    spark, small_fleet, tmp_path
):
    result = training.train_and_select(
        spark, copy_fleet_with_tables(small_fleet, tmp_path, operation_interruption=[])
    )
    assert (
        sorted_rows(result.select("area_under_pr", "area_under_roc", "best_model"))
        == [(None, None, False)] * 3
    )


@pytest.mark.parametrize("job", [training.train_and_select, training.refit_and_compare])
def test_empty_matrix_raises_descriptive_error(spark, tmp_path, job):
    with pytest.raises(ValueError, match="too few rows"):
        job(spark, write_tables(tmp_path, model_runs=stopped_search()))


def test_trials_have_null_metrics_without_training_rows(spark, empty):
    result = training.tune_model(spark, empty, trials=3)
    outcomes = result.select("trial", "area_under_pr", "is_best").distinct()
    assert sorted_rows(outcomes) == [
        (1, None, True),
        (2, None, False),
        (3, None, False),
    ]
    assert result.drop("trial", "is_best").distinct().count() == 9


def test_custom_classifier_is_tuned_on_its_objective_and_used_for_scoring(
    spark, small_fleet, tmp_path
):
    result = training.tune_custom_classifier(spark, small_fleet, tmp_path).toPandas()
    runs = result.groupby("run_number")[["max_depth", "max_iter", "loss"]].first()
    eval_df = result[
        result["split_name"]
        == result["run_number"].map(lambda n: "test" if n == 4 else "validation")
    ]
    squared_errors = (eval_df["score"] - eval_df["label"]) ** 2
    assert list(runs["loss"]) == pytest.approx(
        list(squared_errors.groupby(eval_df["run_number"]).mean())
    )
    assert list(runs.loc[4])[:2] == list(runs.loc[runs["loss"][:3].idxmin()])[:2]

    store = ModelStore(spark, str(tmp_path))
    assert sorted_rows(store.history.read_with_losses("final").select("loss")) == [
        (runs["loss"][4],)
    ]
    assert sorted_rows(store.models.select("name", "version")) == [("boosted_trees", 1)]
    predictions = scoring.runtime_classify(
        spark, small_fleet, store=tmp_path
    ).toPandas()
    assert (
        len(predictions) > 0
        and (
            predictions["score"].isna()
            == predictions[list(FEATURES)].isna().any(axis=1)
        ).all()
    )


def stopped_search() -> list[dict]:
    def make_trial(number, pr_auc, max_depth, **overrides):
        fields = {
            "parent_run_id": "search",
            "run_name": f"decision_tree_iteration_{number}",
            **overrides,
        }
        params = {"maxDepth": max_depth, "maxBins": 20.0}
        return run(
            f"trial{number}",
            "tuning",
            "b2",
            1 + number,
            "decision_tree",
            pr_auc,
            params=params,
            **fields,
        )

    return [
        run("older", "tuning", "b1", 1, "decision_tree", status="running"),
        run("search", "tuning", "b2", 1, "decision_tree", status="running"),
        make_trial(1, float("nan"), 3.0),
        make_trial(2, 1.0, 4.0),
        make_trial(3, None, 5.0, status="running"),
        run("newer", "tuning", "b3", 1, "decision_tree"),
    ]


def test_resume_returns_empty_without_interrupted_search(spark, empty):
    assert training.tuning_resume(spark, empty).isEmpty()


def test_refit_and_compare(spark, medium_fleet, medium_matrix, tmp_path):
    result = training.refit_and_compare(spark, medium_fleet, tmp_path)
    best_trials_sql = f"""
        SELECT family, first(run_id ORDER BY area_under_pr DESC, batch_id, seq, run_id) AS trial_run_id FROM model_runs
        WHERE experiment = 'tuning' AND parent_run_id IS NOT NULL AND {common_sql.HAS_AREA_UNDER_PR} GROUP BY family"""
    assert_results_equal(
        result.select("family", "trial_run_id"), run_sql(medium_fleet, best_trials_sql)
    )
    ranked = result.orderBy(desc("area_under_pr")).collect()
    assert [row.place for row in ranked] == [1, 2, 3]
    assert (
        max(row.area_under_roc for row in ranked)
        >= sensor_roc(medium_matrix.drop_null()) - 0.1
    )
    store = ModelStore(spark, str(tmp_path))
    assert store.history.read().join(store.registry.read(), "run_id").count() == 3


def test_refit_handles_edge_case_logged_hyperparameters(spark, awkward):
    assert training.refit_and_compare(spark, awkward).count() == 3


def test_refit_returns_empty_without_trials(spark, empty):
    assert training.refit_and_compare(spark, empty).isEmpty()


@pytest.mark.parametrize("has_champion", [True, False])
def test_promotion_requires_outperforming_existing_champion(
    spark, medium_fleet, medium_matrix, tmp_path, has_champion
):
    inverted_model = logistic_model(
        "old", [6.0, 0.0, 0.0, 0.0, -0.1], "random_forest", 4
    )
    data_dir = copy_fleet_with_tables(
        medium_fleet,
        tmp_path / "data",
        model_runs=[run("old", "final", "b1", 1, "logistic_regression", 0.9)],
        saved_models=[inverted_model] * has_champion,
    )
    result = training.retrain_and_promote(spark, data_dir, tmp_path).first()

    matrix = medium_matrix.drop_null().to_pandas()
    holdout_start = matrix["timeid"].max() - timedelta(27)
    holdout = matrix[matrix["timeid"] >= holdout_start]
    assert result.train_rows == (matrix["timeid"] < holdout_start - timedelta(7)).sum()
    assert result.holdout_rows == len(holdout)
    assert result.challenger_roc >= sensor_roc(holdout) - 0.1
    assert (result.champion_run_id, result.promoted) == (
        ("old", True) if has_champion else (None, False)
    )

    store = ModelStore(spark, str(tmp_path))
    assert store.history.read().count() == 2
    assert (
        sorted_rows(store.registry.read().select("version"))
        == [(4,), (5,)] * has_champion
    )
    if has_champion:
        assert store.registry.load("random_forest", 4).run_id == "old"
        challenger_run_id = store.registry.load("random_forest").run_id
        predictions = scoring.runtime_classify(spark, data_dir, store=tmp_path)
        assert sorted_rows(predictions.select("run_id").distinct()) == [
            (challenger_run_id,)
        ]
        rerun_result = training.retrain_and_promote(spark, data_dir, tmp_path).first()
        assert (rerun_result.champion_run_id, rerun_result.promoted) == (
            challenger_run_id,
            False,
        )


@pytest.mark.parametrize("family", FAMILIES)
def test_uniform_candidates_cover_search_space(family):
    candidates = uniform_candidates(FAMILIES[family], 300, "salt")
    assert (
        candidates == uniform_candidates(FAMILIES[family], 300, "salt")
        and len(set(map(str, candidates))) == 300
    )
    for params in candidates:
        assert_in_range(family, params)
    for p in FAMILIES[family].parameters:
        bin_counts = Counter(
            4 * (params[p.name] - p.low) // (p.high - p.low) for params in candidates
        )
        assert len(bin_counts) == 4 and min(bin_counts.values()) > 45


def trials_favouring_low_first_parameters() -> list[dict]:
    rng, trials = random.Random(3), []
    for name, family in FAMILIES.items():
        param = family.parameters[0]
        for i, params in enumerate(uniform_candidates(family, 120, "history")):
            pr_auc = (
                0.9
                - 0.5 * (params[param.name] - param.low) / (param.high - param.low)
                + rng.gauss(0, 0.02)
            )
            trials.append(
                run(
                    f"{name}{i}",
                    "tuning",
                    "b1",
                    i,
                    name,
                    pr_auc,
                    parent_run_id="p",
                    params=params,
                )
            )
    return trials


def is_in_lowest_third(family: str, value: float) -> bool:
    param = FAMILIES[family].parameters[0]
    return value < param.low + (param.high - param.low) / 3


def test_surrogate_candidates_are_new_and_near_best_trials(spark):
    trials = trials_favouring_low_first_parameters()
    surrogate = Surrogate(create_local_dataframe(spark, trials, MODEL_RUNS))
    for family in FAMILIES:
        candidates = surrogate.next_trials(family, 6, "salt")
        assert len(set(map(str, candidates))) == 6
        for params in candidates:
            assert_in_range(family, params)
            assert params not in [trial["params"] for trial in trials]
            assert is_in_lowest_third(
                family, params[FAMILIES[family].parameters[0].name]
            )


def test_surrogate_candidates_approach_bounds_of_continuous_ranges(spark):
    surrogate = Surrogate(
        create_local_dataframe(
            spark, trials_favouring_low_first_parameters(), MODEL_RUNS
        )
    )
    reg_params = [
        surrogate.next_trials("logistic_regression", 1, str(salt))[0]["regParam"]
        for salt in range(30)
    ]
    assert len(set(reg_params)) == 30 and min(reg_params) < 1 / 64


def test_trials_without_metrics_do_not_exclude_candidates(spark):
    param_grid = [
        {"maxDepth": depth, "maxBins": bins}
        for depth in range(3, 11)
        for bins in range(8, 64)
    ]
    trials = [
        run(
            str(n),
            "tuning",
            "b1",
            n,
            "decision_tree",
            0.5 if n < 3 else None,
            parent_run_id="p",
            params=params,
        )
        for n, params in enumerate(param_grid)
    ]
    surrogate = Surrogate(create_local_dataframe(spark, trials, MODEL_RUNS))
    assert (
        sorted(
            surrogate.next_trials("decision_tree", 445, "salt"), key=param_grid.index
        )
        == param_grid[3:]
    )
    with pytest.raises(SearchSpaceExhausted):
        surrogate.next_trials("decision_tree", 446, "salt")


def test_bayesian_candidates_are_spread_across_best_region(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, model_runs=trials_favouring_low_first_parameters()
    )
    candidates = training.bayesian_next_candidates(spark, data_dir, count=3).collect()
    assert sorted((row.family, row.place) for row in candidates) == [
        (f, p) for f in sorted(FAMILIES) for p in (1, 2, 3)
    ]
    for row in candidates:
        assert row.promise > 0 and is_in_lowest_third(
            row.family, row[FAMILIES[row.family].parameters[0].column]
        )
    for name, family in FAMILIES.items():
        family_candidates = [row for row in candidates if row.family == name]
        scaled_points = [
            [row[p.column] / (p.high - p.low) for p in family.parameters]
            for row in family_candidates
        ]
        assert min(math.dist(a, b) for a, b in combinations(scaled_points, 2)) > 0.15


@pytest.mark.parametrize("fleet", ["awkward", "empty"])
def test_bayesian_search_handles_dirty_or_empty_history(spark, request, fleet):
    assert (
        training.bayesian_next_candidates(spark, request.getfixturevalue(fleet)).count()
        == 15
    )
