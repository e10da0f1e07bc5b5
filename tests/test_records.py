"""Test the persisted output and idempotency of the run history and model registry jobs."""

import pytest
from pyspark.sql.functions import lit

from hangarcast.ml.saved_model import SavedModel
from hangarcast.plans import matrix, records, records_sql, scoring
from hangarcast.sources.schemas import MODEL_RUNS, SAVED_MODELS
from hangarcast.sources.tables import FleetTables, create_local_dataframe
from hangarcast.tracking.history import Batch
from hangarcast.tracking.store import ModelStore
from tests.compare import assert_results_equal, sorted_rows, run_sql
from tests.tables import logistic_model, run


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


def test_replayed_runs_are_stored_intact_without_duplicates(
    spark, awkward, tmp_path, store
):
    runs_df = FleetTables(spark, awkward).runs
    store.history.append(runs_df.filter("batch_id = 'b2'"))
    for _ in range(2):
        assert_results_equal(
            records.run_log(spark, awkward, tmp_path),
            run_sql(awkward, records_sql.RUN_LOG),
        )
    assert_results_equal(store.history.read(), runs_df)
    assert {path.name.partition("-open-")[0] for path in tmp_path.glob("runs/*=*")} == {
        "experiment_name=tuning",
        "experiment_name=final",
    }


def test_imported_unfinished_batches_share_a_partition_and_close_independently(
    spark, store, tmp_path
):
    open_runs = [
        run(f"search-{n}", "tuning", f"b{n}", 1, status="running", best_model=n == 3)
        for n in range(40)
    ]
    store.history.append(create_local_dataframe(spark, open_runs, MODEL_RUNS))
    assert len(list(tmp_path.glob("runs/*=*"))) == 1

    resumed_batch = Batch(store.history, "b7")
    store.history.record(
        resumed_batch.new_run("tuning", "trial", parent_run_id="search-7")
    )
    resumed_batch.close_searches()
    closed_runs_df = store.runs.filter("status != 'running'").select(
        "batch_id", "seq", "status"
    )
    assert sorted_rows(closed_runs_df) == [("b7", 1, "finished"), ("b7", 2, "failed")]
    store.history.retag()
    assert sorted_rows(store.runs.groupBy("best_model").count()) == [(False, 41)]


def test_closing_searches_does_not_rewrite_other_batches(spark, store):
    other_runs = [
        run("done", "tuning", "b1", 1),
        run("stopped", "tuning", "b2", 1, status="running"),
    ]
    store.history.append(create_local_dataframe(spark, other_runs, MODEL_RUNS))
    files_before = set(store.runs.inputFiles())
    batch = Batch(store.history)
    batch.open_searches()
    batch.close_searches()
    assert files_before < set(store.runs.inputFiles())
    assert sorted_rows(store.runs.groupBy("status").count()) == [
        ("finished", 4),
        ("running", 1),
    ]


def test_stale_tags_are_cleared_in_every_experiment(spark, awkward, tmp_path, store):
    records.best_model_tag(spark, awkward, tmp_path)
    assert sorted_rows(store.history.read().filter("best_model").select("run_id")) == [
        ("unsaved",)
    ]
    assert_results_equal(
        store.history.read().drop("best_model"),
        FleetTables(spark, awkward).runs.drop("best_model"),
    )


def test_publish_batch_winners_is_idempotent(spark, awkward, tmp_path, store):
    for _ in range(2):
        records.publish_batch_winners(spark, awkward, tmp_path)
    best_runs_df = (
        store.history.read("final")
        .filter("run_name = 'final best models'")
        .orderBy("batch_id")
    )
    assert [
        tuple(row)
        for row in best_runs_df.select("batch_id", "params", "area_under_pr").collect()
    ] == [
        ("b1", {}, 0.8),
        ("b2", {"regParam": 0.1}, 0.8),
        ("b3", {}, 0.99),
    ]


def test_model_versions_are_stable_after_failure_and_rerun(
    spark, awkward, tmp_path, store, stopping_at
):
    with stopping_at("versions"):
        records.model_register(spark, awkward, tmp_path)
    for _ in range(2):
        assert_results_equal(
            records.model_register(spark, awkward, tmp_path),
            run_sql(awkward, records_sql.MODEL_REGISTER),
        )
    assert store.registry.load("decision_tree", 4).run_id == "t001"
    assert store.registry.load("decision_tree").run_id == "orphan"
    with pytest.raises(LookupError):
        store.registry.load("decision_tree", 1)


def test_exported_best_model_can_be_loaded_for_scoring(spark, awkward, tmp_path):
    records.load_best_model(spark, awkward, tmp_path)
    model = SavedModel.load(spark, tmp_path)
    split_boundary_df = spark.sql(
        "SELECT 4.5D AS flighthours, 2 AS flightcycles, 0 AS delayedminutes, explode(array(61D, NULL)) AS sensor_avg"
    )
    assert model.run_id == "forest"
    assert sorted_rows(split_boundary_df.select(model.score())) == [
        (None,),
        (pytest.approx((2 / 4 + 1 / 4 + 2 / 10) / 3),),
    ]


def test_scoring_uses_saved_feature_order(spark, store):
    model_df = create_local_dataframe(
        spark, [logistic_model("reordered", [0.0, 1.0, 0.0], "small", 1)], SAVED_MODELS
    )
    store.registry.append(
        model_df.withColumn("features", lit(["sensor_avg", "flighthours"]))
    )
    features_df = spark.sql("SELECT 9D AS flighthours, 0D AS sensor_avg")
    assert sorted_rows(features_df.select(store.registry.load("small").score())) == [
        (0.5,)
    ]


@pytest.mark.parametrize(
    "job", [scoring.runtime_classify, scoring.batch_score, matrix.training_matrix]
)
def test_rerun_overwrites_output_for_plain_parquet_readers(
    spark, awkward, tmp_path, job
):
    first_result = job(spark, awkward, tmp_path).toArrow()
    job(spark, awkward, tmp_path)
    assert_results_equal(spark.read.parquet(str(tmp_path)), first_result)


@pytest.mark.parametrize(
    "job", [records.tuning_progress, records.load_best_model, scoring.batch_score]
)
def test_store_gives_same_results_as_its_source_tables(
    spark, awkward, tmp_path, store, job
):
    store.adopt(FleetTables(spark, awkward))
    assert not (tmp_path / "models").exists()
    assert_results_equal(job(spark, awkward, store=tmp_path), job(spark, awkward))
