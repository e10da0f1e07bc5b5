"""Test AUC metrics against a hand-computed case and MLlib, and compare binned AUC with exact AUC."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, inline, lit, struct, when

from hangarcast.functions.numeric import unit_hash
from hangarcast.ml.fitting import evaluate_auc
from hangarcast.operators import curves
from hangarcast.plans import monitoring, monitoring_sql
from tests.compare import run_sql


def make_scored_df(spark, pairs):
    return spark.createDataFrame(pairs, "score double, label int")


def test_auc_with_tied_scores(spark):
    scored_df = make_scored_df(
        spark, [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 0), (0.4, 1), (0.1, 0)]
    )
    assert evaluate_auc(scored_df) == pytest.approx((143 / 180, 13 / 18))


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], (None, None)),
        ([(0.2, 0), (0.7, 0)], (None, None)),
        ([(0.2, 1), (0.7, 1)], (1.0, None)),
    ],
)
def test_undefined_auc_is_null(spark, pairs, expected):
    assert evaluate_auc(make_scored_df(spark, pairs)) == expected


@pytest.fixture
def hard_scores(spark):
    """Predictions from models with uniform, tightly clustered or heavily tied scores, or rare positives."""
    u = unit_hash("id", salt="score")
    v = unit_hash("id", salt="label")
    distributions = {
        "even": (u, v < u),
        "crowded": (0.2 + u * 1e-9, v < u),
        "tiny": (F.pow(u, 40), v < u * u),
        "tied": (
            when(u.between(0.6, 0.9995), 0.8).otherwise(u),
            (u > 0.9995) | (v < u / 4),
        ),
        "rare": (u, v < F.pow(u, 2000)),
        "thousand": (floor(u * 1000) / 1000, v < u),
    }
    model_structs = [
        struct(
            lit(name).alias("model"),
            score.alias("score"),
            label.cast("int").alias("label"),
        )
        for name, (score, label) in distributions.items()
    ]
    return spark.range(30_000).select(inline(array(*model_structs)))


def test_auc_matches_mllib_across_many_partitions(hard_scores, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    for row in (
        curves.compute_exact_auc(hard_scores, ["model"])
        .filter("model IN ('even', 'tied')")
        .collect()
    ):
        model_df = hard_scores.filter(col("model") == row.model)
        assert row.area_under_pr == pytest.approx(
            evaluator.setMetricName("areaUnderPR").evaluate(model_df), abs=1e-9
        )
        assert row.area_under_roc == pytest.approx(
            evaluator.setMetricName("areaUnderROC").evaluate(model_df), abs=1e-9
        )


def assert_binned_close_to_exact(binned, exact, distinct_scores):
    assert (binned["scored_rows"], binned["positives"]) == (
        exact["scored_rows"],
        exact["positives"],
    )
    for metric in ("area_under_pr", "area_under_roc"):
        assert binned[metric] == (
            None if exact[metric] is None else pytest.approx(exact[metric], abs=0.003)
        )
    if distinct_scores <= 1000:
        assert binned["curve_points"] == distinct_scores
    else:
        assert 500 <= binned["curve_points"] <= 1500


def test_binned_auc_is_close_to_exact_on_edge_case_distributions(hard_scores):
    exact = {
        row.model: row
        for row in curves.compute_auc(
            curves.curve_points(hard_scores, ["model"]), ["model"]
        ).collect()
    }
    binned = curves.compute_auc(
        curves.binned_curve_points(hard_scores, ["model"], 1000), ["model"]
    ).collect()
    assert len(binned) == len(exact)
    for row in binned:
        assert_binned_close_to_exact(
            row, exact[row.model], exact[row.model].curve_points
        )


@pytest.mark.parametrize("fleet", ["medium_fleet", "awkward", "empty"])
def test_binned_auc_report_is_close_to_exact(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    exact = {
        row["family"]: row
        for row in run_sql(data_dir, monitoring_sql.CURVE_AREAS).to_pylist()
    }
    point_families = run_sql(data_dir, monitoring_sql.THRESHOLD_CURVE)[
        "family"
    ].to_pylist()
    binned = monitoring.curve_areas_binned(spark, data_dir).collect()
    assert len(binned) == len(exact)
    for row in binned:
        assert_binned_close_to_exact(
            row, exact[row.family], point_families.count(row.family)
        )
