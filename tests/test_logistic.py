"""Test that logistic regression models fitted in shared passes minimise their objective and match MLlib."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, explode, lit, when

from hangarcast.domain import FEATURES, KEY_COLUMNS
from hangarcast.ml.logistic import (
    WEIGHT_COLUMNS,
    fit_logistic_models,
    positive_class_aggregates,
)
from hangarcast.ml.vectors import assemble_features
from hangarcast.plans import common_sql, labels_sql, models
from tests.compare import run_sql


def assert_minimises_objective(fit, features, labels, reg_param, elastic_net):
    """Assert that the weights attain the reported objective and satisfy the first-order optimality conditions."""
    x = np.asarray(features, float)
    y = np.asarray(labels, float)
    intercept, *weights = (fit[name] for name in WEIGHT_COLUMNS)
    margins = intercept + x @ weights
    std = x.std(axis=0, ddof=1)
    w_scaled = weights * std
    l1 = reg_param * elastic_net
    l2 = reg_param * (1 - elastic_net)
    loss = np.mean(np.logaddexp(0, margins) - y * margins)
    assert fit.objective == pytest.approx(
        loss + l1 * np.abs(w_scaled).sum() + l2 * w_scaled @ w_scaled / 2, abs=1e-10
    )

    residuals = 1 / (1 + np.exp(-margins)) - y
    gradient = (
        residuals @ (x - x.mean(axis=0)) / len(y) / np.maximum(std, 1e-6)
        + l2 * w_scaled
    )
    assert residuals.mean() == pytest.approx(0, abs=1e-7)
    assert np.all(
        np.where(
            w_scaled == 0,
            np.abs(gradient) - l1,
            np.abs(gradient + l1 * np.sign(w_scaled)),
        )
        < 1e-7
    )


@pytest.fixture(params=["medium_fleet", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_regularization_path(spark, data_dir):
    matrix_pdf = run_sql(data_dir, common_sql.MATRIX).drop_null().to_pandas()
    fits = models.logistic_regularization_path(spark, data_dir).collect()
    assert len({(fit.reg_param, fit.elastic_net) for fit in fits}) == 8
    for fit in fits:
        assert_minimises_objective(
            fit,
            matrix_pdf[list(FEATURES)],
            matrix_pdf["label"],
            fit.reg_param,
            fit.elastic_net,
        )


def test_fits_one_model_per_subsystem(spark, data_dir):
    pdf = (
        run_sql(data_dir, common_sql.FEATURE_ROWS)
        .drop_null()
        .to_pandas()
        .set_index(list(KEY_COLUMNS))
    )
    positive_days = (
        run_sql(data_dir, labels_sql.SUBSYSTEM_LABELS)
        .to_pandas()
        .set_index(list(KEY_COLUMNS))
    )
    labels = {
        subsystem: pdf.index.isin(days.index)
        for subsystem, days in positive_days.groupby("subsystem")
    }
    fits = models.subsystem_logistic_models(spark, data_dir).collect()
    assert sorted(fit.subsystem for fit in fits) == sorted(
        name for name, y in labels.items() if 0 < y.mean() < 1
    )
    for fit in fits:
        assert (fit.complete_rows, fit.positives) == (
            len(pdf),
            labels[fit.subsystem].sum(),
        )
        assert_minimises_objective(
            fit,
            pdf[list(FEATURES)],
            labels[fit.subsystem],
            reg_param=0.01,
            elastic_net=0,
        )


def test_coefficients_match_mllib(spark, medium_fleet, medium_matrix):
    (fit,) = models.logistic_regularization_path(
        spark, medium_fleet, reg_params=[0.01], elastic_nets=[0.5]
    ).collect()
    estimator = LogisticRegression(
        regParam=0.01, elasticNetParam=0.5, maxIter=200, tol=1e-12
    )
    mllib_model = estimator.fit(
        assemble_features(spark.createDataFrame(medium_matrix).coalesce(1))
    )
    assert [fit[name] for name in WEIGHT_COLUMNS] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-3
    )


def test_constant_collinear_and_perfectly_separating_features(spark):
    train_df = spark.range(60).select(
        lit(0.1).alias("flighthours"),
        (col("id") % 7).alias("flightcycles"),
        (col("id") % 7).alias("delayedminutes"),
        when(col("id") == 59, 1e6).otherwise(col("id")).alias("sensor_avg"),
        (col("id") > 56).cast("int").alias("label"),
    )
    model_specs_df = (
        train_df.where("label = 1")
        .agg(*positive_class_aggregates())
        .select(
            "*",
            lit(0.001).alias("reg_param"),
            explode(lit([0.0, 0.5, 0.9])).alias("elastic_net"),
        )
    )
    fits = fit_logistic_models(train_df, model_specs_df, models_per_pass=2).collect()
    train_pdf = train_df.toPandas()
    assert [fit.w_flighthours for fit in fits] == [0, 0, 0]
    for fit in fits:
        assert_minimises_objective(
            fit,
            train_pdf[list(FEATURES)],
            train_pdf["label"],
            fit.reg_param,
            fit.elastic_net,
        )
