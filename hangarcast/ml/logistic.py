"""Fit many regularised logistic regression models to convergence in shared passes over the same data.

Fitting them individually with MLlib takes dozens of passes each. With four features, Newton's method
needs about six, and a single aggregation yields the gradient and Hessian of every model.
The loss depends on the labels only through the feature sums over the positive rows, so models with
different labels also share these passes, without materialising a cross join of rows and labels.
"""

import json
from collections.abc import Sequence
from itertools import islice, product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    from_json,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from hangarcast.domain import FEATURES, KEY_COLUMNS
from hangarcast.functions.numeric import logistic
from hangarcast.ml.fitting import repartition_for_training
from hangarcast.ml.newton import NewtonOptimizer, Loss
from hangarcast.operators.joins import union_all
from hangarcast.operators.label_checks import labels_by_subsystem
from hangarcast.operators.matrix import is_complete
from hangarcast.sources.tables import create_local_dataframe
from hangarcast.sources.workspace import stage_as_parquet

WEIGHT_COLUMNS = ("intercept", *(f"w_{name}" for name in FEATURES))

# Maximum number of weight vectors sent to the executors per pass. Additional models are fitted in later batches.
MODELS_PER_PASS = 256
MAX_PASSES = 100

_IS_PENALISED = np.array([0.0] + [1.0] * len(FEATURES))
_UPPER_TRIANGLE = np.triu_indices(len(WEIGHT_COLUMNS))


def fit_regularization_path(
    matrix: DataFrame, reg_params: Sequence[float], elastic_nets: Sequence[float]
) -> DataFrame:
    """Fit one model on the matrix's label for each combination of regularisation strength and L1 ratio."""
    train_df = repartition_for_training(
        matrix.filter(is_complete()).select(*FEATURES, "label")
    )
    grid = [
        struct(
            lit(float(reg_param)).alias("reg_param"),
            lit(float(l1_ratio)).alias("elastic_net"),
        )
        for reg_param, l1_ratio in product(reg_params, elastic_nets)
    ]
    specs = (
        train_df.filter(col("label") == 1)
        .agg(*positive_class_aggregates())
        .select("*", inline(array(*grid)))
    )
    return fit_logistic_models(train_df, specs).select(
        "reg_param", "elastic_net", "objective", *WEIGHT_COLUMNS
    )


def fit_models_by_subsystem(
    features_df: DataFrame,
    interruptions: DataFrame,
    horizon_days: int,
    reg_param: float,
) -> DataFrame:
    """Fit one L2-regularised model for each subsystem that has both classes among the complete rows."""
    features_df = stage_as_parquet(features_df, "feature-rows")
    complete_df = features_df.filter(is_complete())
    feature_sums = array(
        *(F.sum(col("positive_sums")[index]) for index in range(len(FEATURES)))
    )
    specs = (
        labels_by_subsystem(
            features_df.select(*KEY_COLUMNS).distinct(), interruptions, horizon_days
        )
        .join(
            complete_df.groupBy(*KEY_COLUMNS).agg(*positive_class_aggregates()),
            list(KEY_COLUMNS),
        )
        .groupBy("subsystem")
        .agg(F.sum("positives").alias("positives"), feature_sums.alias("positive_sums"))
        .withColumns({"reg_param": lit(reg_param), "elastic_net": lit(0.0)})
    )
    models_df = fit_logistic_models(
        repartition_for_training(complete_df.select(*FEATURES)), specs
    )
    return models_df.select(
        "subsystem", "complete_rows", "positives", "objective", *WEIGHT_COLUMNS
    )


def positive_class_aggregates() -> list[Column]:
    """Return count and feature sum aggregates for a model's positive rows, the sufficient statistics of its labels."""
    feature_sums = array(*(F.sum(col(name).cast("double")) for name in FEATURES))
    return [count("*").alias("positives"), feature_sums.alias("positive_sums")]


def fit_logistic_models(
    df: DataFrame, specs: DataFrame, models_per_pass: int = MODELS_PER_PASS
) -> DataFrame:
    """Fit one model per spec that has both classes. `df` must contain complete rows and is read once per pass.

    Each spec has the columns from `positive_class_aggregates`, plus `reg_param` and `elastic_net`. As in MLlib,
    the penalty applies to standardised features. The result keeps the spec's columns except `positive_sums`,
    and adds `complete_rows`, the minimised `objective` and the weights on the original feature scale.
    """
    standardised = _StandardisedRows(df)
    result_fields = [StructField("complete_rows", LongType())]
    result_fields += [
        StructField(name, DoubleType()) for name in ("objective", *WEIGHT_COLUMNS)
    ]
    schema = StructType([*specs.drop("positive_sums").schema, *result_fields])

    pending = specs.filter(
        col("positives").between(1, standardised.count - 1)
    ).toLocalIterator()
    results = [create_local_dataframe(df.sparkSession, [], schema)]
    while batch := list(islice(pending, models_per_pass)):
        results.append(
            create_local_dataframe(df.sparkSession, _solve(standardised, batch), schema)
        )
    return union_all(results)


class _StandardisedRows:
    """Training data with standardised features, and the loss aggregations over it."""

    def __init__(self, df: DataFrame) -> None:
        # A constant feature gets a scale of 0, which keeps its weight at 0.
        scales = (
            when(F.min(c) < F.max(c), try_divide(lit(1.0), stddev_samp(c)))
            for c in FEATURES
        )
        self.count, means, scales = df.agg(
            count("*"),
            array(*(zeroifnull(avg(c)) for c in FEATURES)),
            array(*map(zeroifnull, scales)),
        ).first()
        self._centres = np.array(means)
        self._scales = np.array(scales)
        self._rows = df.withColumns(
            {
                name: (col(name) - mean) * scale
                for name, mean, scale in zip(FEATURES, means, scales)
            }
        )

        inputs = [lit(1.0), *map(col, FEATURES)]
        margin = col("margin")
        probability = col("chance")
        variance = probability * (1 - probability)
        self._margin = sum(col("weights")[index] * x for index, x in enumerate(inputs))
        # The negative class loss, log(1 + exp(margin)), in an overflow-safe form, then its gradient and Hessian.
        self._sums = [
            F.sum(
                greatest(margin, lit(0.0)) - log(greatest(probability, 1 - probability))
            ),
            array(*(F.sum(probability * x) for x in inputs)),
            array(
                *(
                    F.sum(variance * inputs[i] * inputs[j])
                    for i, j in zip(*_UPPER_TRIANGLE)
                )
            ),
        ]

    def losses(self, specs: Sequence[Row], weights: Sequence[np.ndarray]) -> list[Loss]:
        """Compute each model's loss at its weights in a single pass."""
        weight_vectors = from_json(
            lit(json.dumps([w.tolist() for w in weights])), "array<array<double>>"
        )
        sums_df = (
            self._rows.select("*", posexplode(weight_vectors).alias("model", "weights"))
            .withColumn("margin", self._margin)
            .withColumn("chance", logistic(col("margin")))
            .groupBy("model")
            .agg(*self._sums)
        )
        return [
            self._loss(specs[index], weights[index], *sums)
            for index, *sums in sorted(sums_df.collect())
        ]

    def _loss(
        self,
        spec: Row,
        weights: np.ndarray,
        value: float,
        gradient: list,
        hessian_upper: list,
    ) -> Loss:
        """Compute the mean loss from sums that treat all rows as negative, subtracting each positive row's margin."""
        centred_sums = np.array(spec.positive_sums) - spec.positives * self._centres
        positive_inputs = np.array([spec.positives, *(centred_sums * self._scales)])
        hessian = np.zeros((len(weights), len(weights)))
        hessian[_UPPER_TRIANGLE] = hessian.T[_UPPER_TRIANGLE] = hessian_upper
        totals = (
            value - positive_inputs @ weights,
            gradient - positive_inputs,
            hessian,
        )
        return Loss(*(total / self.count for total in totals))

    def in_own_units(self, weights: np.ndarray) -> dict[str, float]:
        coefficients = weights[1:] * self._scales
        return dict(
            zip(
                WEIGHT_COLUMNS,
                [
                    float(weights[0] - coefficients @ self._centres),
                    *coefficients.tolist(),
                ],
            )
        )


def _solve(data: _StandardisedRows, specs: Sequence[Row]) -> list[dict]:
    optimizers = [
        NewtonOptimizer(
            start=np.log(spec.positives / (data.count - spec.positives))
            * (1 - _IS_PENALISED),
            l1=spec.reg_param * spec.elastic_net * _IS_PENALISED,
            l2=spec.reg_param * (1 - spec.elastic_net) * _IS_PENALISED,
        )
        for spec in specs
    ]
    for _ in range(MAX_PASSES):
        active = [index for index, opt in enumerate(optimizers) if not opt.converged]
        if not active:
            break
        losses = data.losses(
            [specs[index] for index in active],
            [optimizers[index].trial for index in active],
        )
        for index, loss in zip(active, losses):
            optimizers[index].step(loss)
    else:
        raise ArithmeticError(
            f"logistic models did not converge in {MAX_PASSES} passes; raise the penalty"
        )
    return [
        {
            **spec.asDict(),
            "complete_rows": data.count,
            "objective": opt.objective,
            **data.in_own_units(opt.weights),
        }
        for spec, opt in zip(specs, optimizers)
    ]
