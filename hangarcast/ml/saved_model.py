"""Models serialised as table rows: logistic weights, or tree nodes with their training class counts.

`weights` holds the intercept followed by one weight per feature. Tree traversal starts at node 1 and
moves from node n to 2n if the feature is at most the threshold, otherwise to 2n + 1. A tree model's
score is the mean positive rate of the leaves reached. Feature indices follow the model's `features`,
or the default order if the table has no such column. Other classifiers have neither weights nor
nodes, and are scored by the MLlib pipeline saved at `pipeline_path`.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, fields
from functools import cached_property, reduce
from typing import Any

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnotnull,
    lit,
    pandas_udf,
    struct,
    when,
    zeroifnull,
)

from hangarcast.domain import FEATURES
from hangarcast.functions.numeric import logistic
from hangarcast.sources.schemas import TREE_NODE
from hangarcast.sources.stored_table import read_table


def with_optional_columns(models: DataFrame) -> DataFrame:
    defaults = {
        "features": lit(list(FEATURES)),
        "pipeline_path": lit(None).cast("string"),
    }
    return models.select(
        "*",
        *(
            value.alias(name)
            for name, value in defaults.items()
            if name not in models.columns
        ),
    )


@dataclass(frozen=True)
class SavedModel:
    """A saved model loaded for scoring."""

    run_id: str
    family: str
    name: str | None
    version: int | None
    features: list[str]
    weights: list[float]
    nodes: pd.DataFrame
    pipeline_path: str | None

    @classmethod
    def each_of(cls, models: DataFrame) -> Iterator["SavedModel"]:
        """Lazily load each model in a table."""
        return map(cls._from_row, cls._for_transfer(models).toLocalIterator())

    @classmethod
    def first_of(cls, models: DataFrame) -> "SavedModel | None":
        """Load the model from a table with at most one row, or return None if it is empty."""
        row = cls._for_transfer(models).first()
        return None if row is None else cls._from_row(row)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedModel | None":
        """Load the model from a stored table with at most one row, or return None if it is empty."""
        return cls.first_of(read_table(spark, path))

    def score(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return P(label = 1) from weights or trees, or null if any feature is null. `overrides` replace columns."""
        features, is_complete = self._inputs(overrides)
        if self.nodes.empty:
            intercept, *weights = self.weights
            return logistic(
                sum(
                    (weight * x for weight, x in zip(weights, features)), lit(intercept)
                )
            )
        return when(is_complete, self._tree_score(*features))

    def with_score(
        self,
        df: DataFrame,
        output_col: str,
        overrides: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the score as `output_col`. Supports every classifier type."""
        if self.weights or not self.nodes.empty:
            return df.withColumn(output_col, self.score(overrides))
        features, is_complete = self._inputs(overrides)
        assembled = df.withColumn(
            "_vector", array_to_vector(array(*map(zeroifnull, features)))
        )
        score = when(is_complete, vector_to_array(col("_probability"))[1])
        return self._classifier.transform(assembled).select(
            *df.columns, score.alias(output_col)
        )

    def _inputs(
        self, overrides: Mapping[str, Column] | None
    ) -> tuple[list[Column], Column]:
        features = [
            (overrides or {}).get(name, col(name)).cast("double")
            for name in self.features
        ]
        return features, reduce(lambda a, b: a & b, map(isnotnull, features))

    @cached_property
    def _tree_score(self) -> Callable[..., Column]:
        return _build_tree_scoring_udf(self.nodes)

    @cached_property
    def _classifier(self):
        classifier = (
            PipelineModel.load(self.pipeline_path).stages[-1].setFeaturesCol("_vector")
        )
        return (
            classifier.setProbabilityCol("_probability")
            .setRawPredictionCol("")
            .setPredictionCol("")
        )

    @staticmethod
    def _for_transfer(models: DataFrame) -> DataFrame:
        """Convert `nodes` to a struct of arrays, which is much faster to collect than one object per node."""
        columnar = struct(*(col("nodes")[name].alias(name) for name in TREE_NODE.names))
        return with_optional_columns(models.withColumn("nodes", columnar)).select(
            *(f.name for f in fields(SavedModel))
        )

    @classmethod
    def _from_row(cls, row: Row) -> "SavedModel":
        return cls(**row.asDict() | {"nodes": pd.DataFrame(row.nodes.asDict())})


def _build_tree_scoring_udf(nodes: pd.DataFrame) -> Callable[..., Column]:
    """Build a pandas UDF that traverses each tree level by level for a whole batch of rows.

    The closure captures only arrays, so this package doesn't need to be installed on the executors.
    """
    tree_ids = nodes["tree"].to_numpy()
    node_ids = nodes["node"].to_numpy(np.int64)
    is_leaf = nodes["feature"].isna().to_numpy()
    node_index = pd.MultiIndex.from_arrays([tree_ids, node_ids])
    # Entries 2i and 2i + 1 hold the children of the node at position i. Leaves point to themselves, so rows stay there.
    successors = np.repeat(np.arange(len(nodes)), 2)
    for side in (0, 1):
        children = node_index.get_indexer(
            pd.MultiIndex.from_arrays([tree_ids, 2 * node_ids + side])
        )
        successors[side::2][~is_leaf] = children[~is_leaf]
    feature_ids = np.nan_to_num(nodes["feature"].to_numpy(float)).astype(np.int64)
    thresholds = nodes["threshold"].to_numpy(float)
    positive_rates = (
        nodes["positives"] / (nodes["positives"] + nodes["negatives"])
    ).to_numpy()
    max_node_ids = nodes.groupby("tree")["node"].transform("max").to_numpy()
    roots = [
        (int(root), int(max_node_ids[root]).bit_length() - 1)
        for root in np.flatnonzero(node_ids == 1)
    ]

    @pandas_udf("double")
    def tree_score(*columns: pd.Series) -> pd.Series:
        values = np.column_stack([column.to_numpy(float) for column in columns]).ravel()
        row_offsets = np.arange(0, len(values), len(columns))
        total = np.zeros(len(row_offsets))
        for root, depth in roots:
            current = np.full(len(row_offsets), root)
            for _ in range(depth):
                current = successors[
                    2 * current
                    + (values[row_offsets + feature_ids[current]] > thresholds[current])
                ]
            total += positive_rates[current]
        return pd.Series(total / len(roots))

    return tree_score


def export_pipeline(
    spark: SparkSession, pipeline: PipelineModel, path: str
) -> dict[str, list]:
    """Extract the `features`, `weights` and `nodes` of a fitted pipeline that is already saved at `path`."""
    assembler, classifier = pipeline.stages
    record = {
        "features": assembler.getInputCols(),
        "weights": [],
        "nodes": [],
        "pipeline_path": path,
    }
    if isinstance(classifier, LogisticRegressionModel):
        return record | {
            "weights": [
                classifier.intercept,
                *classifier.coefficients.toArray().tolist(),
            ]
        }
    if isinstance(
        classifier, (DecisionTreeClassificationModel, RandomForestClassificationModel)
    ):
        # MLlib doesn't expose tree nodes to Python, so read them from the saved pipeline.
        return record | {
            "nodes": _convert_tree_nodes(
                spark.read.parquet(f"{path}/stages/1_{classifier.uid}/data")
            )
        }
    return record


def _convert_tree_nodes(mllib_nodes: DataFrame) -> list[dict[str, Any]]:
    """Convert MLlib's saved nodes to our format. The node count is bounded by depth and tree count, not data size."""
    if "nodeData" in mllib_nodes.columns:
        mllib_nodes = mllib_nodes.select("treeID", "nodeData.*")
    else:
        mllib_nodes = mllib_nodes.withColumn("treeID", lit(0))
    is_internal = col("leftChild") >= 0
    nodes_df = mllib_nodes.select(
        "id",
        "leftChild",
        "rightChild",
        col("treeID").alias("tree"),
        when(is_internal, col("split.featureIndex")).alias("feature"),
        when(is_internal, get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        col("impurityStats")[0].cast("bigint").alias("negatives"),
        col("impurityStats")[1].cast("bigint").alias("positives"),
    )
    # MLlib gives a parent a lower id than its children, so this order visits parents first.
    nodes = (
        nodes_df.toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
        .to_pylist()
    )
    node_ids = {}
    for node in nodes:
        node["node"] = node_ids.get((node["tree"], node["id"]), 1)
        node_ids[node["tree"], node["leftChild"]] = 2 * node["node"]
        node_ids[node["tree"], node["rightChild"]] = 2 * node["node"] + 1
    return nodes
