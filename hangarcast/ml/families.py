"""Classifier families and their hyperparameter search spaces."""

import random
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

Params = Mapping[str, float]


@dataclass(frozen=True)
class Parameter:
    """A tunable hyperparameter: its MLlib name, report column and search range `low <= value < high`."""

    name: str
    column: str
    low: int
    high: int
    whole: bool

    def coerce(self, value: float) -> int | float:
        return int(value) if self.whole else float(value)

    def draw(self, rng: random.Random) -> int | float:
        return self.coerce(self.low + (self.high - self.low) * rng.random())


# Hyperparameter search ranges.
MAX_DEPTH = Parameter("maxDepth", "max_depth", 3, 11, whole=True)
MAX_BINS = Parameter("maxBins", "max_bins", 8, 64, whole=True)
NUM_TREES = Parameter("numTrees", "num_trees", 5, 50, whole=True)
REG_PARAM = Parameter("regParam", "reg_param", 0, 1, whole=False)
ELASTIC_NET = Parameter("elasticNetParam", "elastic_net", 0, 1, whole=False)
MAX_ITER = Parameter("maxIter", "max_iter", 5, 25, whole=True)

PARAMETERS = (MAX_DEPTH, MAX_BINS, NUM_TREES, REG_PARAM, ELASTIC_NET, MAX_ITER)


@dataclass(frozen=True)
class Family:
    """A probabilistic MLlib classifier type with its tunable hyperparameters and their defaults."""

    name: str
    estimator: type[Estimator]
    parameters: tuple[Parameter, ...]
    defaults: Params

    def classifier(self, params: Params, seed: int) -> Estimator:
        """Build the estimator from recorded `params`. Missing or null values use defaults; unknown keys are ignored."""
        resolved = {
            **self.defaults,
            **{name: value for name, value in params.items() if value is not None},
        }
        classifier = self.estimator(
            **{p.name: p.coerce(resolved[p.name]) for p in self.parameters}
        )
        # Caching node ids avoids sending the trees to executors and traversing them again at every level.
        common = {"seed": seed, "cacheNodeIds": True}
        return classifier.setParams(
            **{
                name: value
                for name, value in common.items()
                if classifier.hasParam(name)
            }
        )


DECISION_TREE = Family(
    "decision_tree",
    DecisionTreeClassifier,
    (MAX_DEPTH, MAX_BINS),
    {"maxDepth": 5, "maxBins": 32},
)
RANDOM_FOREST = Family(
    "random_forest",
    RandomForestClassifier,
    (NUM_TREES, MAX_DEPTH, MAX_BINS),
    {"numTrees": 20, "maxDepth": 5, "maxBins": 32},
)
LOGISTIC_REGRESSION = Family(
    "logistic_regression",
    LogisticRegression,
    (REG_PARAM, ELASTIC_NET, MAX_ITER),
    {"regParam": 0.01, "elasticNetParam": 0.5, "maxIter": 24},
)

# Families are recorded in this order, which is also the tie-break order.
FAMILIES: Mapping[str, Family] = {
    f.name: f for f in (DECISION_TREE, RANDOM_FOREST, LOGISTIC_REGRESSION)
}

# Excluded from the search unless explicitly requested.
BOOSTED_TREES = Family(
    "boosted_trees",
    GBTClassifier,
    (Parameter("maxDepth", "max_depth", 2, 6, whole=True), MAX_ITER),
    {"maxDepth": 3, "maxIter": 20},
)
