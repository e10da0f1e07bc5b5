"""Hyperparameter candidate generation.

The first candidates of a search are sampled uniformly. Later ones follow the Parzen-estimator form
of Bayesian optimisation (Bergstra et al., 2011): trials are split into the top quartile and the
rest, and expected improvement is highest where the ratio of their densities is highest. Spark
aggregates a trial history of any size into per-parameter histograms. These are only used for
density estimation: candidates can take any value in their ranges.
"""

import itertools
import math
import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    floor,
    isnotnull,
    percentile_approx,
    posexplode,
    when,
)

from hangarcast.ml.families import FAMILIES, Family, Parameter, Params
from hangarcast.tracking.run_reports import with_loss

TOP_TRIAL_FRACTION = 0.25
HISTOGRAM_CELLS = 128

# Base size of the candidate pool. Small search spaces are enumerated; larger ones are sampled uniformly.
POOL_SIZE = 4096

# Sampling temperature: 0 always picks the best candidate, 1 samples in proportion to the density ratio.
EXPLORATION = 0.25

# Radius, as a fraction of each parameter range, within which a selected candidate penalises its neighbours.
SPACING = 0.2


class SearchSpaceExhausted(ValueError):
    """Raised when a model family has fewer untried configurations than the number of trials requested."""


class Proposal(NamedTuple):
    """A candidate configuration. `promise` is the log density ratio of the top trials to the rest at `params`."""

    params: Params
    promise: float
    times_tried: int


def uniform_candidates(family: Family, count: int, salt: str) -> list[Params]:
    """Sample distinct candidates uniformly from the search space, truncating integer parameters."""
    if count > _space_size(family):
        raise SearchSpaceExhausted(
            f"{family.name} has only {_space_size(family)} different settings"
        )
    rng = random.Random(f"{family.name}:{salt}")
    candidates = {}
    while len(candidates) < count:
        params = {
            parameter.name: parameter.draw(rng) for parameter in family.parameters
        }
        candidates[tuple(params.values())] = params
    return list(candidates.values())


class Surrogate:
    """Surrogate model that scores hyperparameter candidates for `families` based on past trials."""

    def __init__(
        self, trials: DataFrame, families: Mapping[str, Family] = FAMILIES
    ) -> None:
        self.families = families
        trials = with_loss(trials.filter(col("family").isin(*families)))
        self._histograms = _histograms(trials.filter(isnotnull("loss")), families)
        # Only all-integer configurations can repeat, and their ranges bound the number of rows collected.
        discrete_families = {
            name: family
            for name, family in families.items()
            if math.isfinite(_space_size(family))
        }
        grouped_trials = trials.filter(col("family").isin(*discrete_families)).groupBy(
            "family", _parameter_array(families, _value)
        )
        count_rows = grouped_trials.agg(F.count("*"), F.count("loss")).collect()
        self._tried = {
            (name, tuple(point)): (n_trials, n_evaluated)
            for name, point, n_trials, n_evaluated in count_rows
        }

    def next_trials(
        self, family_name: str, count: int, salt: str, excluded: Sequence[Params] = ()
    ) -> list[Params]:
        """Sample `count` candidates that are neither evaluated nor `excluded`, favouring high density ratios.

        A candidate whose trials all lack a loss is retried only when no untried candidates remain.
        """
        pool, log_ratios, n_trials, n_evaluated = self._pool(
            family_name, salt, count + len(excluded)
        )
        rng = np.random.default_rng(
            random.Random(f"{family_name}:{salt}").getrandbits(64)
        )
        is_eligible = (n_evaluated == 0) & np.array(
            [params not in excluded for params in pool]
        )
        if is_eligible.sum() < count:
            raise SearchSpaceExhausted(
                f"{family_name} has only {is_eligible.sum()} untried settings left"
            )
        scores = log_ratios + EXPLORATION * rng.gumbel(size=len(pool))
        selected = _select_diverse_candidates(
            self.families[family_name],
            pool,
            scores,
            [is_eligible & (n_trials == 0), is_eligible],
            count,
        )
        return [pool[index] for index in selected]

    def most_promising(self, family_name: str, count: int) -> list[Proposal]:
        """Return a diverse set of top candidates, starting with untried ones that have a positive log ratio."""
        pool, log_ratios, n_trials, _ = self._pool(family_name, "proposals", count)
        selected = _select_diverse_candidates(
            self.families[family_name],
            pool,
            log_ratios,
            [(n_trials == 0) & (log_ratios > 0), n_trials >= 0],
            count,
        )
        return [
            Proposal(pool[index], float(log_ratios[index]), int(n_trials[index]))
            for index in selected
        ]

    def _pool(
        self, family_name: str, salt: str, min_size: int
    ) -> tuple[list[Params], np.ndarray, np.ndarray, np.ndarray]:
        """Return candidates with their log density ratios, trial counts and counts of trials with a loss."""
        family = self.families[family_name]
        pool_size = (
            POOL_SIZE
            + min_size
            + sum(trial_family == family_name for trial_family, _ in self._tried)
        )
        if _space_size(family) <= 2 * pool_size:
            grid = itertools.product(*(range(p.low, p.high) for p in family.parameters))
            pool = [
                {p.name: value for p, value in zip(family.parameters, point)}
                for point in grid
            ]
        else:
            pool = uniform_candidates(family, pool_size, f"pool:{salt}")
        log_ratios = np.zeros(len(pool))
        for param_index, positions in enumerate(_to_unit_cube(family, pool).T):
            best_density, rest_density = (
                _estimate_density(
                    self._histograms[family_name, param_index, is_best], positions
                )
                for is_best in (True, False)
            )
            log_ratios += np.log(best_density / rest_density)
        n_trials, n_evaluated = np.array(
            [
                self._tried.get((family_name, tuple(params.values())), (0, 0))
                for params in pool
            ]
        ).T
        return pool, log_ratios, n_trials, n_evaluated


def _space_size(family: Family) -> float:
    return math.prod(p.high - p.low if p.whole else math.inf for p in family.parameters)


def _value(parameter: Parameter) -> Column:
    """Return a trial's value for `parameter`, or null if it is missing or out of range."""
    value = col("params")[parameter.name]
    return when(
        (value >= parameter.low) & (value < parameter.high),
        floor(value) if parameter.whole else value,
    )


def _normalize(parameter: Parameter, value):
    """Scale a value or column from the parameter's range to [0, 1]. Integers map to the midpoint of their step."""
    return (value + 0.5 * parameter.whole - parameter.low) / (
        parameter.high - parameter.low
    )


def _to_unit_cube(family: Family, pool: list[Params]) -> np.ndarray:
    return np.column_stack(
        [
            _normalize(p, np.array([params[p.name] for params in pool]))
            for p in family.parameters
        ]
    )


def _parameter_array(families: Mapping[str, Family], to_column) -> Column:
    return coalesce(
        *(
            when(col("family") == f.name, array(*map(to_column, f.parameters)))
            for f in families.values()
        )
    )


def _histograms(
    evaluated_df: DataFrame, families: Mapping[str, Family]
) -> dict[tuple[str, int, bool], np.ndarray]:
    """Count trials per bin, keyed by family, parameter index and whether they are among the family's best."""
    thresholds_df = evaluated_df.groupBy("family").agg(
        percentile_approx("loss", TOP_TRIAL_FRACTION).alias("bar")
    )
    bin_index = _parameter_array(
        families, lambda p: floor(_normalize(p, _value(p)) * HISTOGRAM_CELLS)
    )
    # Safe to broadcast: there is one threshold row per family being searched.
    binned_df = evaluated_df.join(broadcast(thresholds_df), "family").select(
        "family",
        (col("loss") <= col("bar")).alias("is_best"),
        posexplode(bin_index).alias("number", "cell"),
    )
    histograms = defaultdict(lambda: np.zeros(HISTOGRAM_CELLS))
    for *key, bin_index, count in (
        binned_df.dropna()
        .groupBy("family", "number", "is_best", "cell")
        .count()
        .collect()
    ):
        histograms[tuple(key)][min(bin_index, HISTOGRAM_CELLS - 1)] += count
    return histograms


def _estimate_density(counts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Evaluate a Gaussian kernel density estimate at `positions`, with a uniform prior weighted as one trial."""
    centres = (np.arange(HISTOGRAM_CELLS) + 0.5) / HISTOGRAM_CELLS
    bandwidth = max(counts.sum(), 1) ** -0.2 / 4
    kernel = np.exp(-0.5 * (np.subtract.outer(centres, centres) / bandwidth) ** 2)
    return np.interp(
        positions,
        centres,
        (kernel / kernel.mean(axis=0) @ counts + 1) / (counts.sum() + 1),
    )


def _select_diverse_candidates(
    family: Family,
    pool: list[Params],
    scores: np.ndarray,
    tiers: list[np.ndarray],
    count: int,
) -> list[int]:
    """Greedily select pool indices by score, exhausting tiers in order. Each selection penalises nearby candidates."""
    points = _to_unit_cube(family, pool)
    is_available = np.ones(len(pool), bool)
    selected = []
    for tier in tiers:
        while len(selected) < count and len(
            remaining := np.flatnonzero(tier & is_available)
        ):
            selected.append(best_index := int(remaining[scores[remaining].argmax()]))
            is_available[best_index] = False
            similarity = np.exp(
                -0.5 * np.square((points - points[best_index]) / SPACING).sum(axis=1)
            )
            scores = scores + np.log1p(-0.999 * similarity)
    return selected
