"""Driver-side update of a logistic model's five weights between passes over the data.

Uses Newton's method with step halving. The L1 penalty is handled by coordinate descent on the
quadratic approximation, as in Friedman, Hastie and Tibshirani (2010).
"""

from typing import NamedTuple

import numpy as np

STEP_TOLERANCE = 1e-7
MAX_SWEEPS = 1000

# Allows for floating-point error in the aggregated sums, and keeps the Hessian invertible.
NUMERICAL_TOLERANCE = 1e-12


class Loss(NamedTuple):
    """The unpenalised mean loss at a given weight vector, with its gradient and Hessian."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


class NewtonOptimizer:
    """Tracks the best `weights` so far, their `objective`, and the `trial` weights to evaluate next."""

    def __init__(self, start: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> None:
        self.trial, self.l1, self.l2 = start, l1, l2
        self.weights = np.full(len(start), np.inf)
        self.objective = np.inf

    @property
    def converged(self) -> bool:
        return np.abs(self.trial - self.weights).max() < STEP_TOLERANCE

    def step(self, loss: Loss) -> None:
        """Given the loss at `trial`, take a Newton step from there, or halve the last step if the objective rose."""
        objective = (
            loss.value + self.l1 @ np.abs(self.trial) + self.l2 @ self.trial**2 / 2
        )
        if objective > self.objective + NUMERICAL_TOLERANCE:
            self.trial = (self.weights + self.trial) / 2
            return
        self.weights, self.objective = self.trial, float(objective)
        gradient = loss.gradient + self.l2 * self.weights
        hessian = loss.hessian + np.diag(self.l2 + NUMERICAL_TOLERANCE)
        self.trial = self.weights - np.linalg.solve(hessian, gradient)
        if self.l1.any():
            self._shrink(gradient, hessian)

    def _shrink(self, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Update `trial` by coordinate descent to minimise the quadratic approximation plus the L1 penalty."""
        for _ in range(MAX_SWEEPS):
            previous = self.trial.copy()
            for j, l1 in enumerate(self.l1):
                rho = (
                    hessian[j, j] * self.trial[j]
                    - gradient[j]
                    - hessian[j] @ (self.trial - self.weights)
                )
                self.trial[j] = (rho - min(max(rho, -l1), l1)) / hessian[j, j]
            if np.abs(self.trial - previous).max() < STEP_TOLERANCE / MAX_SWEEPS:
                return
