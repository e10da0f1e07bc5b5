"""Optimization routines for fitting models with a few dozen parameters to arrays of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, initial_params: np.ndarray, max_steps: int = 100
) -> np.ndarray:
    """Find the minimizer of a smooth convex function with L-BFGS. `objective` returns its value and gradient."""
    params, history = initial_params, deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss < loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            return params
        step = step_size * direction
        grad_diff = new_gradient - gradient
        improvement = loss - new_loss
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-8 * abs(loss):
            break
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1.0)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a weighted logistic regression with an L2 penalty and return its coefficients. Targets must be in [0, 1]."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        loss = (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * coefficients @ coefficients
        )
        return (
            loss,
            (weights * (sigmoid(logits) - targets)) @ features + penalty * coefficients,
        )

    return minimize(objective, np.zeros(features.shape[1]))


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with smoothed targets and return the log-odds intercept and slope (Platt, 1999)."""
    n_positive = counts[labels].sum()
    n_negative = counts[~labels].sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    intercept, slope = fit_logistic(
        np.column_stack([np.ones(len(scores)), scores]), targets, counts, 1e-4
    )
    return float(intercept), float(slope)
