"""Poisson regression with a ridge penalty, fitted by Newton's method with step halving.

MLlib's generalised linear model rescales its penalty by the current weights and never reduces the
step size, so a single outlier can prevent convergence. Here every accepted step decreases a convex
loss, at the cost of one pass over the data.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.encoding import dot
from wardcast.models.sums import sum_over_rows

_MAX_ITERATIONS = 200
_STEP_TOLERANCE = 1e-8
_LOSS_TOLERANCE = 1e-12
# Prevents exp() overflow when a trial step overshoots; that step is then rejected.
_MAX_SCORE = 300.0


@dataclass(frozen=True)
class PoissonModel:
    """A fitted Poisson model: log(expected count) = intercept + dot(weights, features)."""

    intercept: float
    weights: tuple[float, ...]

    def expected(self, features: Column) -> Column:
        """Return the expected count for a feature array column."""
        return F.exp(dot(features, self.weights) + self.intercept)


def fit_poisson(
    examples: DataFrame, num_features: int, penalty: float
) -> PoissonModel | None:
    """Minimise mean(exp(score) - label * score) + penalty * (sum of squared weights).

    ``examples`` is scanned about ten times, so it should be materialized. Returns None if no label
    is positive, because the loss then has no minimum.
    """
    num_rows, mean_label = examples.agg(F.count("*"), F.avg("label")).first()
    if not mean_label:
        return None
    ridge = np.r_[0.0, np.full(num_features, penalty)]
    values = F.concat(F.array("label", F.lit(1.0)), "features")

    def compute_loss_and_step(beta: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_loss_and_derivatives(batch: np.ndarray) -> np.ndarray:
            label, x = batch[:, 0], batch[:, 1:]
            score = np.minimum(x @ beta, _MAX_SCORE)
            mean = np.exp(score)
            packed = np.zeros((num_features + 2, num_features + 2))
            packed[0, 0] = np.sum(mean - label * score)
            packed[0, 1:] = (mean - label) @ x
            packed[1:, 1:] = (x.T * mean) @ x
            return packed

        means = (
            sum_over_rows(
                examples,
                values,
                compute_loss_and_derivatives,
                (num_features + 2, num_features + 2),
            )
            / num_rows
        )
        gradient = means[0, 1:] + 2 * ridge * beta
        hessian = means[1:, 1:] + np.diag(2 * ridge)
        return means[0, 0] + ridge @ beta**2, -np.linalg.solve(hessian, gradient)

    beta = np.r_[np.log(mean_label), np.zeros(num_features)]
    loss, step = compute_loss_and_step(beta)
    step_size = 1.0
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            intercept, *weights = (beta + step).tolist()
            return PoissonModel(intercept, tuple(weights))
        trial_beta = beta + step_size * step
        trial_loss, trial_step = compute_loss_and_step(trial_beta)
        if trial_loss <= loss + _LOSS_TOLERANCE * max(1.0, abs(loss)):
            beta, loss, step, step_size = trial_beta, trial_loss, trial_step, 1.0
        else:
            step_size /= 2
    raise ArithmeticError(
        f"the Poisson model did not converge in {_MAX_ITERATIONS} passes"
    )
