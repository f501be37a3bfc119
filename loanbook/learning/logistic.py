"""Final step of scorecard fitting: logistic regression by Newton's method on counts aggregated in Spark.

Conditions are binary, so examples can be grouped by their pattern of true conditions. The likelihood then depends only
on the example count and default count per pattern, regardless of dataset size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-12


class PatternCounts(NamedTuple):
    """A binary design matrix (one row per pattern, intercept first) with example and default counts per row."""

    holds: np.ndarray
    examples: np.ndarray
    defaults: np.ndarray

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.defaults.sum() < self.examples.sum()

    def without(self, term_index: int) -> PatternCounts:
        return self._replace(holds=np.delete(self.holds, term_index, axis=1))

    def where(self, mask: np.ndarray) -> PatternCounts:
        return PatternCounts(*(column[mask] for column in self))

    def chances(self, weights: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.holds @ weights)))

    def mean_chance(self, weights: np.ndarray) -> float:
        return float(np.average(self.chances(weights), weights=self.examples))

    def log_loss(self, weights: np.ndarray) -> float:
        """Return the mean negative log-likelihood of the examples."""
        logits = self.holds @ weights
        return float(
            (self.examples @ np.logaddexp(0, logits) - self.defaults @ logits)
            / self.examples.sum()
        )

    def objective(self, weights: np.ndarray) -> float:
        """Return the negative log-likelihood plus half the squared L2 norm of the non-intercept weights."""
        return float(
            self.log_loss(weights) * self.examples.sum() + weights[1:] @ weights[1:] / 2
        )


class FitResult(NamedTuple):
    """Fitted weights, their objective value, and the estimated increase in the objective from dropping each term."""

    weights: np.ndarray
    objective: float
    importance: np.ndarray


def fit_logistic(
    patterns: PatternCounts, initial_weights: np.ndarray | None = None
) -> FitResult:
    """Minimize the objective, which is strictly convex if both classes occur. A warm start speeds up convergence."""
    design_matrix, examples, defaults = patterns
    penalty_mask = np.arange(design_matrix.shape[1]) > 0
    base_log_odds = np.log(defaults.sum() / (examples - defaults).sum())
    weights = (
        np.where(penalty_mask, 0.0, base_log_odds)
        if initial_weights is None
        else initial_weights
    )
    objective = patterns.objective(weights)
    for _ in range(_MAX_STEPS):
        probs = patterns.chances(weights)
        gradient = (
            design_matrix.T @ (examples * probs - defaults) + penalty_mask * weights
        )
        hessian = (
            design_matrix.T * (examples * probs * (1 - probs))
        ) @ design_matrix + np.diag(penalty_mask)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= _TOLERANCE * objective:
            break
        while (new_objective := patterns.objective(weights - step)) > objective:
            step /= 2
        weights, objective = weights - step, new_objective
    return FitResult(
        weights, objective, weights**2 / np.diag(np.linalg.inv(hessian)) / 2
    )
