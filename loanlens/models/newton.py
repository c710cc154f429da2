"""Driver-side optimizer state for Newton's method, updated between Spark passes."""

from __future__ import annotations

import math

import numpy as np

_MAX_ITERATIONS = 100
_DAMPING = 1e-12  # keeps the Hessian invertible when every probability is 0 or 1


class NewtonOptimizer:
    """Minimize an L2-regularized loss, with a Spark job evaluating the weights at each iteration.

    ``penalties`` has one entry per weight. The optimizer converges once a step's predicted relative
    decrease in the objective is below ``tolerance``. ``weights`` then holds the solution.
    """

    def __init__(self, start: np.ndarray, penalties: np.ndarray, tolerance: float):
        self.weights = start
        self.done = False
        self._penalties = penalties
        self._tolerance = tolerance
        self._best_weights = start
        self._best_objective = math.inf
        self._passes = 0

    def update(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step if the objective at ``weights`` improved, else backtrack halfway."""
        objective = loss + self._penalties @ self.weights**2 / 2
        if objective <= self._best_objective * (1 + 1e-12):
            self._best_weights, self._best_objective = self.weights, objective
            gradient = gradient + self._penalties * self.weights
            step = np.linalg.solve(
                hessian + np.diag(self._penalties + _DAMPING), gradient
            )
            self.weights = self.weights - step
            self.done = gradient @ step / 2 <= self._tolerance * max(objective, 1.0)
        else:
            self.weights = (self.weights + self._best_weights) / 2
        self._passes += 1
        if not self.done and self._passes == _MAX_ITERATIONS:
            raise ArithmeticError(
                f"the fit has not converged after {_MAX_ITERATIONS} passes"
            )
