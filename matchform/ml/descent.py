"""Minimize several convex objectives simultaneously, with one pass over the data per step."""

from collections import deque
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np

# Armijo condition: accept a step if it achieves this fraction of the decrease predicted by the
# gradient; otherwise backtrack.
_SUFFICIENT_DECREASE = 1e-4
_BACKTRACK_FACTOR = 0.4
_HISTORY_SIZE = 7


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches the pass limit. The unconverged model is not returned."""


class Evaluation(NamedTuple):
    value: float
    gradient: np.ndarray
    curvature: Any = None


DirectionFn = Callable[[np.ndarray, Evaluation], np.ndarray]


@dataclass
class DescentSearch:
    """Descent with backtracking line search for one objective, starting from `point`.

    `steer` returns the search direction at an accepted point.
    """

    point: np.ndarray
    steer: DirectionFn
    value: float = np.inf
    step: np.ndarray | float = 0.0
    promised_gain: float = 0.0

    @property
    def trial(self) -> np.ndarray:
        return self.point + self.step

    def observe(self, evaluation: Evaluation) -> None:
        """Accept the trial point if it satisfies the Armijo condition; otherwise backtrack."""
        if evaluation.value <= self.value - _SUFFICIENT_DECREASE * self.promised_gain:
            self.point, self.value = self.trial, evaluation.value
            self.step = self.steer(self.point, evaluation)
            self.promised_gain = -float(evaluation.gradient @ self.step)
        else:
            self.step = _BACKTRACK_FACTOR * self.step
            self.promised_gain *= _BACKTRACK_FACTOR


def minimize_together(
    searches: Mapping[Hashable, DescentSearch],
    evaluate: Callable[[dict], Mapping[Hashable, Evaluation]],
    tolerance: float,
    max_passes: int,
) -> dict:
    """Return each search's minimizer. `evaluate` receives the trial points of all active searches.

    A search converges when the predicted decrease of its next step is within `tolerance`,
    relative to its objective value.
    """
    active = dict(searches)
    for _ in range(max_passes):
        evaluations = evaluate({name: search.trial for name, search in active.items()})
        for name, evaluation in evaluations.items():
            search = searches[name]
            search.observe(evaluation)
            if search.promised_gain <= tolerance * max(abs(search.value), 1.0):
                del active[name]
        if not active:
            return {name: search.trial for name, search in searches.items()}
    raise NotConvergedError(f"Training had not converged after {max_passes} passes.")


def newton_direction(_: np.ndarray, evaluation: Evaluation) -> np.ndarray:
    """Compute the Newton direction from a dense Hessian."""
    return -np.linalg.solve(evaluation.curvature, evaluation.gradient)


class QuasiNewton:
    """Compute L-BFGS search directions, starting from a rough estimate of the inverse Hessian."""

    def __init__(self, initial_inverse_hessian: np.ndarray, history_size: int = 30):
        self._inverse_guess = initial_inverse_hessian
        self._moves: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=history_size
        )
        self._last: tuple[np.ndarray, np.ndarray] | None = None
        self._scale = 1.0

    def __call__(self, point: np.ndarray, evaluation: Evaluation) -> np.ndarray:
        self._remember(point, evaluation.gradient)
        direction, alphas = -evaluation.gradient, []
        for delta_x, delta_grad, curvature in reversed(self._moves):
            alphas.append(delta_x @ direction / curvature)
            direction -= alphas[-1] * delta_grad
        direction = self._scale * (self._inverse_guess @ direction)
        for delta_x, delta_grad, curvature in self._moves:
            direction += (alphas.pop() - delta_grad @ direction / curvature) * delta_x
        return direction

    def _remember(self, point: np.ndarray, gradient: np.ndarray) -> None:
        if self._last is not None:
            delta_x = point - self._last[0]
            delta_grad = gradient - self._last[1]
            if (curvature := delta_x @ delta_grad) > 0:
                self._moves.append((delta_x, delta_grad, curvature))
                self._scale = curvature / (
                    delta_grad @ self._inverse_guess @ delta_grad
                )
        self._last = point, gradient


@dataclass(frozen=True)
class Trials:
    """Recent trial points and gradients of several searches, for a subset of the coordinates.

    Axis 0 indexes trials and axis 1 indexes searches. Other tasks may hold other coordinates.
    """

    points: np.ndarray
    gradients: np.ndarray

    @classmethod
    def from_origin(cls, *shape: int) -> "Trials":
        return cls(np.zeros((0, *shape)), np.zeros((0, *shape)))

    def __len__(self) -> int:
        return len(self.points)

    def after(self, point: np.ndarray, gradient: np.ndarray) -> "Trials":
        pairs = (self.points, point), (self.gradients, gradient)
        return Trials(
            *(np.concatenate([old[1 - _HISTORY_SIZE :], [new]]) for old, new in pairs)
        )

    def mixed(self, mix: np.ndarray) -> np.ndarray:
        """Reconstruct each search's point from the coefficients returned by `next_mix`."""
        return np.einsum(
            "st,ts...->s...", mix, np.concatenate([self.points, self.gradients])
        )

    def products(self) -> np.ndarray:
        """Return each search's Gram matrix of points and gradients, over these coordinates only."""
        vectors = np.concatenate([self.points, self.gradients])
        by_search = vectors.reshape(*vectors.shape[:2], -1).swapaxes(0, 1)
        return by_search @ by_search.mT


def next_mix(values: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, float]:
    """Compute a vector-free L-BFGS step from the objective values and Gram matrix of `Trials`.

    Returns the next point, as coefficients of the trial points and gradients, and its predicted
    decrease from the last trial. The step starts at the best point and backtracks once for every
    unsuccessful trial since then.
    """
    points, gradients = np.split(np.eye(len(products)), 2)
    best = len(values) - 1 - np.argmin(values[::-1])
    pairs = zip(np.diff(points, axis=0), np.diff(gradients, axis=0))
    history = [
        (delta_x, delta_grad, delta_x @ products @ delta_grad)
        for delta_x, delta_grad in pairs
    ]
    noise_floor = np.finfo(float).eps * max(values[best], 1.0)
    history = [
        (delta_x, delta_grad, curvature)
        for delta_x, delta_grad, curvature in history
        if curvature > noise_floor
    ]
    direction, alphas = -gradients[best], []
    for delta_x, delta_grad, curvature in reversed(history):
        alphas.append(delta_x @ products @ direction / curvature)
        direction -= alphas[-1] * delta_grad
    for _, delta_grad, curvature in history[-1:]:
        direction *= curvature / (delta_grad @ products @ delta_grad)
    for delta_x, delta_grad, curvature in history:
        direction += (
            alphas.pop() - delta_grad @ products @ direction / curvature
        ) * delta_x
    step = _BACKTRACK_FACTOR ** (len(values) - 1 - best) * direction
    return (
        points[best] + step,
        values[-1] - values[best] - gradients[best] @ products @ step,
    )
