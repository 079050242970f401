"""Iterative solvers that need few evaluations, since each may be a pass over the cluster."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 20
_MAX_STEP_SIZE = 2.0
# In a sum over very many rows, the gain from a rare parameter can be less than the round-off.
_ROUNDING_TOLERANCE = 1e-12


class NotConverged(RuntimeError):
    """A fit used up its passes."""


def solve_linear(
    multiply: Callable[[np.ndarray], np.ndarray],
    targets: np.ndarray,
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``multiply(x) = targets`` for every column, by conjugate residuals (Orthomin).

    This converges if the operator is positive in the inner product with these row ``weights``.
    """
    solution = np.zeros_like(targets)
    residual = targets.copy()
    earlier = deque(maxlen=_HISTORY_SIZE)
    while (unsolved := np.abs(residual).max(axis=0, initial=0) > tolerance).any():
        direction = residual * unsolved
        image = multiply(direction)
        for old_direction, old_image in earlier:
            overlap = weights @ (image * old_image)
            direction = direction - overlap * old_direction
            image = image - overlap * old_image
        length = np.where(unsolved, np.sqrt(weights @ image**2), 1)
        direction = direction / length
        image = image / length
        step = weights @ (residual * image)
        solution = solution + step * direction
        residual = residual - step * image
        earlier.append((direction, image))
    return solution


def minimise(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]],
    point: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Descend by L-BFGS until no parameter would move by ``tolerance``, or raise.

    ``evaluate`` gives the loss, its gradient and a rough positive curvature of each parameter.
    """
    loss, gradient, curvature = evaluate(point)
    earlier, share = deque(maxlen=_HISTORY_SIZE), 1.0
    for _ in range(max_passes):
        step, overlaps = -gradient, []
        for moved, changed in reversed(earlier):
            overlaps.append(moved @ step / (moved @ changed))
            step = step - overlaps[-1] * changed
        step = step / curvature
        for moved, changed in earlier:
            step = step + (overlaps.pop() - changed @ step / (moved @ changed)) * moved
        longest = np.abs(step).max()
        if longest < tolerance:
            return point

        step *= share * min(1, _MAX_STEP_SIZE / longest)
        trial = evaluate(point + step)
        if not trial[0] <= loss + _ROUNDING_TOLERANCE * abs(loss):
            share /= 3
            continue
        if step @ (trial[1] - gradient) > 0:
            earlier.append((step, trial[1] - gradient))
        point, share, (loss, gradient, curvature) = point + step, 1.0, trial
    raise NotConverged(
        f"parameters still move by more than {tolerance} after {max_passes} passes"
    )
