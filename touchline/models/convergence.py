"""Accelerated fixed-point iteration for slowly converging updates."""

from collections import deque
from collections.abc import Callable

import numpy as np

_ANDERSON_HISTORY_SIZE = 10


def find_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray],
    initial_point: np.ndarray,
    tolerance: float,
    most_passes: int = 500,
) -> np.ndarray:
    """Iterate ``update_fn`` until no coordinate changes by more than ``tolerance``. Raises if it does not converge.

    Uses Anderson acceleration: each iterate is the combination of recent results that minimizes the combined residual.
    """
    point = initial_point
    history = deque(maxlen=_ANDERSON_HISTORY_SIZE)
    for _ in range(most_passes):
        result = update_fn(point)
        residual = result - point
        if np.abs(residual).max(initial=0) <= tolerance:
            return result
        if history and np.linalg.norm(residual) > 2 * np.linalg.norm(history[-1][1]):
            history.clear()
        history.append((result, residual))
        result_deltas, residual_deltas = np.diff(np.array(history), axis=0).transpose(
            1, 2, 0
        )
        point = result - np.clip(
            result_deltas @ np.linalg.lstsq(residual_deltas, residual, rcond=1e-8)[0],
            -1,
            1,
        )
    raise RuntimeError(
        f"the fit did not come within {tolerance} in {most_passes} passes"
    )
