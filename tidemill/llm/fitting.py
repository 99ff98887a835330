"""Sigmoid function and Adam optimiser shared by the linear classifiers."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam for ``steps`` iterations, starting from ``weights``.

    The learning ``rate`` decays linearly towards 0, and weights are clipped to at least ``floor``.
    """
    exp_avg = np.zeros_like(weights)
    exp_avg_sq = np.zeros_like(weights)
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        exp_avg += 0.1 * (grad - exp_avg)
        exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
        direction = (
            exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-12)
        )
        weights = np.maximum(
            weights - rate * (1 - step / (steps + 1)) * direction, floor
        )
    return weights
