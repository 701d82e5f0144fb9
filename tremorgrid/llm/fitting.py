"""Training utilities shared by the small sequence models."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimize(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    num_steps: int,
    learning_rate: float,
) -> Weights:
    """Run Adam (Kingma and Ba, 2015) with a learning rate that decays to zero by the last step."""
    weights = {name: value.copy() for name, value in weights.items()}
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * min(2 - 2 * step / num_steps, 1)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * np.square(
                gradient
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
