"""Optimiser and activation functions shared by the small trained models."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

# Adam's default decay rates (beta1, beta2) for the gradient's first and second moments.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def minimize(
    gradient_fn: Callable[[Weights], Weights],
    initial_weights: Weights,
    steps: int,
    learning_rate: float,
    constrain: Callable[[Weights], Weights] = dict,
) -> Weights:
    """Run full-batch Adam. `constrain` projects the weights into range after every step."""
    weights = constrain(initial_weights)
    moment1 = dict.fromkeys(initial_weights, 0.0)
    moment2 = dict.fromkeys(initial_weights, 0.0)
    for step in range(1, steps + 1):
        step_size = (
            learning_rate * (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        )
        for name, grad in gradient_fn(weights).items():
            moment1[name] = _MEAN_DECAY * moment1[name] + (1 - _MEAN_DECAY) * grad
            moment2[name] = (
                _SQUARE_DECAY * moment2[name] + (1 - _SQUARE_DECAY) * grad**2
            )
            weights[name] = weights[name] - step_size * moment1[name] / (
                np.sqrt(moment2[name]) + 1e-8
            )
        weights = constrain(weights)
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each column of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
