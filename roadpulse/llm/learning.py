"""Shared utilities for the small neural models: weight type and initialisation, a stable sigmoid and the optimiser."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Create a weight matrix, or a stack of them, with LeCun normal initialisation to preserve input variance."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)


class Adam:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay and a learning rate that decays to 0 by ``n_steps``."""

    def __init__(self, weights: Weights, n_steps: int, rate: float, decay: float):
        self._weights = weights
        self._n_steps = n_steps
        self._rate = rate
        self._decay = decay
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._n_done = 0

    def step(self, gradients: Weights) -> None:
        """Update the weights in place."""
        learning_rate = self._rate * min(1.0, 2 * (1 - self._n_done / self._n_steps))
        self._n_done += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            m_hat = self._means[name] / (1 - 0.9**self._n_done)
            v_hat = self._squares[name] / (1 - 0.99**self._n_done)
            self._weights[name] -= learning_rate * (
                m_hat / (np.sqrt(v_hat) + 1e-8) + self._decay * self._weights[name]
            )
