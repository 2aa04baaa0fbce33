"""Gradient descent for the small models trained in NumPy."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates named parameter arrays in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray]):
        self._parameters = parameters
        self._means = {name: np.zeros_like(param) for name, param in parameters.items()}
        self._squares = {
            name: np.zeros_like(param) for name, param in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one descent step, changing each parameter by at most roughly `learning_rate`."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            m_hat = self._means[name] / (1 - 0.9**self._steps)
            v_hat = self._squares[name] / (1 - 0.99**self._steps)
            self._parameters[name][...] -= (
                learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
