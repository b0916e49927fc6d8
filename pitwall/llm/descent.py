"""Gradient descent utilities shared by the two text classifiers."""

from __future__ import annotations

import numpy as np

_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.99


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015), with the learning rate decaying linearly to 0 over the second half of the steps.

    Gradients well below ``epsilon`` give proportionally smaller updates, which keeps the weights of rare features small.
    """

    def __init__(
        self, learning_rate: float, steps: int, epsilon: float | np.ndarray
    ) -> None:
        self._rate = learning_rate
        self._steps = steps
        self._floor = epsilon
        self._done, self._mean, self._square = 0, 0.0, 0.0

    def observe(self, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the moment estimates, and return the bias-corrected first moment and per-parameter learning rates."""
        learning_rate = self._rate * min(1.0, 2 * (1 - self._done / self._steps))
        self._done += 1
        self._mean += (1 - _FIRST_MOMENT_DECAY) * (gradient - self._mean)
        self._square += (1 - _SECOND_MOMENT_DECAY) * (gradient**2 - self._square)
        scale = (
            np.sqrt(self._square / (1 - _SECOND_MOMENT_DECAY**self._done)) + self._floor
        )
        return self._mean / (1 - _FIRST_MOMENT_DECAY**self._done), learning_rate / scale

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Advance one step and return the update to subtract from the parameters."""
        return np.multiply(*self.observe(gradient))
