"""The Adam optimiser (Kingma and Ba, 2015) for a flat parameter array."""

import numpy as np

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam optimiser that updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += (1 - MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - SQUARE_DECAY) * (gradient * gradient - self._square)
        bias_correction = (1 - SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - MEAN_DECAY**self._steps
        )
        self._parameters -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-6)
        )
