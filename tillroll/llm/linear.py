"""Sparse linear classifiers, trained one example at a time and applied to whole texts."""

from __future__ import annotations

import numpy as np


class FollowTheLeader:
    """Weights by the follow-the-regularised-leader rule with an elastic net.

    Each weight is the best answer to all gradients so far under an L1 and an L2
    penalty, with a step that shrinks as its feature gathers gradients. Weights
    whose evidence stays under the L1 penalty are exactly zero.
    """

    def __init__(self, features: int, classes: int, rate: float = 0.5, l1: float = 1.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self._pull = np.zeros((features, classes))
        self._squares = np.zeros((features, classes))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, squares = self._pull[at], self._squares[at]
        over = np.sign(pull) * self.l1 - pull
        return np.where(np.abs(pull) <= self.l1, 0.0, over / ((1 + np.sqrt(squares)) / self.rate + self.l2))

    def learn(self, at: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Take in the gradient of one example at its features, which now have ``weights``."""
        squares = self._squares[at]
        step = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / self.rate
        self._pull[at] += gradient - step * weights
        self._squares[at] = squares + gradient**2


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def sigmoid(score: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -40, 40)))
