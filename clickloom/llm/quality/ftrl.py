"""Logistic regression with FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Example = tuple[np.ndarray, np.ndarray, float]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. Training keeps two accumulators per feature: `z` for gradients and `n` for their squares.

    Each weight minimises the cumulative objective `z * w + curvature(n) * w^2 / 2 + l1 * |w|`. The terms are
    additive, so learners trained on different examples are merged by summing their `z` and curvature values.
    """

    alpha: float = 20.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.001
    epochs: int = 5

    def curvature(self, n: np.ndarray) -> np.ndarray:
        return (self.beta + np.sqrt(n)) / self.alpha + self.l2

    def leader(self, z: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / curvature

    def learn(
        self, examples: Sequence[Example], feature_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train for `epochs` passes with one update per example, and return `z` and `n`.

        Each example is a tuple of (distinct feature indices, feature values, label).
        """
        z = np.zeros(feature_count)
        n = np.zeros(feature_count)
        for _ in range(self.epochs):
            for features, values, label in examples:
                prev_curvature = self.curvature(n[features])
                weights = self.leader(z[features], prev_curvature)
                gradient = (sigmoid(weights @ values) - label) * values
                n[features] += gradient**2
                z[features] += (
                    gradient - (self.curvature(n[features]) - prev_curvature) * weights
                )
        return z, n
