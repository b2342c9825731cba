"""Sparse multinomial logistic regression with FTRL-Proximal updates and temperature scaling.

The optimiser follows McMahan et al., "Ad click prediction: a view from the trenches" (2013),
with one weight per feature and class. Calibration follows Guo et al., "On calibration of
modern neural networks" (2017).
"""

from dataclasses import dataclass

import numpy as np

_TEMPERATURE_RANGE = (0.02, 50.0)
_BISECTIONS = 40


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with elastic net penalties ``l1`` and ``l2``.

    The state is an array of shape (2, features, classes): the adjusted gradient sums and the sums
    of squared gradients. The per-weight learning rate is ``alpha / (beta + sqrt(sq_grad_sums))``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. ``l1`` makes them sparse."""
        grad_sums, sq_grad_sums = state
        soft_thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one example, whose ``features`` must be distinct."""
        active_state = state[:, features]
        weights = self.weights(active_state)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        sq_grad_sums = active_state[1] + gradient**2
        active_state[0] += (
            gradient
            - (np.sqrt(sq_grad_sums) - np.sqrt(active_state[1])) / self.alpha * weights
        )
        active_state[1] = sq_grad_sums
        state[:, features] = active_state


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss on held-out ``logits`` and ``labels``.

    Targets are smoothed with one pseudo-example per class, as in Platt scaling, to avoid
    overconfidence on a perfectly classified sample. The loss is convex in the inverse temperature.
    """
    n_examples, n_classes = logits.shape
    targets = (n_examples * np.eye(n_classes)[labels] + 1) / (n_examples + n_classes)
    low, high = _TEMPERATURE_RANGE
    for _ in range(_BISECTIONS):
        middle = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high
