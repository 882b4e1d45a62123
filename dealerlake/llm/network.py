"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass

import numpy as np

_HIDDEN_UNITS = 64
_STEPS = 2000
_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3

# Every fifth row of each class is held out from training to fit the temperature.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Network:
    """A fitted classifier. ``weights`` holds the hidden layer's matrix and bias, then the output's."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward((features - self.centre) / self.scale, self.weights)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit a network to 0/1 labels. If a class is missing, it predicts the smoothed positive rate."""
    feature_count = features.shape[1]
    weights = list(
        map(np.zeros, [(feature_count, _HIDDEN_UNITS), _HIDDEN_UNITS, _HIDDEN_UNITS, 1])
    )
    weights[3] += np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(feature_count), np.ones(feature_count), weights, 1.0)

    rank_in_class = np.where(
        labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0)
    )
    is_holdout = rank_in_class % _CALIBRATION_STRIDE == 0
    centre = features[~is_holdout].mean(axis=0)
    scale = features[~is_holdout].std(axis=0) + 1e-3
    inputs = (features - centre) / scale
    _train(
        weights, inputs[~is_holdout], labels[~is_holdout], np.random.default_rng(seed)
    )
    temperature = fit_temperature(
        _forward(inputs[is_holdout], weights)[1], labels[is_holdout]
    )
    return Network(centre, scale, weights, temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Platt's smoothed targets keep it away from zero when every row is classified correctly.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 301), key=log_loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    inputs: np.ndarray, weights: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def _train(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise log loss with Adam, decaying the learning rate to zero. Updates ``weights`` in place."""
    for matrix in weights[0::2]:
        matrix += rng.normal(0, len(matrix) ** -0.5, matrix.shape)
    moments = [np.zeros((2, *param.shape)) for param in weights]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden, logits = _forward(inputs[batch_indices], weights)
        logit_grad = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
        hidden_grad = np.outer(logit_grad, weights[2]) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_grad + _WEIGHT_DECAY * weights[0],
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + _WEIGHT_DECAY * weights[2],
            logit_grad.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
