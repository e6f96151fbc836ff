"""A neural network with one hidden layer for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

BATCH_SIZE = 128
LEARNING_RATE = 3e-3
WEIGHT_DECAY = 1e-3
# Decay rates for Adam's first and second moment estimates.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999
# Every nth row is held out from training to fit the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, *, hidden: int, steps: int, seed: int
) -> Network:
    """Train and calibrate a network, assuming rows are in random order. With no rows, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    weights = [
        rng.normal(0, n_features**-0.5, (n_features, hidden)),
        np.zeros(hidden),
        np.zeros(hidden),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    held_out = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    x_train = features[~held_out]
    y_train = labels[~held_out]
    network = Network(x_train.mean(axis=0), x_train.std(axis=0) + 1e-4, weights)
    x_train = (x_train - network.centre) / network.spread
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, steps + 1):
        batch = rng.integers(len(x_train), size=BATCH_SIZE)
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - SQUARE_DECAY**step) ** 0.5
            / (1 - MEAN_DECAY**step)
        )
        for weight, gradient, (mean, mean_square) in zip(
            weights, compute_gradients(weights, x_train[batch], y_train[batch]), moments
        ):
            gradient += WEIGHT_DECAY * weight
            mean += (1 - MEAN_DECAY) * (gradient - mean)
            mean_square += (1 - SQUARE_DECAY) * (gradient**2 - mean_square)
            weight -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[held_out]), labels[held_out]
        ),
    )


def compute_gradients(
    weights: list[np.ndarray], features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
    activations, logits = _forward(weights, features)
    errors = (_sigmoid(logits) - labels) / len(features)
    hidden_errors = np.outer(errors, weights[2]) * (activations > 0)
    return [
        features.T @ hidden_errors,
        hidden_errors.sum(axis=0),
        activations.T @ errors,
        errors.sum(keepdims=True),
    ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy.

    Platt's label smoothing keeps it from collapsing to 0 when every row is classified correctly.
    """
    if not len(labels):
        return 1.0
    n_positives = labels.sum()
    targets = np.where(
        labels > 0,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    return float(
        min(
            TEMPERATURES,
            key=lambda t: (np.logaddexp(0, logits / t) - targets * logits / t).sum(),
        )
    )


def _forward(
    weights: list[np.ndarray], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    activations = np.maximum(features @ hidden_weights + hidden_bias, 0)
    return activations, activations @ output_weights + output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
