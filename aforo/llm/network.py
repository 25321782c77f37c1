"""A two-layer softmax network in NumPy, small enough to train on a bounded sample and run in every task."""

from dataclasses import dataclass, replace

import numpy as np

BATCH_ROWS = 256
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.001
_TEMPERATURES = np.geomspace(0.1, 20, 200)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Return row-wise probabilities proportional to ``exp(logits)``."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Network:
    """Classifier with standardised inputs, one ReLU hidden layer and temperature-scaled logits."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        targets: np.ndarray,
        n_hidden: int,
        n_steps: int,
        seed: int = 0,
    ) -> "Network":
        """Minimise cross-entropy with Adam. Each row of ``targets`` is a distribution over the classes."""
        rng = np.random.default_rng(seed)
        n_features = inputs.shape[1]
        n_classes = targets.shape[1]
        std = inputs.std(axis=0)
        network = cls(
            inputs.mean(axis=0),
            np.where(std > 1e-9, std, 1.0),
            rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
            np.zeros(n_hidden),
            rng.normal(0, n_hidden**-0.5, (n_hidden, n_classes)),
            np.zeros(n_classes),
        )
        parameters = [
            network.hidden_weights,
            network.hidden_bias,
            network.output_weights,
            network.output_bias,
        ]
        first_moments, second_moments = (
            [np.zeros_like(p) for p in parameters] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_idx = rng.integers(len(inputs), size=BATCH_ROWS)
            learning_rate = LEARNING_RATE * (1 - step / (n_steps + 1))
            gradients = network._gradients(inputs[batch_idx], targets[batch_idx])
            for parameter, gradient, m, v in zip(
                parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                parameter -= (
                    learning_rate
                    * (m / (1 - 0.9**step))
                    / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                )
        return network

    def calibrated(self, inputs: np.ndarray, targets: np.ndarray) -> "Network":
        """Return a copy with the temperature that minimises cross-entropy on the given held-out data."""
        logits = self._layers(inputs)[-1]
        losses = [
            -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
            for temperature in _TEMPERATURES
        ]
        return replace(self, temperature=float(_TEMPERATURES[np.argmin(losses)]))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each input row."""
        return softmax(self._layers(inputs)[-1] / self.temperature)

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        standardised = (inputs - self.centre) / self.scale
        hidden = np.maximum(standardised @ self.hidden_weights + self.hidden_bias, 0)
        return standardised, hidden, hidden @ self.output_weights + self.output_bias

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        standardised, hidden, logits = self._layers(inputs)
        output_error = (softmax(logits) - targets) / len(inputs)
        hidden_error = (output_error @ self.output_weights.T) * (hidden > 0)
        return [
            standardised.T @ hidden_error + WEIGHT_DECAY * self.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ output_error + WEIGHT_DECAY * self.output_weights,
            output_error.sum(axis=0),
        ]
