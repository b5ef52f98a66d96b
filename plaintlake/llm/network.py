"""A two-layer network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_MINIBATCH_SIZE = 128
_RATE, _DECAY = 0.005, 0.05
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.2, 20, 201)


@dataclass(frozen=True)
class TwoLayerNetwork:
    """Standardises its inputs and passes them through a ReLU hidden layer to a single logit.

    The last row of ``hidden`` and the last value of ``output`` are biases. ``shift`` is added after temperature scaling.
    """

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        prior: np.ndarray,
        hidden_units: int = 64,
        steps: int = 4000,
    ) -> TwoLayerNetwork:
        """Train on 80% of the rows, and choose the temperature that minimises cross-entropy on the held-out 20%.

        ``prior`` has a logit per label that corrects for unequal sampling rates.
        """
        rng = np.random.default_rng(0)
        num_features = features.shape[1]
        hidden = rng.normal(
            scale=num_features**-0.5, size=(num_features + 1, hidden_units)
        )
        if not len(labels):
            return cls(
                np.zeros(num_features),
                np.ones(num_features),
                hidden,
                np.zeros(hidden_units + 1),
            )
        network = cls(
            features.mean(axis=0),
            features.std(axis=0) + 1e-3,
            hidden,
            np.zeros(hidden_units + 1),
        )
        held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
        network._train(
            features[~held_out], labels[~held_out], min(steps, 200 + len(labels)), rng
        )
        temperature = (
            fit_temperature(network.logits(features[held_out]), labels[held_out])
            if held_out.any()
            else 1.0
        )
        return replace(
            network, temperature=temperature, shift=float(prior[1] - prior[0])
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[1] @ self.output

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature + self.shift)

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ones = np.ones((len(features), 1))
        inputs = np.hstack([(features - self.centre) / self.spread, ones])
        return inputs, np.hstack([np.maximum(inputs @ self.hidden, 0), ones])

    def _train(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train in place using Adam with decoupled weight decay and a learning rate that decays linearly to zero."""
        moments = [
            np.zeros((2, *weights.shape)) for weights in (self.hidden, self.output)
        ]
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=_MINIBATCH_SIZE)
            inputs, activations = self._layers(features[batch_indices])
            error = (sigmoid(activations @ self.output) - labels[batch_indices]) / len(
                batch_indices
            )
            gradients = (
                inputs.T @ (np.outer(error, self.output) * (activations > 0))[:, :-1],
                error @ activations,
            )
            learning_rate = _RATE * (1 - (step - 1) / steps)
            for weights, gradient, (first_moment, second_moment) in zip(
                (self.hidden, self.output), gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                weights -= learning_rate * (update + _DECAY * weights)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy. Label smoothing prevents overconfidence from easy rows."""
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the sigmoid. For a difference of two logits, this is the softmax probability of the positive class."""
    return np.exp(-np.logaddexp(0, -logits))
