"""The network's weights.

At each time step the channels pass through a linear layer (``dense1``), batch normalization (``norm``) and three
LSTM layers. A linear layer (``dense2``) maps the last step's output to one logit per class.

The first two layers are affine, so they fold into the first LSTM layer's kernel, and the statistics that
``norm`` needs can be derived from the mean and covariance of the raw channels. This lets tasks process their
partitions independently while still normalizing over the whole batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np

from sensorframe.errors import SettingsError
from sensorframe.model.lstm import LayerWeights
from sensorframe.schemas import CHANNELS

LSTM_LAYERS = ("lstm1", "lstm2", "lstm3")
NORM_EPSILON = 1e-3

# The network is sent to every task, so anything larger than this (80 MB) is rejected.
MAX_WEIGHTS = 10_000_000

# Arrays keyed by "<layer>.<tensor>".
Tensors = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Moments:
    """The mean and population covariance of the channels over all time steps of a set of examples."""

    n_examples: int
    mean: np.ndarray
    covariance: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of examples."""
        n_examples = self.n_examples + other.n_examples
        delta = other.mean - self.mean
        weight = other.n_examples / n_examples
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        return Moments(
            n_examples,
            self.mean + weight * delta,
            within_cov + weight * (1 - weight) * np.outer(delta, delta),
        )


@dataclass(frozen=True)
class Network:
    """The seventeen tensors of a network that takes windows of ``input_steps`` samples."""

    input_steps: int
    tensors: Tensors

    def __post_init__(self) -> None:
        check_size(self.n_weights)

    @classmethod
    def random(
        cls, input_steps: int, widths: Sequence[int], n_classes: int, seed: int
    ) -> Network:
        """Initialize a network with Glorot-uniform kernels, orthogonal recurrent kernels and a forget-gate bias of 1."""
        rng = np.random.default_rng(seed)

        def glorot_uniform(n_in: int, n_out: int) -> np.ndarray:
            return rng.uniform(-1, 1, (n_in, n_out)) * np.sqrt(6 / (n_in + n_out))

        zeros = np.zeros(widths[0])
        ones = np.ones(widths[0])
        tensors = {
            "dense1.kernel": glorot_uniform(len(CHANNELS), widths[0]),
            "dense1.bias": zeros,
        }
        tensors |= {
            "norm.gamma": ones,
            "norm.beta": zeros,
            "norm.moving_mean": zeros,
            "norm.moving_variance": ones,
        }
        for layer, n_in, width in zip(LSTM_LAYERS, widths, widths[1:]):
            q, r = np.linalg.qr(rng.standard_normal((4 * width, width)))
            tensors[f"{layer}.kernel"] = glorot_uniform(n_in, 4 * width)
            tensors[f"{layer}.recurrent_kernel"] = (q * np.sign(np.diag(r))).T
            tensors[f"{layer}.bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], width)
        tensors |= {
            "dense2.kernel": glorot_uniform(widths[-1], n_classes),
            "dense2.bias": np.zeros(n_classes),
        }
        return cls(input_steps, tensors)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.tensors[name]

    @property
    def n_channels(self) -> int:
        """The number of input channels per time step."""
        return len(self["dense1.kernel"])

    @property
    def n_classes(self) -> int:
        """The number of output classes."""
        return len(self["dense2.bias"])

    @property
    def n_weights(self) -> int:
        """The total number of parameters, including the normalization statistics."""
        return sum(tensor.size for tensor in self.tensors.values())

    def updated(self, overrides: Tensors) -> Network:
        """Return a copy with the given tensors added or replaced."""
        return replace(self, tensors={**self.tensors, **overrides})

    def normalized_for(self, moments: Moments) -> Network:
        """Return a copy whose ``norm`` statistics are exact for data with these moments."""
        kernel = self["dense1.kernel"]
        mean = moments.mean @ kernel + self["dense1.bias"]
        variance = np.maximum((kernel * (moments.covariance @ kernel)).sum(axis=0), 0)
        return self.updated(
            {"norm.moving_mean": mean, "norm.moving_variance": variance}
        )

    def require_input(self, window_size: int) -> None:
        """Raise ``SettingsError`` unless the network's input shape matches the window size and channel count."""
        expected = (self.input_steps, self.n_channels)
        actual = (window_size, len(CHANNELS))
        if expected != actual:
            raise SettingsError(
                f"the network takes windows of shape {expected}, not {actual}"
            )

    def stack(self) -> LayerWeights:
        """Return the weight matrices used by tasks, with ``dense1`` and ``norm`` folded into the first."""
        projection, offset = self._input_map()
        folded = self.updated(
            {
                "lstm1.kernel": projection @ self["lstm1.kernel"],
                "lstm1.bias": offset @ self["lstm1.kernel"] + self["lstm1.bias"],
            }
        )
        tensor_names = ("kernel", "recurrent_kernel", "bias")
        layers = [
            np.vstack([folded[f"{layer}.{name}"] for name in tensor_names])
            for layer in LSTM_LAYERS
        ]
        return [*layers, np.vstack([self["dense2.kernel"], self["dense2.bias"]])]

    def tensor_gradients(self, d_stack: LayerWeights, moments: Moments) -> Tensors:
        """Backpropagate the gradient of ``stack`` to the trainable tensors. Requires ``normalized_for(moments)``.

        The gradient flows through the batch's mean and variance, which depend on the ``dense1`` kernel.
        """
        gradients = {"dense2.kernel": d_stack[-1][:-1], "dense2.bias": d_stack[-1][-1]}
        for layer, d_matrix in zip(LSTM_LAYERS, d_stack):
            n_inputs = len(d_matrix) - len(self[f"{layer}.recurrent_kernel"]) - 1
            gradients[f"{layer}.kernel"] = d_matrix[:n_inputs]
            gradients[f"{layer}.recurrent_kernel"] = d_matrix[n_inputs:-1]
            gradients[f"{layer}.bias"] = d_matrix[-1]

        projection, offset = self._input_map()
        d_folded = gradients["lstm1.kernel"]
        d_bias = gradients["lstm1.bias"]
        d_offset = self["lstm1.kernel"] @ d_bias
        d_projection = d_folded @ self["lstm1.kernel"].T - np.outer(
            moments.mean, d_offset
        )
        kernel = self["dense1.kernel"]
        std = np.sqrt(self["norm.moving_variance"] + NORM_EPSILON)
        d_gamma = (d_projection * kernel).sum(axis=0) / std
        return gradients | {
            "dense1.kernel": (
                d_projection - moments.covariance @ kernel * d_gamma / std
            )
            * self["norm.gamma"]
            / std,
            # Subtracting the batch's mean cancels this bias.
            "dense1.bias": np.zeros_like(d_offset),
            "norm.gamma": d_gamma,
            "norm.beta": d_offset,
            "lstm1.kernel": projection.T @ d_folded + np.outer(offset, d_bias),
        }

    def _input_map(self) -> tuple[np.ndarray, np.ndarray]:
        """Combine ``dense1`` and ``norm`` into the affine transform ``x @ projection + offset``."""
        scale = self["norm.gamma"] / np.sqrt(
            self["norm.moving_variance"] + NORM_EPSILON
        )
        offset = (self["dense1.bias"] - self["norm.moving_mean"]) * scale + self[
            "norm.beta"
        ]
        return self["dense1.kernel"] * scale, offset


def check_size(n_weights: int) -> None:
    """Raise ``SettingsError`` if the network is too large to send to every task."""
    if n_weights > MAX_WEIGHTS:
        raise SettingsError(
            f"the network has {n_weights} weights; at most {MAX_WEIGHTS} can be sent to tasks"
        )
