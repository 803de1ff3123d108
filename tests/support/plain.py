"""Naive, element-by-element reference implementations of the library's computations. None marks a missing value."""

import math
import statistics
from collections import Counter

import numpy as np

from sensorframe.schemas import CHANNELS

WINDOW_KEY_SCHEMA = "subject_id bigint, label int, record_id bigint, window_idx bigint"
CHANNEL_ARRAYS_SCHEMA = ", ".join(f"{name} array<double>" for name in CHANNELS)
EXAMPLES_SCHEMA = f"{WINDOW_KEY_SCHEMA}, copy_idx int, {CHANNEL_ARRAYS_SCHEMA}"


def non_finite_to_null(values):
    return [
        float(value) if value is not None and math.isfinite(value) else None
        for value in values
    ]


def midpoint(left, right):
    return None if None in (left, right) else (left + right) / 2


def fill_gaps(values, wrap=True):
    lagged = [values[-1] if wrap else None, *values]
    leading = [*values[1:], None]
    return [
        midpoint(left, right) if value is None else value
        for left, value, right in zip(lagged, values, leading)
    ]


def is_dropout(left, own, right):
    return own == 0


def is_spike(left, own, right):
    return (
        None not in (left, own, right) and min(abs(own - left), abs(own - right)) > 5000
    )


def repair_faults(values, is_fault, wrap=False):
    """Replace each fault with the midpoint of its neighbours, left to right, so earlier repairs affect later ones."""
    series = [values[-1], *values] if wrap else values
    repaired = series[:1]
    for value, right in zip(series[1:], series[2:]):
        repaired.append(
            midpoint(repaired[-1], right)
            if is_fault(repaired[-1], value, right)
            else value
        )
    return [*repaired, series[-1]][-len(values) :]


def clean(channel, values, wrap=True):
    filled = fill_gaps(non_finite_to_null(values), wrap)
    return (
        repair_faults(filled, is_dropout, wrap)
        if channel == "ppg"
        else repair_faults(filled, is_spike)
    )


def normalize(channel, values):
    non_null = [value for value in values if value is not None]
    if not non_null or (channel != "ppg" and len(non_null) < len(values)):
        return [None] * len(values)
    mean = statistics.mean(non_null)
    scale = (statistics.pstdev(non_null) or 1) if channel == "ppg" else 1
    return [None if value is None else (value - mean) / scale for value in values]


def prepare_windows(recordings, size=1200, overlap=600):
    """Split each recording into windows and return their cleaned, normalized channels by window key."""
    return {
        (*key, window_idx): [
            normalize(name, clean(name, raw))
            for name, raw in zip(CHANNELS, signals[start:][:size].T)
        ]
        for key, signals in recordings.items()
        for window_idx, start in enumerate(
            range(0, len(signals) - size + 1, size - overlap)
        )
    }


def oversample_windows(windows, subject_ids):
    """Return ``EXAMPLES_SCHEMA`` rows, oversampling the minority classes of each subject in ``subject_ids``."""
    counts = Counter(key[:2] for key in windows)
    rows = []
    for key, channels in windows.items():
        majority_count = max(
            count for (subject_id, _), count in counts.items() if subject_id == key[0]
        )
        factor = majority_count // counts[key[:2]] if key[0] in subject_ids else 1
        rows += [(*key, copy_idx, *channels) for copy_idx in range(factor)]
    return rows


def logits(tensors, inputs, batch_statistics=False, keep=(1, 1, 1)):
    """Run the forward pass on ``inputs`` of shape (example, step, channel). ``keep`` scales each LSTM's output."""

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    activations = inputs @ tensors["dense1.kernel"] + tensors["dense1.bias"]
    mean = tensors["norm.moving_mean"]
    variance = tensors["norm.moving_variance"]
    if batch_statistics:
        mean = activations.mean(axis=(0, 1))
        variance = ((activations - mean) ** 2).mean(axis=(0, 1))
    activations = (
        tensors["norm.gamma"] * (activations - mean) / np.sqrt(variance + 0.001)
        + tensors["norm.beta"]
    )
    for layer, scale in zip(("lstm1", "lstm2", "lstm3"), keep):
        kernel, recurrent, bias = (
            tensors[f"{layer}.{name}"]
            for name in ("kernel", "recurrent_kernel", "bias")
        )
        hidden = cell = np.zeros((len(inputs), len(recurrent)))
        outputs = []
        for step in activations.swapaxes(0, 1):
            i, f, g, o = np.split(step @ kernel + hidden @ recurrent + bias, 4, axis=1)
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            hidden = sigmoid(o) * np.tanh(cell)
            outputs.append(hidden)
        activations = np.stack(outputs, axis=1) * scale
    return activations[:, -1] @ tensors["dense2.kernel"] + tensors["dense2.bias"]


def softmax(scores):
    return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)


def mean_loss(scores, labels):
    return -np.log(softmax(scores)[np.arange(len(labels)), labels]).mean()


def gradients(tensors, loss_fn):
    """Compute the gradient of ``loss_fn(tensors)`` for each trainable weight by complex-step differentiation."""
    grads = {
        name: np.zeros_like(tensor)
        for name, tensor in tensors.items()
        if "moving" not in name
    }
    for name, gradient in grads.items():
        for idx in np.ndindex(gradient.shape):
            perturbed = tensors[name].astype(complex)
            perturbed[idx] += 1e-30j
            gradient[idx] = loss_fn({**tensors, name: perturbed}).imag / 1e-30
    return grads


def predict_windows(tensors, windows, n_steps=1200):
    """Return three logits and the predicted label by window key. All four are None for an invalid window."""
    valid = {
        key: channels
        for key, channels in windows.items()
        if all(
            values is not None
            and len(values) == n_steps
            and None not in non_finite_to_null(values)
            for values in channels
        )
    }
    scores = dict(
        zip(valid, logits(tensors, np.array(list(valid.values())).swapaxes(1, 2)))
    )
    return {
        key: (*scores[key], scores[key].argmax()) if key in valid else (None,) * 4
        for key in windows
    }
