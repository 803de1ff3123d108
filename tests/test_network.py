"""Tests of the network's forward and backward passes against a reference implementation."""

import numpy as np
import pytest

from sensorframe.model import lstm
from sensorframe.model.network import MAX_WEIGHTS, Moments, Network
from tests.support import odd_study, plain

N_STEPS = lstm.SEGMENT_STEPS + 5
TENSORS = odd_study.make_network_tensors((3, 2, 3, 2))
INPUTS, LABELS = odd_study.to_network_inputs(
    odd_study.make_short_examples(2, per_class=1, n_steps=N_STEPS)
)
INPUTS += [300, -200, 0, 1]
SIGNALS = INPUTS.transpose(1, 2, 0)


def compute_moments(inputs):
    steps = np.concatenate(inputs)
    return Moments(len(inputs), steps.mean(axis=0), np.cov(steps.T, bias=True))


def test_logits():
    actual = lstm.logits(Network(N_STEPS, TENSORS).stack(), SIGNALS)
    np.testing.assert_allclose(actual, plain.logits(TENSORS, INPUTS), atol=1e-12)


@pytest.mark.parametrize(
    "rates", [(0, 0, 0), (0.2, 0.3, 0.5)], ids=["plain", "dropout"]
)
def test_gradients_backpropagate_through_dropout_and_batch_statistics(rates):
    moments = compute_moments(INPUTS)
    network = Network(N_STEPS, TENSORS).normalized_for(moments)
    dropout = lstm.Dropout.draw(network.stack(), rates, N_STEPS, np.arange(len(LABELS)))
    scaled_masks = [
        np.moveaxis(mask, -1, 0).reshape(len(LABELS), -1, mask.shape[-2]) / (1 - rate)
        for mask, rate in zip(dropout.kept, rates)
    ]

    def compute_loss(tensors):
        return plain.mean_loss(
            plain.logits(tensors, INPUTS, batch_statistics=True, keep=scaled_masks),
            LABELS,
        )

    expected = plain.gradients(TENSORS, compute_loss)
    for precision, tolerance in [(np.float64, 1e-12), (np.float32, 1e-5)]:
        stack = [matrix.astype(precision) for matrix in network.stack()]
        loss, _, d_stack = lstm.loss_and_gradient(stack, SIGNALS, LABELS, dropout)
        actual = network.tensor_gradients(
            [d_matrix / len(LABELS) for d_matrix in d_stack], moments
        )
        assert loss / len(LABELS) == pytest.approx(compute_loss(TENSORS), abs=tolerance)
        assert actual.keys() == expected.keys()
        for name, gradient in expected.items():
            np.testing.assert_allclose(
                actual[name], gradient, atol=tolerance, err_msg=name
            )


@pytest.mark.parametrize(
    ("precision", "tolerance"), [(np.float64, 1e-11), (np.float32, 1e-3)]
)
@pytest.mark.parametrize("forget_bias", [0, 7], ids=["short memory", "long memory"])
def test_backpropagation_covers_every_step_of_full_window(
    monkeypatch, precision, tolerance, forget_bias
):
    inputs, labels = odd_study.to_network_inputs(
        odd_study.make_short_examples(1, per_class=1, n_steps=1200)
    )
    tensors = TENSORS | {
        "lstm1.bias": TENSORS["lstm1.bias"] + np.repeat([-5, forget_bias, 0, 0], 2)
    }
    rates = (0.1,) * 3
    network = Network(1200, tensors).normalized_for(compute_moments(inputs))
    stack = [matrix.astype(precision) for matrix in network.stack()]
    dropout = lstm.Dropout.draw(stack, rates, 1200, np.arange(3))
    step_counts = []
    backward = lstm._Layer.backward

    def count_steps(layer, trace, *gradients):
        step_counts.append(len(trace.outputs))
        return backward(layer, trace, *gradients)

    monkeypatch.setattr(lstm._Layer, "backward", count_steps)
    *_, d_stack = lstm.loss_and_gradient(
        stack, inputs.transpose(1, 2, 0), labels, dropout
    )
    gradients = network.tensor_gradients(d_stack, compute_moments(inputs))

    scaled_masks = [
        np.moveaxis(mask, -1, 0).reshape(3, -1, mask.shape[-2]) / 0.9
        for mask in dropout.kept
    ]
    direction = odd_study.make_network_tensors((3, 2, 3, 2), seed=9)
    perturbed = tensors | {
        name: tensors[name] + 1e-30j * direction[name] for name in gradients
    }
    expected = (
        plain.mean_loss(
            plain.logits(perturbed, inputs, batch_statistics=True, keep=scaled_masks),
            labels,
        ).imag
        / 1e-30
    )
    actual = sum(
        (gradient * direction[name]).sum() for name, gradient in gradients.items()
    ) / len(labels)
    assert sum(step_counts) == 3 * 1200 and actual == pytest.approx(
        expected, rel=tolerance
    )


@pytest.mark.parametrize("kept_bytes", [0, 60_000], ids=["none kept", "some kept"])
def test_activation_recomputation_does_not_change_gradients(monkeypatch, kept_bytes):
    stack = Network(100, TENSORS).stack()
    signals = np.random.default_rng(0).standard_normal((100, 4, 3))
    labels = np.arange(3)
    dropout = lstm.Dropout.draw(stack, (0.2, 0.3, 0.5), 100, labels)
    *_, expected = lstm.loss_and_gradient(stack, signals, labels, dropout)
    monkeypatch.setattr(lstm, "KEPT_BYTES", kept_bytes)
    *_, actual = lstm.loss_and_gradient(stack, signals, labels, dropout)
    assert all(map(np.array_equal, actual, expected))


def test_gradients_vanishing_at_different_rates_produce_no_subnormals(monkeypatch):
    stack = [
        matrix.astype(np.float32)
        for matrix in Network.random(1200, (8, 8, 8, 8), 3, seed=0).stack()
    ]
    signals = np.random.default_rng(0).standard_normal((1200, 4, 6)) * np.linspace(
        0.01, 2, 6
    )
    backward, magnitudes = lstm._Layer.backward, []

    def record_magnitudes(*args):
        d_matrix, d_inputs, d_state = backward(*args)
        magnitudes.append(np.abs(d_inputs[d_inputs != 0]))
        return d_matrix, d_inputs, d_state

    monkeypatch.setattr(lstm._Layer, "backward", record_magnitudes)
    lstm.loss_and_gradient(stack, signals, np.arange(6) % 3)
    assert np.concatenate(magnitudes).min() >= np.finfo(np.float32).tiny


@pytest.mark.parametrize(
    ("precision", "tolerance"), [(np.float64, 1e-12), (np.float32, 1e-4)]
)
def test_batch_gradient_equals_sum_of_per_example_gradients(precision, tolerance):
    stack = [matrix.astype(precision) for matrix in Network(N_STEPS, TENSORS).stack()]
    signals = np.random.default_rng(0).standard_normal((N_STEPS, 4, 37))
    seeds = np.arange(37)

    def compute_gradient(indices):
        dropout = lstm.Dropout.draw(stack, (0.2, 0.3, 0.5), N_STEPS, indices)
        loss, n_correct, d_stack = lstm.loss_and_gradient(
            stack, signals[..., indices], indices % 3, dropout
        )
        return np.concatenate([[loss, n_correct], *map(np.ravel, d_stack)])

    np.testing.assert_allclose(
        compute_gradient(seeds),
        sum(map(compute_gradient, seeds[:, None])),
        atol=tolerance,
    )


def test_pooled_moments_match_moments_of_concatenated_batches():
    pooled = compute_moments(INPUTS[:2]) + compute_moments(INPUTS[2:] + 9)
    expected = compute_moments([*INPUTS[:2], *INPUTS[2:] + 9])
    np.testing.assert_allclose(pooled.mean, expected.mean)
    np.testing.assert_allclose(pooled.covariance, expected.covariance)


def test_dropout_mask_is_independent_of_other_examples_in_batch():
    stack = Network.random(500, (8, 8, 8, 8), 3, seed=0).stack()
    batched, single = (
        lstm.Dropout.draw(stack, (0.1, 0.1, 0.5), 500, np.array(seeds))
        for seeds in ([1, -2], [-2])
    )
    assert all(
        np.array_equal(batch_mask[..., 1], mask[..., 0])
        for batch_mask, mask in zip(batched.kept, single.kept)
    )
    assert batched.kept[0].mean() == pytest.approx(0.9, abs=0.02)


@pytest.mark.parametrize(("width", "n_weights"), [(16, 6531), (32, 25347)])
def test_initialized_network_has_expected_weight_count(width, n_weights):
    assert Network.random(1200, (width,) * 4, 3, seed=0).n_weights == n_weights


def test_rejects_network_too_large_to_send_to_tasks():
    with pytest.raises(ValueError, match="can be sent"):
        Network(1, {"dense1.kernel": np.broadcast_to(0.0, (4, MAX_WEIGHTS))})
