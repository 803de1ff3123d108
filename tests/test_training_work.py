"""Test that training avoids recomputation and that memory usage does not grow with the number of examples."""

import numpy as np
import pytest

from sensorframe.model import lstm, training
from sensorframe.model.example_set import ExampleSet
from sensorframe.model.network import Network
from sensorframe.model.scoring import SLICE_ROWS
from sensorframe.settings import TrainingSettings
from tests.support import odd_study, plain
from tests.support.tables import make_dataframe


def make_weight_stack(width, dtype):
    return [
        matrix.astype(dtype)
        for matrix in Network.random(1200, (width,) * 4, 3, seed=0).stack()
    ]


def make_random_examples(n_steps, n_examples):
    return (
        np.random.default_rng(n_examples).standard_normal((n_steps, 4, n_examples)),
        np.arange(n_examples) % 3,
    )


@pytest.mark.parametrize(
    ("precision", "n_examples"),
    [
        (np.float32, SLICE_ROWS),
        (np.float64, SLICE_ROWS),
        (np.float64, SLICE_ROWS * 3 // 2),
    ],
)
def test_full_slice_does_not_recompute_forward_pass(monkeypatch, precision, n_examples):
    original_forward = lstm._Layer.forward
    step_counts = []

    def counting_forward(layer, trace, state):
        step_counts.append(trace.outputs[:, 0].size)
        original_forward(layer, trace, state)

    monkeypatch.setattr(lstm._Layer, "forward", counting_forward)
    lstm.loss_and_gradient(
        make_weight_stack(32, precision), *make_random_examples(1200, n_examples)
    )
    assert sum(step_counts) == 3 * 1200 * n_examples


def test_microbatch_gradient_matches_full_batch_gradient(monkeypatch):
    stack = make_weight_stack(3, np.float64)
    examples = make_random_examples(40, 77)
    dropout = lstm.Dropout.draw(stack, (0.2, 0.3, 0.5), 40, np.arange(77))

    def compute_metrics_and_gradients():
        loss, n_correct, gradients = lstm.loss_and_gradient(stack, *examples, dropout)
        return np.concatenate([[loss, n_correct], *map(np.ravel, gradients)])

    full_batch_result = compute_metrics_and_gradients()
    monkeypatch.setattr(lstm, "KEPT_BYTES", 450_000)
    assert len(lstm._split_microbatches(stack, 40, 77)) == 3
    np.testing.assert_allclose(
        compute_metrics_and_gradients(), full_batch_result, rtol=0, atol=1e-12
    )


def test_reusing_scratch_buffer_does_not_affect_gradients():
    stack = make_weight_stack(3, np.float32)
    scratch = lstm.ScratchBuffer()
    for shape in [(40, 37), (21, 2), (50, 64)]:
        *_, actual = lstm.loss_and_gradient(
            stack, *make_random_examples(*shape), scratch=scratch
        )
        *_, expected = lstm.loss_and_gradient(stack, *make_random_examples(*shape))
        assert all(map(np.array_equal, actual, expected))


@pytest.mark.parametrize("size", [1, 1e7], ids=["ordinary", "saturated"])
def test_scoring_calls_tanh_on_cell_states_only_and_matches_reference_logits(
    monkeypatch, size
):
    network = Network.random(40, (3, 3, 3, 3), 3, seed=0)
    signals = make_random_examples(40, 5)[0] * size
    with np.errstate(over="ignore"):
        expected = plain.logits(network.tensors, signals.transpose(2, 0, 1))
    original_tanh, input_sizes = np.tanh, []
    monkeypatch.setattr(
        np,
        "tanh",
        lambda values, out: input_sizes.append(values.size)
        or original_tanh(values, out),
    )
    with np.errstate(over="raise", invalid="raise"):
        actual = lstm.logits(network.stack(), signals)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)
    assert sum(input_sizes) == 40 * 5 * (3 + 3 + 3)


def test_examples_are_cached_once_across_epochs(spark, monkeypatch):
    examples_df = make_dataframe(
        spark, "dataset_examples", odd_study.make_short_examples(2, n_steps=12)
    )
    original_step = training.Adam.step
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    seen_rdd_ids = set()
    monkeypatch.setattr(
        training.Adam,
        "step",
        lambda *args: seen_rdd_ids.update(get_cached_rdds()) or original_step(*args),
    )
    with ExampleSet.usable(examples_df, 12).cached() as train_set:
        training.train(
            train_set, TrainingSettings(epochs=2).with_widths(2, 2, 2, 2), n_batches=1
        )
    assert len(seen_rdd_ids - initial_rdd_ids) == 1
