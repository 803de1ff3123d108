"""Synchronous data-parallel training.

Each update is one Spark job: tasks compute the gradient for their partition of the batch, the partial gradients
are summed, and the driver applies Adam to the few thousand weights. Batch assignment and dropout are derived from
hashes of the example keys, so a run is reproducible, tolerates executor loss, and depends on partitioning only
through floating-point rounding.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sensorframe.functions.logits import cross_entropy
from sensorframe.model import lstm
from sensorframe.model.batches import BATCHES_PER_EPOCH, plan_epochs
from sensorframe.model.example_set import EXAMPLE_HASH_RANGE, ExampleSet
from sensorframe.model.network import Moments, Network, Tensors
from sensorframe.model.scoring import full_slices, predict, to_signals
from sensorframe.model.sums import sum_over_rows
from sensorframe.schemas import CHANNELS
from sensorframe.settings import TrainingSettings

DEFAULT_SEED = 0
# The dropout rate after the last LSTM layer, regardless of the rate configured for the other two.
LAST_LAYER_DROPOUT = 0.5

# Adam (Kingma and Ba, 2015): the decay rates of its two moments, and the epsilon that prevents division by zero.
ADAM_DECAYS = {"m": 0.9, "v": 0.999}
ADAM_EPSILON = 1e-7

HISTORY_SCHEMA = (
    "epoch int, split_name string, n_examples bigint, loss double, accuracy double"
)


@dataclass(frozen=True)
class Score:
    """A network's loss and accuracy on a set of examples. Per-batch scores can be summed."""

    n_examples: int = 0
    total_loss: float = 0.0
    n_right: int = 0

    def __add__(self, other: Score) -> Score:
        return Score(
            self.n_examples + other.n_examples,
            self.total_loss + other.total_loss,
            self.n_right + other.n_right,
        )

    @property
    def loss(self) -> float | None:
        """The mean cross-entropy, or None if there are no examples."""
        return self.total_loss / self.n_examples if self.n_examples else None

    @property
    def accuracy(self) -> float | None:
        """The fraction of correct predictions, or None if there are no examples."""
        return self.n_right / self.n_examples if self.n_examples else None


@dataclass(frozen=True)
class Adam:
    """Adam optimizer state: the network being trained and its moments, keyed by ``<tensor>.m`` and ``<tensor>.v``."""

    network: Network
    moments: Tensors = field(default_factory=dict)
    n_updates: int = 0

    def step(self, gradients: Tensors, learning_rate: float) -> Adam:
        """Return the optimizer state after one update."""
        n_updates = self.n_updates + 1
        moments = {}
        updated_tensors = {}

        def update_moment(name: str, moment: str, value: np.ndarray) -> np.ndarray:
            key = f"{name}.{moment}"
            decay = ADAM_DECAYS[moment]
            moments[key] = decay * self.moments.get(key, 0.0) + (1 - decay) * value
            return moments[key] / (1 - decay**n_updates)

        for name, gradient in gradients.items():
            mean = update_moment(name, "m", gradient)
            mean_square = update_moment(name, "v", gradient**2)
            updated_tensors[name] = self.network[name] - learning_rate * mean / (
                np.sqrt(mean_square) + ADAM_EPSILON
            )
        return Adam(self.network.updated(updated_tensors), moments, n_updates)


@dataclass(frozen=True)
class DropoutConfig:
    """Dropout settings for one update: a rate per LSTM layer, and a seed combined with each example's ``draw`` hash."""

    rates: Sequence[float] = ()
    seed: int = 0


@dataclass(frozen=True)
class TrainingResult:
    """A trained network and its per-epoch scores on the ``train`` and optional ``validation`` splits."""

    network: Network
    epochs: list[dict[str, Score]]

    def history(self) -> list[dict[str, object]]:
        """Return the per-epoch scores as rows matching ``HISTORY_SCHEMA``."""
        return [
            {
                "epoch": epoch,
                "split_name": name,
                "n_examples": s.n_examples,
                "loss": s.loss,
                "accuracy": s.accuracy,
            }
            for epoch, scores in enumerate(self.epochs, start=1)
            for name, s in scores.items()
        ]


def train(
    examples: ExampleSet,
    settings: TrainingSettings = TrainingSettings(),
    *,
    validation: ExampleSet | None = None,
    seed: int = DEFAULT_SEED,
    n_batches: int = BATCHES_PER_EPOCH,
) -> TrainingResult:
    """Train a new network, reassigning the examples to batches each epoch. The examples should be ``cached``.

    Training examples are scored as their batch is trained, and ``validation`` examples at the end of each epoch.
    For validation and inference, the network normalizes with the exact statistics of all training examples
    (Ioffe and Szegedy, 2015), because a moving average would not converge in so few updates.
    """
    rng = np.random.default_rng(seed)
    state = Adam(
        Network.random(examples.window_size, settings.widths, examples.n_classes, seed)
    )
    dropout_rates = (settings.dropout_rate, settings.dropout_rate, LAST_LAYER_DROPOUT)
    epoch_scores = []
    for epoch_plan in plan_epochs(examples.rows, seed, settings.epochs, n_batches):
        scores = {"train": Score()}
        batched_examples = examples.dealt(epoch_plan)
        moments = batched_examples.batch_moments()
        for batch_no in moments:
            batch = batched_examples.where(F.col("batch_no") == batch_no)
            dropout_config = DropoutConfig(
                dropout_rates, int(rng.integers(EXAMPLE_HASH_RANGE))
            )
            score, gradients = batch_gradients(
                batch, state.network, moments[batch_no], dropout_config
            )
            state = state.step(gradients, settings.learning_rate)
            scores["train"] += score
        network = (
            state.network.normalized_for(reduce(operator.add, moments.values()))
            if moments
            else state.network
        )
        if validation is not None:
            scores["validation"] = evaluate_network(validation, network)
        epoch_scores.append(scores)
    return TrainingResult(network, epoch_scores)


def evaluate_network(examples: ExampleSet, network: Network) -> Score:
    """Return the network's score on the examples, with dropout disabled."""
    label = F.col("label")
    totals = predict(examples.rows.select(label, *CHANNELS), network).agg(
        F.count("*"),
        F.zeroifnull(F.sum(cross_entropy(F.col("logits"), label, examples.n_classes))),
        F.count_if(F.col("prediction") == label),
    )
    return Score(*totals.first())


def batch_gradients(
    batch: ExampleSet,
    network: Network,
    moments: Moments,
    dropout_config: DropoutConfig = DropoutConfig(),
) -> tuple[Score, Tensors]:
    """Compute a batch's score and the gradient of its mean loss in one job. ``moments`` must come from this batch."""
    network = network.normalized_for(moments)
    # Use float32 with dropout: it is twice as fast, and dropout noise far exceeds its rounding error.
    layer_weights = [
        matrix.astype(np.float32 if dropout_config.rates else np.float64)
        for matrix in network.stack()
    ]
    # Each task gets its own copy of the buffer, which stays empty until the first slice is processed.
    scratch = lstm.ScratchBuffer()

    def compute_slice_gradients(batch_slice: pa.RecordBatch) -> Iterator[list]:
        signals = to_signals([batch_slice[name] for name in CHANNELS])
        dropout = lstm.Dropout.draw(
            layer_weights,
            dropout_config.rates,
            len(signals),
            batch_slice["draw"].to_numpy() ^ dropout_config.seed,
        )
        loss, n_correct, layer_grads = lstm.loss_and_gradient(
            layer_weights, signals, batch_slice["label"].to_numpy(), dropout, scratch
        )
        yield [len(batch_slice), loss, n_correct, *layer_grads]

    shapes = [(), (), (), *(matrix.shape for matrix in layer_weights)]
    inputs = batch.rows.select("label", "draw", *CHANNELS)
    n_examples, loss, n_correct, *layer_grads = sum_over_rows(
        inputs, compute_slice_gradients, shapes, batch.n_partitions, full_slices
    )
    gradients = network.tensor_gradients(
        [grad / n_examples for grad in layer_grads], moments
    )
    return Score(int(n_examples), float(loss), int(n_correct)), gradients
