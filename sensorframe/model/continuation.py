"""Continue training a saved network, with checkpoints so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from sensorframe import storage
from sensorframe.model.example_set import ExampleSet
from sensorframe.model.network import Network
from sensorframe.model.training import Adam, Score, batch_gradients, evaluate_network
from sensorframe.model.weights import load_network, save_network, to_table


def continue_training(
    examples: ExampleSet,
    network: Network,
    output_dir: str,
    n_updates: int = 5,
    learning_rate: float = 0.001,
) -> tuple[Network, list[Score]]:
    """Fine-tune a network deterministically, using full-batch updates and no dropout.

    Returns the final network and the scores after 0 to ``n_updates`` updates (empty if there are no examples).
    A checkpoint is written to ``<output_dir>/state`` after each update, and a restart resumes from it. The final
    network is written to ``<output_dir>/weights_<n_updates>``.
    """
    network.require_input(examples.window_size)
    moments = examples.moments()
    if moments is None:
        return network, []
    spark = examples.rows.sparkSession
    weights_path = f"{output_dir}/weights_{n_updates}"
    checkpoints = _CheckpointStore(spark, f"{output_dir}/state")
    state, scores = checkpoints.latest(n_updates) or (Adam(network), [])
    while state.n_updates < n_updates:
        score, gradients = batch_gradients(examples, state.network, moments)
        state = state.step(gradients, learning_rate)
        scores = [*scores, score]
        checkpoints.add(state, scores)
    final_network = state.network.normalized_for(moments)
    storage.write_if_absent(to_table(spark, final_network), weights_path)
    return final_network, [*scores, evaluate_network(examples, final_network)]


@dataclass(frozen=True)
class _CheckpointStore:
    """Stores a checkpoint per update: a table of weights and Adam moments, and metadata with its name and the scores."""

    spark: SparkSession
    folder: str

    def add(self, state: Adam, scores: Sequence[Score]) -> None:
        table_name = storage.generate_unique_name("tensors")
        save_network(
            self.spark,
            state.network.updated(state.moments),
            f"{self.folder}/{table_name}",
        )
        metadata = {
            "table": table_name,
            "moments": list(state.moments),
            "scores": [asdict(score) for score in scores],
        }
        storage.write_note(
            self.spark, f"{self.folder}/update={state.n_updates}", metadata
        )

    def latest(self, max_updates: int) -> tuple[Adam, list[Score]] | None:
        updates = [
            n
            for n in storage.list_partition_values(self.spark, self.folder, "update")
            if n <= max_updates
        ]
        if not updates:
            return None
        metadata = storage.read_json(self.spark, f"{self.folder}/update={updates[-1]}")
        checkpoint = load_network(self.spark, f"{self.folder}/{metadata['table']}")
        tensors = dict(checkpoint.tensors)
        moments = {name: tensors.pop(name) for name in metadata["moments"]}
        state = Adam(Network(checkpoint.input_steps, tensors), moments, updates[-1])
        return state, [Score(**score) for score in metadata["scores"]]
