"""The five shape checks that a network must pass before release."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.signals import finite
from sensorframe.model.scoring import NETWORKS_PER_PASS, predict_with_each
from sensorframe.model.weights import StoredModel
from sensorframe.operators.examples import has_shape
from sensorframe.operators.splits import take_from_split
from sensorframe.schemas import CHANNELS
from sensorframe.storage import create_small_dataframe

# The names under which check results are logged.
CHECK_NAMES = (
    "test_shape_input",
    "test_shape_output",
    "test_model_input",
    "test_model_output",
    "test_prediction_shape",
)

# The number of test examples used to smoke-test a network.
PROBE_SIZE = 3

CHECK_RESULT_SCHEMA = (
    "model_version bigint, check_name string, n_violations bigint, outcome string"
)


def get_network_shapes(weights: DataFrame) -> DataFrame:
    """Return each saved network's ``input_steps``, ``n_channels`` and ``n_classes`` without reading weight values."""

    def get_kernel_dim(layer: str, axis: int) -> Column:
        return F.max(F.when(F.col("layer") == layer, F.get("dims", axis)))

    return (
        weights.where("tensor = 'kernel'")
        .groupBy("model_version")
        .agg(
            F.max("input_steps").alias("input_steps"),
            get_kernel_dim("dense1", 0).alias("n_channels"),
            get_kernel_dim("dense2", 1).alias("n_classes"),
        )
    )


def accepts_window_size(window_size: int) -> Column:
    """Return whether a network in ``get_network_shapes`` accepts windows of this size with all channels."""
    return (F.col("input_steps") == window_size) & (
        F.col("n_channels") == len(CHANNELS)
    )


@dataclass(frozen=True)
class ShapeChecks:
    """Statistics of a dataset version, computed in one pass, and the ``probe`` sample used to smoke-test networks.

    The probe holds the first test examples with a valid shape. Missing values are not shape errors and are zero-filled.
    """

    window_size: int
    probe: DataFrame
    n_examples: int
    n_misshapen: int
    n_unlabelled: int
    n_labels: int

    @classmethod
    def against(cls, examples: DataFrame, window_size: int) -> ShapeChecks:
        """Compute the statistics and probe from all the examples returned by ``with_split``."""
        has_valid_shape = has_shape(window_size)
        label = F.col("label")
        label_counts = examples.groupBy(label).agg(
            F.count("*").alias("n"), F.count_if(~has_valid_shape).alias("n_misshapen")
        )
        n_unlabelled = F.sum(F.when(label.isNull(), F.col("n")))
        counts = label_counts.agg(
            F.sum("n"), F.sum("n_misshapen"), n_unlabelled, F.count(label)
        )
        filled_channels = (
            F.transform(name, lambda value: F.zeroifnull(finite(value))).alias(name)
            for name in CHANNELS
        )
        head = take_from_split(
            examples.where(has_valid_shape), "test", PROBE_SIZE
        ).select("split_row", *filled_channels)
        probe = create_small_dataframe(
            head.sparkSession,
            (row.asDict() for row in head.collect()),
            head.schema.toDDL(),
        )
        return cls(
            window_size, probe.coalesce(1), *(count or 0 for count in counts.first())
        )

    def run(self, models: Iterable[StoredModel]) -> list[dict[str, object]]:
        """Return one ``CHECK_RESULT_SCHEMA`` row per network and check. A failed check does not stop the others.

        Every example must have the window's shape and a label. The network must accept that shape and output one logit
        per distinct label in the data. On the probe, it must return ``PROBE_SIZE`` rows of that many logits.
        """
        results = []
        for batch in batched(models, NETWORKS_PER_PASS):
            valid_output_versions = self._answers(
                [model for model in batch if self._takes_input(model)]
            )
            for model in batch:
                output_matches = model.network.n_classes == self.n_labels
                checks_passed = (
                    self._takes_input(model),
                    output_matches,
                    valid_output_versions.count(model.version) == PROBE_SIZE,
                )
                violations = (
                    self.n_misshapen,
                    self.n_unlabelled,
                    *(int(not passed) for passed in checks_passed),
                )
                results += [
                    _build_check_result(model.version, name, count)
                    for name, count in zip(CHECK_NAMES, violations)
                ]
        return results

    def _takes_input(self, model: StoredModel) -> bool:
        return (model.network.input_steps, len(model.network["dense1.kernel"])) == (
            self.window_size,
            len(CHANNELS),
        )

    def _answers(self, models: list[StoredModel]) -> list[int]:
        """Score the probe and return the model version of each prediction with the expected number of logits."""
        rows = predict_with_each(self.probe, models).collect() if models else []
        return [
            row.model_version for row in rows if len(row.logits or ()) == self.n_labels
        ]


def _build_check_result(
    model_version: int, check_name: str, n_violations: int
) -> dict[str, object]:
    outcome = "Failed" if n_violations else "Passed"
    return {
        "model_version": model_version,
        "check_name": check_name,
        "n_violations": n_violations,
        "outcome": outcome,
    }
