"""Refit only the output layer, using softmax regression on the features from the frozen layers below it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa

from sensorframe.functions import arrow_lists
from sensorframe.model import lstm
from sensorframe.model.example_set import ExampleSet
from sensorframe.model.network import Network
from sensorframe.model.scoring import extract_features
from sensorframe.model.sums import sum_over_rows
from sensorframe.schemas import CHANNELS

MAX_PASSES = 200


def refit_output_layer(
    examples: ExampleSet,
    network: Network,
    l2_penalty: float = 0.005,
    tolerance: float = 1e-9,
) -> Network:
    """Minimize mean cross-entropy plus ``l2_penalty`` times the squared L2 norm of the output kernel and bias.

    The features are computed once. Newton's method then needs about ten passes over them until no entry of
    the gradient exceeds ``tolerance``. MLlib's logistic regression is unsuitable: it does not regularize the bias.
    """
    network.require_input(examples.window_size)
    weights = np.zeros((len(network["dense2.kernel"]) + 1, examples.n_classes))
    features_df = extract_features(examples.rows.select("label", *CHANNELS), network)
    with replace(examples, rows=features_df).cached() as inputs:
        loss, step = np.inf, np.zeros_like(weights)
        for _ in range(MAX_PASSES):
            candidate = weights - step
            new_loss, gradient, hessian = _evaluate_objective(
                inputs, candidate, l2_penalty
            )
            if np.abs(gradient).max() <= tolerance:
                return network.updated(
                    {"dense2.kernel": candidate[:-1], "dense2.bias": candidate[-1]}
                )
            # Near the minimum, rounding error exceeds the change in loss and must not trigger backtracking.
            if new_loss > loss + 1e-12:
                step /= 2
            else:
                weights, loss = candidate, new_loss
                step = np.linalg.solve(hessian, gradient.ravel()).reshape(weights.shape)
    raise ArithmeticError(f"the output layer did not converge in {MAX_PASSES} passes")


def _evaluate_objective(
    inputs: ExampleSet, weights: np.ndarray, l2_penalty: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the L2-regularized loss, its gradient and its Hessian at ``weights``."""
    identity = np.eye(weights.shape[1])

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[list]:
        features = lstm.append_bias_column(
            arrow_lists.flatten(batch["features"])[0].reshape(
                len(batch), len(weights) - 1
            )
        )
        log_probs = lstm.log_softmax(features @ weights)
        one_hot = identity[batch["label"].to_numpy()]
        probs = np.exp(log_probs)
        curvature = probs[:, :, None] * (identity - probs[:, None, :])
        hessian = np.einsum(
            "nicd,nj->icjd",
            features[:, :, None, None] * curvature[:, None],
            features,
            optimize=True,
        )
        yield [
            len(batch),
            -(log_probs * one_hot).sum(),
            features.T @ (probs - one_hot),
            hessian,
        ]

    shapes = [(), (), weights.shape, (weights.size, weights.size)]
    n_examples, *sums = sum_over_rows(
        inputs.rows, compute_partial_sums, shapes, inputs.n_partitions
    )
    loss, gradient, hessian = (total / max(n_examples, 1) for total in sums)
    return (
        loss + l2_penalty * (weights**2).sum(),
        gradient + 2 * l2_penalty * weights,
        hessian + 2 * l2_penalty * np.eye(weights.size),
    )
