"""Network inference on windows. Each task scores its own partition, so no shuffle is needed."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from sensorframe.functions import arrow_lists
from sensorframe.functions.logits import argmax
from sensorframe.model import lstm
from sensorframe.model.network import Network
from sensorframe.model.weights import StoredModel
from sensorframe.operators.metrics import compute_loss_and_accuracy
from sensorframe.schemas import CHANNELS

# Examples per forward pass within a task: enough to vectorize, few enough to fit in the CPU cache.
SLICE_ROWS = 64
# Maximum number of saved networks sent to the tasks in one pass over the data.
NETWORKS_PER_PASS = 8


def batch_slices(n_rows: int) -> Iterator[slice]:
    """Split ``n_rows`` into nearly equal slices of at most ``SLICE_ROWS`` rows."""
    n_slices = math.ceil(n_rows / SLICE_ROWS)
    return (
        slice(n_rows * i // n_slices, n_rows * (i + 1) // n_slices)
        for i in range(n_slices)
    )


def full_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's record batches of any size into slices of ``SLICE_ROWS`` rows, preserving row order.

    A small slice takes as many steps as a full one, so a remainder of up to half a slice is merged into the last.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > SLICE_ROWS + SLICE_ROWS // 2:
            yield buffer[:SLICE_ROWS]
            buffer = buffer[SLICE_ROWS:]
    if buffer:
        yield buffer


def to_signals(channels: Sequence[pa.ListArray]) -> np.ndarray:
    """Stack equal-length channel columns into one array of shape (step, channel, example)."""
    return np.stack(
        [
            arrow_lists.flatten(channel)[0].reshape(len(channel), -1).T
            for channel in channels
        ],
        axis=1,
    )


def predict(windows: DataFrame, network: Network) -> DataFrame:
    """Replace each window's channels with its raw ``logits`` and ``prediction``. Supports streaming DataFrames.

    Both columns are null if the window has the wrong length or a missing value.
    """
    return _apply_networks(windows, lstm.logits, {"logits": network}).withColumn(
        "prediction", argmax(F.col("logits"))
    )


def extract_features(windows: DataFrame, network: Network) -> DataFrame:
    """Replace each window's channels with the ``features`` that feed the output layer."""
    return _apply_networks(windows, lstm.features, {"features": network})


def predict_with_each(windows: DataFrame, models: Sequence[StoredModel]) -> DataFrame:
    """Like ``predict``, but run several networks in one pass, returning a row per window and ``model_version``."""
    networks = {str(model.version): model.network for model in models}
    return (
        _apply_networks(windows, lstm.logits, networks)
        .unpivot(windows.drop(*CHANNELS).columns, None, "model_version", "logits")
        .withColumns(
            {
                "model_version": F.col("model_version").cast("bigint"),
                "prediction": argmax(F.col("logits")),
            }
        )
    )


def evaluate(
    examples: DataFrame,
    models: Sequence[StoredModel],
    n_classes: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_scored``, ``loss`` and ``accuracy`` per ``model_version`` for several networks in one pass."""
    predictions = predict_with_each(
        examples.select(*group_by, "label", *CHANNELS), models
    )
    return compute_loss_and_accuracy(
        predictions, [*group_by, "model_version"], n_classes
    )


def infer_signature(examples: DataFrame, network: Network) -> DataFrame:
    """Return the data type and observed lengths of each input channel and the logits, skipping unscored examples."""
    with_lengths = examples.select(
        *CHANNELS, *(F.size(name).alias(f"{name}_length") for name in CHANNELS)
    )
    scored = (
        predict(with_lengths, network)
        .where("logits IS NOT NULL")
        .withColumn("logits_length", F.size("logits"))
    )
    dtypes = dict(examples.dtypes + scored.dtypes)
    entries = [
        F.struct(
            F.lit("input" if name in CHANNELS else "output").alias("direction"),
            F.lit(name).alias("column_name"),
            F.lit(dtypes[name]).alias("data_type"),
            F.min(f"{name}_length").alias("min_length"),
            F.max(f"{name}_length").alias("max_length"),
            F.count("*").alias("n_examples"),
        )
        for name in (*CHANNELS, "logits")
    ]
    return scored.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def _apply_networks(
    windows: DataFrame,
    forward_fn: Callable[[lstm.LayerWeights, np.ndarray], np.ndarray],
    networks: Mapping[str, Network],
) -> DataFrame:
    """Replace the channels with one column per network: ``forward_fn`` applied to its layer weights and the window."""
    for network in networks.values():
        network.require_input(network.input_steps)
    scorers = {
        name: (network.input_steps, partial(forward_fn, network.stack()))
        for name, network in networks.items()
    }

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in full_slices(batches):
            result = batch.drop_columns(CHANNELS)
            for name, (n_steps, score_fn) in scorers.items():
                result = result.append_column(
                    name, _map_valid_windows(batch, n_steps, score_fn)
                )
            yield result

    passthrough_fields = [
        field for field in windows.schema if field.name not in CHANNELS
    ]
    output_fields = [StructField(name, ArrayType(DoubleType())) for name in networks]
    return windows.mapInArrow(
        score_partition, StructType(passthrough_fields + output_fields)
    )


def _map_valid_windows(
    windows: pa.RecordBatch, n_steps: int, score_fn: Callable[[np.ndarray], np.ndarray]
) -> pa.Array:
    """Apply ``score_fn`` to windows with ``n_steps`` finite values in every channel, returning null for the rest."""
    lengths = [
        windows[name].value_lengths().fill_null(-1).to_numpy() for name in CHANNELS
    ]
    valid_length_indices = np.flatnonzero(np.equal(lengths, n_steps).all(axis=0))
    results = {}
    if valid_length_indices.size:
        signals = to_signals(
            [windows[name].take(valid_length_indices) for name in CHANNELS]
        )
        is_finite = np.isfinite(signals).all(axis=(0, 1))
        if is_finite.any():
            results = dict(
                zip(valid_length_indices[is_finite], score_fn(signals[..., is_finite]))
            )
    return arrow_lists.from_rows(
        [results.get(row_idx) for row_idx in range(len(windows))]
    )
