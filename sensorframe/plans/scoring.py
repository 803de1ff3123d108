"""Batch scoring: predict the activity in every window of the raw recordings.

Windows are built with the model's settings. Each job writes and returns the logits, prediction and
``model_version`` for every window. Windows that are still incomplete after cleaning get null logits and predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.functions.logits import logit_columns
from sensorframe.model.scoring import predict
from sensorframe.model.weights import StoredModel
from sensorframe.operators import cleaning, fusion, inventory
from sensorframe.schemas import WINDOW_KEY
from sensorframe.sources import decoding


def score_feeds(
    acc: DataFrame, ppg: DataFrame, model: StoredModel, output_path: str
) -> DataFrame:
    """Score the recordings from the two sensor feeds."""
    return _score(
        fusion.fuse_windows(acc, ppg, model.settings.windowing, model.settings.classes),
        model,
        output_path,
    )


def score_files(files: DataFrame, model: StoredModel, output_path: str) -> DataFrame:
    """Score the recording files in an input store."""
    recording_files = inventory.recording_files(files, model.settings.classes)
    return _score(
        decoding.fuse_windows(recording_files, model.settings.windowing),
        model,
        output_path,
    )


def _score(windows: DataFrame, model: StoredModel, output_path: str) -> DataFrame:
    model.network.require_input(model.settings.window_size)
    predictions = predict(cleaning.prepare(windows), model.network).select(
        *WINDOW_KEY,
        *logit_columns(model.network.n_classes),
        "prediction",
        F.lit(model.version).cast("bigint").alias("model_version"),
    )
    return storage.write_table(predictions, output_path)
