"""Streaming sensor fusion, windowing and activity recognition.

A stream cannot know whether a recording's two feeds will eventually match, so unlike the batch jobs, these
functions keep every sample received from both sensors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.logits import argmax
from sensorframe.functions.signals import finite
from sensorframe.model.scoring import predict
from sensorframe.model.weights import StoredModel
from sensorframe.operators import cleaning
from sensorframe.operators.fusion import filter_and_label
from sensorframe.schemas import CHANNELS, CLASSES, RECORDING_KEY, SENSOR_CHANNELS
from sensorframe.settings import DatasetSettings
from sensorframe.streaming.block_state import emit_complete_windows, join_feed_samples
from sensorframe.streaming.sinks import StreamOutput, UpsertTable


def stream_fused_samples(
    acc: DataFrame, ppg: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Join the two sensor feeds, emitting each matched sample once. ``fused_at`` is the later arrival time."""
    received_at = F.col("received_at")
    feeds = [
        _prepare_feed(acc, "acc", classes, received_at.alias("acc_at")),
        _prepare_feed(ppg, "ppg", classes, received_at.alias("ppg_at")),
    ]
    matched = join_feed_samples(feeds, RECORDING_KEY)
    return matched.select(
        *RECORDING_KEY,
        "sample_idx",
        *CHANNELS,
        F.greatest("acc_at", "ppg_at").alias("fused_at"),
    )


def prepared_windows(
    acc: DataFrame, ppg: DataFrame, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Emit each window once, cleaned and normalized, when all its samples have arrived from both sensors."""
    feeds = [
        _prepare_feed(acc, "acc", settings.classes),
        _prepare_feed(ppg, "ppg", settings.classes),
    ]
    return cleaning.prepare(
        emit_complete_windows(feeds, RECORDING_KEY, settings.windowing)
    )


def aggregate_recording_predictions(
    predictions: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return each recording's window count per predicted class, most frequent class and last non-null prediction."""
    prediction = F.col("prediction")
    class_counts = [F.count_if(prediction == label) for label in range(len(classes))]
    return predictions.groupBy(*RECORDING_KEY).agg(
        *(count.alias(f"n_{name}") for name, count in zip(classes, class_counts)),
        F.count_if(prediction.isNull()).alias("n_unscored"),
        F.when(F.count(prediction) > 0, argmax(F.array(*class_counts))).alias(
            "verdict"
        ),
        F.max_by(prediction, F.when(prediction.isNotNull(), F.col("window_idx"))).alias(
            "last_prediction"
        ),
    )


def score_live(
    acc: DataFrame, ppg: DataFrame, model: StoredModel, output: StreamOutput
) -> UpsertTable:
    """Score complete windows, append them to ``predictions`` and upsert per-recording aggregates into ``verdicts``."""
    model.network.require_input(model.settings.window_size)
    scored = predict(prepared_windows(acc, ppg, model.settings), model.network)
    stored = output.append(
        "predictions",
        scored.withColumn("model_version", F.lit(model.version).cast("bigint")),
    )
    predictions = output.spark.readStream.schema(stored.schema).parquet(
        output.path("predictions")
    )
    return output.upsert(
        "verdicts",
        aggregate_recording_predictions(predictions, model.settings.classes),
        RECORDING_KEY,
    )


def _prepare_feed(
    samples: DataFrame, sensor: str, classes: Sequence[str], *extra_columns: Column
) -> DataFrame:
    channels = [finite(F.col(name)).alias(name) for name in SENSOR_CHANNELS[sensor]]
    return filter_and_label(samples, classes).select(
        *RECORDING_KEY, "sample_idx", *channels, *extra_columns
    )
