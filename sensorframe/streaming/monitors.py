"""Streaming monitoring aggregations. Duplicate deliveries are counted once, and late rows are included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.signals import finite
from sensorframe.operators.metrics import is_correct, with_prediction
from sensorframe.schemas import RAW_RECORDING_KEY
from sensorframe.settings import TrainingSettings, Windowing
from sensorframe.streaming.block_state import COUNTING_BLOCK_BITS, count_new_samples

HEALTH_KEY = ("subject_id", "hour_start")
ACCURACY_KEY = ("model_name", "scored_on")


def track_recording_progress(
    acc: DataFrame, ppg: DataFrame, window_size: int = Windowing.size
) -> DataFrame:
    """Count each sensor's samples per recording and flag the recordings that are ``ready`` to preprocess.

    A recording is ready when both sensors have every index from 0 to the maximum seen, covering at least one window.
    """
    columns = (*RAW_RECORDING_KEY, "sample_idx", "received_at")
    from_acc = F.col("from_acc")
    samples = acc.select(*columns, F.lit(True).alias("from_acc")).union(
        ppg.select(*columns, F.lit(False))
    )
    n_expected = F.col("n_expected")
    return (
        count_new_samples(samples, [*RAW_RECORDING_KEY, "from_acc"])
        .groupBy(*RAW_RECORDING_KEY)
        .agg(
            _count_samples_where(from_acc).alias("n_acc"),
            _count_samples_where(~from_acc).alias("n_ppg"),
            (F.max("last_idx") + 1).alias("n_expected"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn(
            "ready",
            (F.least("n_acc", "n_ppg") == n_expected) & (n_expected >= window_size),
        )
    )


def track_signal_health(ppg: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Count total, missing, zero and late PPG samples per subject and clock hour.

    A sample with a null ``sampled_at`` is assigned to its arrival hour and is never counted as late.
    """
    event_time = F.coalesce("sampled_at", "received_at")
    ppg_value = F.col("ppg")
    deadline = F.col("sampled_at") + F.make_dt_interval(secs=F.lit(late_seconds))
    # Avoid date_trunc, which converts through the session time zone.
    hour_start = F.to_date(event_time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(event_time)
    )
    samples = ppg.select(
        *RAW_RECORDING_KEY,
        "sample_idx",
        hour_start.alias("hour_start"),
        finite(ppg_value).isNull().alias("is_missing"),
        ppg_value.eqNullSafe(0).alias("is_zero"),
        (F.col("received_at") > deadline).eqNullSafe(True).alias("is_late"),
    )
    fault_counts = [
        _count_samples_where(F.col(f"is_{fault}")).alias(f"n_{fault}")
        for fault in ("missing", "zero", "late")
    ]
    sample_counts = count_new_samples(samples, RAW_RECORDING_KEY)
    return sample_counts.groupBy(*HEALTH_KEY).agg(
        F.sum("n_samples").alias("n_samples"), *fault_counts
    )


def track_daily_accuracy(
    predictions: DataFrame,
    runs: DataFrame,
    threshold: float = TrainingSettings.accuracy_threshold,
) -> DataFrame:
    """Compute the accuracy of logged predictions per model and day, flagging values below the release threshold.

    ``runs`` is a static table, joined after counting to limit skew from large runs. Predictions with no matching
    run are ignored.
    """
    outcomes = with_prediction(predictions).select(
        "run_id",
        # Example numbers may be negative, so split them into a page and a non-negative offset.
        F.shiftright("example_no", COUNTING_BLOCK_BITS).alias("page"),
        F.pmod("example_no", 1 << COUNTING_BLOCK_BITS).alias("sample_idx"),
        F.unix_date(F.to_date("scored_at")).alias("day"),
        is_correct().isNotNull().alias("is_scored"),
        is_correct().eqNullSafe(True).alias("is_right"),
    )
    n_scored = _count_samples_where(F.col("is_scored"))
    return (
        count_new_samples(outcomes, ["run_id", "page"])
        .join(runs.select("run_id", "model_name"), "run_id")
        .withColumn("scored_on", F.date_from_unix_date("day"))
        .groupBy(*ACCURACY_KEY)
        .agg(
            n_scored.alias("n_scored"),
            (F.sum("n_samples") - n_scored).alias("n_skipped"),
            F.try_divide(_count_samples_where(F.col("is_right")), n_scored).alias(
                "accuracy"
            ),
        )
        .withColumn("below_threshold", F.col("accuracy") < threshold)
    )


def _count_samples_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n_samples")).otherwise(0))
