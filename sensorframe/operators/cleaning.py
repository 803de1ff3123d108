"""Repair and normalization of windows. Each window is processed independently, so no shuffle is needed.

A window row has an ``array<double>`` per channel, in which null marks a missing value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.errors import raise_on_invalid_rows
from sensorframe.functions import signals
from sensorframe.functions.repairs import (
    SPIKE_THRESHOLD,
    dropout_rule,
    spike_rule,
    make_repair_udf,
)
from sensorframe.schemas import ACC_CHANNELS, CHANNELS, PPG_CHANNELS


def repair_missing(windows: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Impute isolated missing values from their two neighbours. Consecutive missing values stay null."""
    return _map_channels(windows, channels, signals.fill_gaps)


def repair_zeros(
    windows: DataFrame, channels: Sequence[str] = PPG_CHANNELS
) -> DataFrame:
    """Replace zero dropouts from left to right, counting them in ``<channel>_repairs``."""
    repair_udf = make_repair_udf(dropout_rule, wrap=True)
    return _repair_channels(
        windows,
        channels,
        repair_udf,
        may_need=lambda values: F.array_contains(values, 0.0),
    )


def repair_spikes(
    windows: DataFrame,
    channels: Sequence[str] = ACC_CHANNELS,
    threshold: float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Smooth spikes from left to right, counting them in ``<channel>_repairs``. Endpoints are left unchanged."""
    repair_udf = make_repair_udf(spike_rule(threshold), wrap=False)
    return _repair_channels(
        windows,
        channels,
        repair_udf,
        may_need=lambda values: signals.value_range(values) > threshold,
    )


def clean(windows: DataFrame, *, strict: bool = False) -> DataFrame:
    """Impute missing values, then repair PPG dropouts and accelerometer spikes.

    A gap or dropout in a window's last position has no right neighbour and is left as is; ``strict`` raises instead.
    """
    if strict:
        ends_in_gap = F.greatest(
            *(F.isnull(F.element_at(name, -1)) for name in CHANNELS)
        )
        unrepairable = windows.where(ends_in_gap | (F.element_at("ppg", -1) == 0))
        raise_on_invalid_rows(
            unrepairable.drop(*CHANNELS), "some windows end in a gap or dropout"
        )
    return (
        windows.transform(repair_missing)
        .transform(repair_zeros)
        .transform(repair_spikes)
        .select(*windows.columns)
    )


def center(windows: DataFrame, channels: Sequence[str] = ACC_CHANNELS) -> DataFrame:
    """Remove gravity and offset by subtracting each channel's window mean."""
    return _map_channels(windows, channels, signals.centered)


def standardize(
    windows: DataFrame, channels: Sequence[str] = PPG_CHANNELS
) -> DataFrame:
    """Convert each channel to z-scores, adding its original ``<channel>_mean`` and ``<channel>_sd``."""
    mean = F.col("_moments.mean")
    sd = F.col("_moments.sd")
    for name in channels:
        scaled = {
            name: signals.z_scores(F.col(name), mean, sd),
            f"{name}_mean": mean,
            f"{name}_sd": sd,
        }
        windows = (
            windows.withColumn("_moments", signals.moments(F.col(name)))
            .withColumns(scaled)
            .drop("_moments")
        )
    return windows


def normalize(windows: DataFrame) -> DataFrame:
    """Centre the accelerometer axes and standardize the PPG signal."""
    return windows.transform(center).transform(standardize).select(*windows.columns)


def prepare(windows: DataFrame) -> DataFrame:
    """Clean and normalize raw windows for use as network input."""
    return windows.transform(clean).transform(normalize)


def flag_usable(windows: DataFrame) -> DataFrame:
    """Add a ``usable`` column that is true when no channel has a missing value."""
    usable = ~F.greatest(*(signals.has_missing(F.col(name)) for name in CHANNELS))
    # The explode blocks predicate pushdown on this column. A pushed-down filter would re-evaluate the cleaning.
    return windows.withColumn("usable", F.explode(F.array(usable)))


def summarize_repairs(windows: DataFrame) -> DataFrame:
    """Clean raw windows and count each rule's repairs and the remaining missing values per subject and channel."""
    missing_counts = {name: signals.count_missing(F.col(name)) for name in CHANNELS}

    def with_missing_counts(df: DataFrame, stage: str) -> DataFrame:
        return df.withColumns(
            {f"{name}_{stage}": count for name, count in missing_counts.items()}
        )

    cleaned = (
        windows.transform(with_missing_counts, "raw")
        .transform(repair_missing)
        .transform(with_missing_counts, "unfilled")
        .transform(repair_zeros)
        .transform(repair_spikes)
        .transform(with_missing_counts, "final")
    )
    stages = ("raw", "unfilled", "repairs", "final")
    channel_stats = F.array(
        *(
            F.struct(
                F.lit(name).alias("channel"),
                *(F.col(f"{name}_{stage}").alias(stage) for stage in stages),
            )
            for name in CHANNELS
        )
    )
    is_ppg = F.col("channel").isin(*PPG_CHANNELS)
    repairs = F.col("repairs")
    return (
        cleaned.select("subject_id", F.inline(channel_stats))
        .groupBy("subject_id", "channel")
        .agg(
            F.count("*").alias("n_windows"),
            F.sum("raw").alias("n_missing"),
            (F.sum("raw") - F.sum("unfilled")).alias("n_filled"),
            F.sum(F.when(is_ppg, repairs).otherwise(0)).alias("n_zeros"),
            F.sum(F.when(is_ppg, 0).otherwise(repairs)).alias("n_spikes"),
            F.sum("final").alias("n_left_missing"),
            F.count_if(F.col("final") > 0).alias("n_spoiled_windows"),
        )
    )


def _map_channels(
    windows: DataFrame, channels: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    return windows.withColumns({name: func(F.col(name)) for name in channels})


def _repair_channels(
    windows: DataFrame,
    channels: Sequence[str],
    repair_udf: Callable[[Column], Column],
    may_need: Callable[[Column], Column],
) -> DataFrame:
    """Apply ``repair_udf`` to the channel arrays matching the ``may_need`` predicate. The rest stay in the JVM."""
    udf_columns, output_columns = {}, {}
    for name in channels:
        values = F.col(name)
        result_col = f"_{name}_result"
        udf_columns[result_col] = repair_udf(F.when(may_need(values), values))
        output_columns[name] = F.coalesce(f"{result_col}.repaired", values)
        output_columns[f"{name}_repairs"] = F.zeroifnull(f"{result_col}.n_repairs")
    return (
        windows.withColumns(udf_columns).withColumns(output_columns).drop(*udf_columns)
    )
