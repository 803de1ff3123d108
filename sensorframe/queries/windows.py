"""Queries that segment the sensor feeds into windows (size 1200, overlap 600), then clean and normalize them.

Single-sensor queries read only that sensor's feed and keep all raw activity values. The rest read fused recordings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import blocks, cleaning, fusion
from sensorframe.schemas import ACC_CHANNELS, RAW_RECORDING_KEY, SENSOR_CHANNELS
from sensorframe.settings import Windowing
from sensorframe.sources.tables import read_feeds, read_table


def segment_windows(
    spark: SparkSession,
    data_dir: str,
    window_size: int = Windowing.size,
    overlap: int = Windowing.overlap,
) -> DataFrame:
    """Segment fused recordings into raw windows, dropping partial trailing windows and any that span a gap.

    The overlap must be less than the window size. A negative overlap leaves gaps between windows.
    """
    return fusion.fuse_windows(
        *read_feeds(spark, data_dir), Windowing(window_size, overlap)
    )


def repair_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute isolated missing values in the fused windows from their two neighbours."""
    return cleaning.repair_missing(segment_windows(spark, data_dir))


def repair_pulse_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero dropouts in each PPG window from left to right, and count them in ``n_zeros``."""
    repaired = cleaning.repair_zeros(_load_sensor_windows(spark, data_dir, "ppg"))
    return repaired.withColumnRenamed("ppg_repairs", "n_zeros")


def repair_acc_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spikes from each accelerometer window from left to right, and count them in ``n_spikes``."""
    windows = _load_sensor_windows(spark, data_dir, "acc")
    n_spikes = sum(F.col(f"{channel}_repairs") for channel in ACC_CHANNELS)
    return cleaning.repair_spikes(windows).select(
        *windows.columns, n_spikes.alias("n_spikes")
    )


def clean_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the fused windows by repairing missing values, then PPG zeros and accelerometer spikes."""
    return cleaning.clean(segment_windows(spark, data_dir))


def center_acc_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-center each axis of the raw accelerometer windows to remove gravity and sensor offset."""
    return cleaning.center(_load_sensor_windows(spark, data_dir, "acc"))


def standardize_pulse_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the raw PPG windows to z-scores, and include their original mean and standard deviation."""
    return cleaning.standardize(_load_sensor_windows(spark, data_dir, "ppg"))


def prepare_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, normalized, model-ready windows with a ``usable`` flag. Classes are not balanced."""
    return cleaning.flag_usable(cleaning.prepare(segment_windows(spark, data_dir)))


def repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repaired values and unrepairable windows per subject and channel."""
    return cleaning.summarize_repairs(segment_windows(spark, data_dir))


def _load_sensor_windows(spark: SparkSession, data_dir: str, sensor: str) -> DataFrame:
    samples = read_table(spark, data_dir, f"{sensor}_samples")
    return blocks.segment(samples, RAW_RECORDING_KEY, SENSOR_CHANNELS[sensor])
