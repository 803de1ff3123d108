"""Sample-level queries over the two sensor feeds: fusion, alignment, missing data and profiling."""

from pyspark.sql import DataFrame, SparkSession

from sensorframe import storage
from sensorframe.operators import alignment, profiling, whole_recordings
from sensorframe.plans import ingestion
from sensorframe.sources.tables import read_feeds, read_table


def fuse_sensors(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Join accelerometer and PPG samples by position and return them with their labels.

    Recordings with mismatched sensors are dropped entirely and reported in a table. If ``strict``, they raise an error.
    """
    report_path = storage.generate_temp_path(spark, "dropped_recordings")
    return ingestion.fuse_feeds(
        *read_feeds(spark, data_dir), report_path, strict=strict
    )


def audit_sensor_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each recording is safe to fuse by position: presence in both feeds, lengths and clock skew."""
    return alignment.audit_alignment(*read_feeds(spark, data_dir))


def lost_sample_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing sample ranges each sensor must resend before its recordings can be fully fused."""
    return alignment.find_missing_ranges(*read_feeds(spark, data_dir))


def count_fused_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fused samples by subject and class, with totals."""
    return alignment.count_samples(
        alignment.align_recordings(*read_feeds(spark, data_dir))
    )


def clean_whole_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each fused recording once, end to end, so its samples can be used with any window size."""
    return whole_recordings.clean_recordings(*read_feeds(spark, data_dir))


def signal_dropout_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous ranges of missing values and PPG zeros that cannot be imputed from two adjacent samples."""
    return profiling.find_dropout_ranges(*read_feeds(spark, data_dir))


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each raw channel per activity, to detect miscalibrated or saturated sensors."""
    return profiling.compute_channel_quantiles(*read_feeds(spark, data_dir))


def approx_spike_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper quantiles of the differences between consecutive samples, to assess the spike threshold."""
    return profiling.compute_jump_quantiles(read_table(spark, data_dir, "acc_samples"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate corpus growth: daily subject, recording and sample counts, and the cumulative subject count."""
    return profiling.estimate_daily_coverage(read_table(spark, data_dir, "acc_samples"))
