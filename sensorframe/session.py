"""Spark configuration tuned for sensor tables. User-set values take precedence over these defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These are session configs rather than reader options, so they are applied to the session when a table is read.
READ_DEFAULTS = {
    # Samples compress to a few bytes each, so Spark's minimum split size of 4 MB would hold millions of rows.
    "spark.sql.files.openCostInBytes": str(128 * 1024),
    # A window is about 38 kB, so the default of 4096 rows per batch would use 150 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Small batches reuse memory in both the JVM and Python. With 64 MB batches, page allocation dominates.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024),
    # A clean window sends almost no data to Python, but the JVM buffers the full row until its batch returns.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
}

SAMPLE_BATCH_ROWS = 512
# With any lower byte limit, Spark checks the Arrow batch size on every row, which costs more than converting a sample.
SAMPLE_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(SAMPLE_BATCH_ROWS),
}


def build_session(app_name: str = "sensorframe") -> SparkSession:
    """Get or create the session for a command-line job. The master and resources come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    apply_default_settings(spark, READ_DEFAULTS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return a partition count that uses every core, for shuffles that AQE must not coalesce."""
    # Spark's default partition count is too high for local mode. Keep it on a cluster, which may add executors later.
    n_partitions = (
        spark.conf.get(SHUFFLE_PARTITIONS, "1")
        if is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS)
    )
    return max(spark.sparkContext.defaultParallelism, int(n_partitions))


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def get_overrides_if_unset(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return ``settings`` as overrides for ``READ_DEFAULTS``, or an empty dict if the user customized any of them."""
    uses_defaults = all(
        spark.conf.get(key, None) in (None, READ_DEFAULTS[key]) for key in settings
    )
    return dict(settings) if uses_defaults else {}


def apply_default_settings(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply ``defaults`` without overwriting values already set in the session."""
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
