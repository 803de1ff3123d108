"""Training run tracking: append-only tables of settings and results, plus per-run artifacts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.operators.runs import unpivot_settings


def append_new_rows(
    rows: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the rows whose ``keys`` are not already in the table at ``path``, and return the full table.

    This is idempotent: a retry adds no duplicates and completes an interrupted append.
    """
    reader = rows.sparkSession.read.schema(rows.schema)
    if storage.exists(rows.sparkSession, path):
        rows = rows.join(reader.parquet(path), list(keys), "left_anti")
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    return reader.parquet(path)


class RunLog:
    """Run tracking tables and per-run artifact folders under ``root``.

    The tables are ``params``, ``subjects``, ``metrics``, ``checks`` and ``refusals``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def log_params(
        self, runs: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Log each run's sixteen settings and ``extra_columns``, partitioned by experiment, and return the table."""
        # URL-encode the experiment name, which may contain characters that are unsafe in a partition path.
        rows = unpivot_settings(runs, extra_columns).withColumn(
            "experiment_folder", F.url_encode("experiment")
        )
        logged_params = append_new_rows(
            rows, f"{self.root}/params", ["run_id", "param_name"], ["experiment_folder"]
        )
        return logged_params.drop("experiment_folder")

    def log_subjects(self, subjects: DataFrame) -> DataFrame:
        """Log the subjects in each run's three splits, one row per subject, and return the table."""
        rows = subjects.select("run_id", "split_name", "split_pos", "subject_id")
        return append_new_rows(
            rows, f"{self.root}/subjects", ["run_id", "split_name", "split_pos"]
        )

    def log_metrics(self, metrics: DataFrame) -> DataFrame:
        """Log each column except ``run_id`` as a ``metric_name`` and ``metric_value`` pair, and return the table."""
        rows = metrics.unpivot("run_id", None, "metric_name", "metric_value")
        return append_new_rows(rows, f"{self.root}/metrics", ["run_id", "metric_name"])

    def log_checks(self, checks: DataFrame) -> DataFrame:
        """Log the outcome of each run's checks and return the table."""
        rows = checks.select("run_id", "check_name", "n_violations", "outcome")
        return append_new_rows(rows, f"{self.root}/checks", ["run_id", "check_name"])

    def log_refusals(self, rejected_runs: DataFrame) -> DataFrame:
        """Log the reasons runs were rejected for release and return the table."""
        return append_new_rows(
            rejected_runs, f"{self.root}/refusals", ["run_id", "reason"]
        )

    def read(self, table_name: str) -> DataFrame:
        """Read a run log table by name."""
        return self.spark.read.parquet(f"{self.root}/{table_name}")

    def artifact_path(self, run_id: int, name: str) -> str:
        """Return the path of a run artifact, such as ``weights`` or ``predictions``."""
        return f"{self.root}/artifacts/run_{run_id}/{name}"
