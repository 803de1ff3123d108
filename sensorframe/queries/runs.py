"""Queries over logged training runs: settings, predictions, the quality gate and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from sensorframe.operators import lineage, metrics, release, runs
from sensorframe.plans import releasing
from sensorframe.sources.tables import read_dataset, read_table
from sensorframe.sources.workspace import Workspace
from sensorframe.storage import checkpoint, generate_temp_path


def resolve_run_data_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's requested data version, flagging mismatches in window size, overlap or class order."""
    return runs.resolve_data_versions(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "dataset_commits")
    )


def validate_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw numeric and environment settings of each run that a rerun would reject, with the reason."""
    return runs.find_setting_problems(_read_runs(spark, data_dir))


def run_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's subject lists against the latest dataset and compute the split sizes for a rerun."""
    return runs.compute_split_sizes(
        _read_runs(spark, data_dir), read_dataset(spark, data_dir).examples
    )


def log_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each run's sixteen parameters to its environment's experiment, and return the logged table."""
    pinned_runs = runs.pin_data_versions(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "dataset_commits")
    )
    return Workspace.fresh(spark).log.log_params(pinned_runs)


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each logged example's predicted class and confidence from its logits, and flag correct predictions."""
    return metrics.explain_predictions(_read_predictions(spark, data_dir))


def log_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and log each run's accuracy and its support-weighted precision, recall and F1."""
    outcomes = metrics.get_logged_outcomes(_read_predictions(spark, data_dir))
    run_metrics = checkpoint(
        metrics.compute_classification_metrics(outcomes, ["run_id"])
    )
    Workspace.fresh(spark).log.log_metrics(
        run_metrics.select("run_id", *metrics.METRICS)
    )
    return run_metrics


def run_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test cross-entropy from its raw logits, including runs that diverged."""
    return metrics.compute_run_loss(_read_predictions(spark, data_dir))


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix. The normalized diagonal values are recall and precision."""
    return metrics.compute_confusion_matrix(
        metrics.get_logged_outcomes(_read_predictions(spark, data_dir)), ["run_id"]
    )


def subject_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-subject accuracy across all of its runs, ranking the lowest accuracy first."""
    return metrics.compute_accuracy_by_subject(
        _read_predictions(spark, data_dir), _read_runs(spark, data_dir)
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each run's model can be registered: all checks passed and accuracy meets its threshold."""
    return _load_gate_results(spark, data_dir).select(
        "run_id", "accuracy", "threshold", "checks_passed", "passed"
    )


def release_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and promote finished runs that pass the quality gate in a copy of the registry, and return the copy."""
    workspace = Workspace.fresh(spark, read_table(spark, data_dir, "model_versions"))
    checks = read_table(spark, data_dir, "run_checks")
    versions = releasing.release_runs(
        _read_runs(spark, data_dir),
        _load_accuracies(spark, data_dir),
        checks,
        workspace,
    )
    return versions.drop("created_at")


def promote_latest_versions(
    spark: SparkSession, data_dir: str, environment: str = "Production"
) -> DataFrame:
    """Promote each model's latest version in a copy of the registry, and return every version's old and new stage."""
    return releasing.promote(
        Workspace.fresh(spark, read_table(spark, data_dir, "model_versions")),
        environment,
    )


def latest_versus_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest version, flagging it if it is less accurate than the production version."""
    versions = read_table(spark, data_dir, "model_versions")
    return release.compare_latest_with_production(
        versions, _load_accuracies(spark, data_dir)
    )


def audit_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered versions that bypassed the quality gate, duplicate a run, or should have been archived."""
    return release.audit_registry(
        read_table(spark, data_dir, "model_versions"),
        _load_gate_results(spark, data_dir),
    )


def _load_gate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    checks = read_table(spark, data_dir, "run_checks")
    return release.apply_quality_gate(
        _read_runs(spark, data_dir), _load_accuracies(spark, data_dir), checks
    )


def trace_subject_lineage(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Count the registered models trained on each subject's data. List untraceable models in a report table."""
    commits, examples = (
        read_table(spark, data_dir, name)
        for name in ("dataset_commits", "dataset_examples")
    )
    logged_runs = _read_runs(spark, data_dir)
    model_lineage = checkpoint(
        lineage.trace_model_lineage(
            read_table(spark, data_dir, "model_versions"), logged_runs, commits
        )
    )
    model_lineage.where("reason IS NOT NULL").write.parquet(
        report_path or generate_temp_path(spark, "untraceable_models")
    )
    return lineage.count_models_by_subject(
        model_lineage, logged_runs, commits, examples
    )


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_predictions")


def _load_accuracies(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_run_accuracy(_read_predictions(spark, data_dir))
