"""Release: apply the quality gate to finished runs, then register and promote those that pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.operators import release
from sensorframe.sources.workspace import Workspace
from sensorframe.storage import checkpoint


def release_runs(
    runs: DataFrame, accuracies: DataFrame, checks: DataFrame, workspace: Workspace
) -> DataFrame:
    """Register and promote the runs that pass the quality gate, and log why the others were rejected.

    Returns the registry, with ``is_new`` marking the versions added by this call. Already registered runs are
    skipped, so the job can be restarted at any point.
    """
    releasable_runs = select_releasable_runs(runs, accuracies, checks, workspace)
    if releasable_runs.isEmpty():
        return workspace.registry.read().withColumn("is_new", F.lit(False))
    return register(release.with_release_order(releasable_runs), workspace)


def select_releasable_runs(
    runs: DataFrame, accuracies: DataFrame, checks: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the unregistered runs that pass the quality gate, and log rejected runs with their reason."""
    run_settings = runs.select(
        "run_id", "model_name", "started_at", "environment", "accuracy_threshold"
    )
    unregistered_runs = release.get_unregistered_runs(
        run_settings, workspace.registry.read()
    )
    gate_results = checkpoint(
        release.apply_quality_gate(unregistered_runs, accuracies, checks)
    )
    workspace.log.log_refusals(release.get_rejected_runs(gate_results))
    return gate_results.where("passed")


def register(releasable_runs: DataFrame, workspace: Workspace) -> DataFrame:
    """Register the runs in release order (the ``turn`` column) as a single revision, and return the registry."""
    updated_registry = checkpoint(
        release.register_runs(workspace.registry.read(), releasable_runs)
    )
    workspace.registry.replace(updated_registry)
    return updated_registry


def promote(workspace: Workspace, environment: str) -> DataFrame:
    """Promote each model's latest version in one revision, and return ``old_stage`` and ``new_stage`` per version."""
    previous_registry = workspace.registry.read().withColumn(
        "old_stage", F.col("stage")
    )
    updated_registry = checkpoint(
        release.promote_latest(previous_registry, environment)
    )
    workspace.registry.replace(updated_registry)
    return updated_registry.select(
        "model_name",
        "model_version",
        "run_id",
        "old_stage",
        F.col("stage").alias("new_stage"),
    )
