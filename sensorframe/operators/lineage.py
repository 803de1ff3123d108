"""Data lineage from registered models to the subjects they were trained on.

A model was trained on every subject of its dataset version that was not held out, listed or not. A subject's count is
therefore the version's model count minus the models that held it out, which avoids joining models to all subjects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.runs import explode_subject_lists, resolve_data_versions
from sensorframe.operators.skew import lookup_join, salted_join


def trace_model_lineage(
    versions: DataFrame, runs: DataFrame, commits: DataFrame
) -> DataFrame:
    """Add the ``data_version`` that each registered model version used, or the ``reason`` it cannot be traced."""
    list_validity = (
        explode_subject_lists(runs)
        .groupBy("run_id")
        .agg(F.every(F.isnotnull("subject_id")).alias("well_formed"))
    )
    resolved_runs = resolve_data_versions(runs, commits).join(list_validity, "run_id")
    reason = (
        F.when(F.isnull("run_id"), "no_run")
        .when(F.isnull("status"), "unknown_run")
        .when(F.col("status") != "ok", F.concat(F.lit("data_version_"), "status"))
        .when(~F.col("well_formed"), "malformed_lists")
    )
    joined = salted_join(
        versions,
        resolved_runs,
        ["run_id"],
        "left",
        spread_by=["model_name", "model_version"],
    )
    return joined.select(
        *versions.columns,
        F.col("resolved_version").alias("data_version"),
        reason.alias("reason"),
    )


def count_models_by_subject(
    lineage: DataFrame, runs: DataFrame, commits: DataFrame, examples: DataFrame
) -> DataFrame:
    """Count the models that used each subject of any committed version for training, testing, or both.

    ``lineage`` is the output of ``trace_model_lineage``. ``n_in_production`` counts the Production models trained on
    the subject, and ``has_left`` is true if the latest version no longer contains the subject.
    """
    n_models = F.col("n_models")
    n_production = F.col("n_live")
    split_name = F.col("split_name")
    run_counts = (
        lineage.where("reason IS NULL")
        .groupBy("run_id", "data_version")
        .agg(
            F.count("*").alias("n_models"),
            F.count_if(F.col("stage") == "Production").alias("n_live"),
        )
    )
    in_train = F.col("trains")
    in_test = F.col("tests")
    subject_counts = (
        explode_subject_lists(runs)
        .groupBy("run_id", "subject_id")
        .agg(
            F.some(split_name == "train").alias("trains"),
            F.some(split_name == "test").alias("tests"),
        )
        .join(run_counts, "run_id")
        .groupBy("data_version", "subject_id")
        .agg(
            F.sum(F.when(~in_train, n_models)).alias("held_out"),
            F.sum(F.when(~in_train, n_production)).alias("live_held_out"),
            F.sum(F.when(in_test, n_models)).alias("tested"),
            F.sum(F.when(in_train & in_test, n_models)).alias("leaked"),
        )
    )
    version_totals = run_counts.groupBy("data_version").agg(
        F.sum(n_models).alias("n_models"), F.sum(n_production).alias("n_live")
    )
    committed_totals = commits.select("data_version").join(
        version_totals, "data_version", "left"
    )
    version_subjects = examples.select("data_version", "subject_id").distinct()
    return (
        lookup_join(
            version_subjects,
            committed_totals,
            ["data_version"],
            spread_by=["subject_id"],
        )
        .join(subject_counts, ["data_version", "subject_id"], "left")
        .fillna(0)
        .withColumn(
            "is_latest",
            F.col("data_version") == commits.agg(F.max("data_version")).scalar(),
        )
        .groupBy("subject_id")
        .agg(
            F.sum(n_models - F.col("held_out")).alias("n_trained"),
            F.sum("tested").alias("n_tested"),
            F.sum("leaked").alias("n_leaked"),
            F.sum(n_production - F.col("live_held_out")).alias("n_in_production"),
            (~F.some("is_latest")).alias("has_left"),
        )
    )
