"""The model quality gate and model registry updates, implemented as DataFrame transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.parsing import parse_number
from sensorframe.operators.model_checks import CHECK_NAMES
from sensorframe.operators.ordering import with_row_number
from sensorframe.operators.runs import with_defaults
from sensorframe.operators.skew import lookup_join, salted_join, with_group_totals
from sensorframe.settings import check_environment

# These environments map to a stage of the same name. Runs in other environments cause no stage transition.
LIVE_STAGES = ("Staging", "Production")
NO_STAGE = "None"
ARCHIVED = "Archived"


def apply_quality_gate(
    runs: DataFrame, accuracies: DataFrame, checks: DataFrame
) -> DataFrame:
    """Add ``accuracy``, ``threshold``, ``checks_passed`` and the overall ``passed`` flag to each run.

    All five checks must be logged and none may ever have failed. A null accuracy or threshold fails the gate.
    """
    all_logged = F.count_distinct("check_name") >= len(CHECK_NAMES)
    all_passed = F.every(F.col("outcome").eqNullSafe("Passed"))
    check_results = checks.groupBy("run_id").agg(
        (all_logged & all_passed).alias("checks_passed")
    )
    return (
        with_defaults(runs)
        .join(accuracies, "run_id", "left")
        .join(check_results, "run_id", "left")
        .withColumn("threshold", parse_number(F.col("accuracy_threshold")))
        .withColumn(
            "passed", F.col("checks_passed") & (F.col("accuracy") >= F.col("threshold"))
        )
        .fillna(False, ["checks_passed", "passed"])
    )


def get_rejected_runs(gated: DataFrame) -> DataFrame:
    """Return the runs that failed ``apply_quality_gate``, each with the first ``reason`` that applies."""
    reason = (
        F.when(~F.col("checks_passed"), "checks_not_passed")
        .when(F.isnull("threshold"), "malformed_threshold")
        .when(F.isnull("accuracy"), "nothing_scored")
        .otherwise("accuracy_below_threshold")
    )
    return gated.where("NOT passed").select(
        "run_id", "model_name", "accuracy", "threshold", reason.alias("reason")
    )


def get_unregistered_runs(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the runs that have no registered model version."""
    return runs.join(versions.select("run_id").distinct(), "run_id", "left_anti")


def with_release_order(runs: DataFrame) -> DataFrame:
    """Add ``turn``, a zero-based row number per model, ordered by run start time."""
    return with_row_number(runs, "turn", ["started_at", "run_id"], ["model_name"])


def register_runs(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the registry with a new version for each run, flagged by ``is_new``.

    Equivalent to releasing the runs sequentially in ``turn`` order: each becomes its model's next version and,
    in a live environment, moves to that stage and archives the versions already in it. Only a model's last
    release to a stage remains there, so no loop is needed.
    """
    environment = F.col("environment")
    stage = F.col("stage")
    release_order = F.col("turn")
    new_versions = runs.select(
        "model_name",
        "run_id",
        (release_order + 1).alias("turn"),
        F.when(environment.isin(*LIVE_STAGES), environment)
        .otherwise(NO_STAGE)
        .alias("stage"),
        F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).alias("created_at"),
    )
    is_new = release_order > 0
    last_release_per_stage = [
        F.max(F.when(stage == name, release_order)) for name in LIVE_STAGES
    ]
    entries = with_group_totals(
        versions.withColumn("turn", F.lit(0)).unionByName(
            new_versions, allowMissingColumns=True
        ),
        ["model_name"],
        F.zeroifnull(F.max("model_version")).alias("newest"),
        F.map_from_arrays(
            F.lit(list(LIVE_STAGES)), F.array(*last_release_per_stage)
        ).alias("last_turns"),
        spread_by=["model_version", "turn"],
    )
    return entries.select(
        "model_name",
        F.when(is_new, F.col("newest") + release_order)
        .otherwise(F.col("model_version"))
        .alias("model_version"),
        F.when(release_order < F.try_element_at("last_turns", stage), ARCHIVED)
        .otherwise(stage)
        .alias("stage"),
        "run_id",
        "created_at",
        is_new.alias("is_new"),
    )


def promote_latest(versions: DataFrame, environment: str) -> DataFrame:
    """Promote each model's latest version to the environment's stage and archive other versions in that stage."""
    check_environment(environment)
    if environment not in LIVE_STAGES:
        return versions
    stage = (
        F.when(F.col("model_version") == F.col("newest"), environment)
        .when(F.col("stage") == environment, ARCHIVED)
        .otherwise(F.col("stage"))
    )
    latest_version = F.max("model_version").alias("newest")
    entries = with_group_totals(
        versions, ["model_name"], latest_version, spread_by=["model_version"]
    )
    return entries.withColumn("stage", stage).select(*versions.columns)


def audit_registry(versions: DataFrame, gated: DataFrame) -> DataFrame:
    """Return one row per registered version and ``problem`` that a gated release would have prevented.

    - ``unknown_run``: its run is not in the output of ``apply_quality_gate``.
    - ``failed_gate``: its run fails the quality gate.
    - ``repeated_run``: its run already has an earlier version.
    - ``not_archived``: a newer version of the model is in the same live stage.
    """
    entry = F.struct("created_at", "model_name", "model_version")
    spread_by = ["model_name", "model_version"]
    first_entries = versions.groupBy("run_id").agg(F.min(entry).alias("first_entry"))
    runs = gated.select("run_id", "passed").join(first_entries, "run_id", "right")
    latest_in_stage = F.max("model_version").alias("holder")
    entries = with_group_totals(
        versions, ["model_name", "stage"], latest_in_stage, spread_by=spread_by
    )
    problem_flags = [
        F.isnull("passed").alias("unknown_run"),
        (~F.col("passed")).alias("failed_gate"),
        (entry > F.col("first_entry")).alias("repeated_run"),
        (
            F.col("stage").isin(*LIVE_STAGES)
            & (F.col("model_version") < F.col("holder"))
        ).alias("not_archived"),
    ]
    return (
        salted_join(entries, runs, ["run_id"], "left", spread_by=spread_by)
        .unpivot(
            ["model_name", "model_version", "stage", "run_id"],
            problem_flags,
            "problem",
            "applies",
        )
        .where("applies")
        .drop("applies")
    )


def compare_latest_with_production(
    versions: DataFrame, accuracies: DataFrame
) -> DataFrame:
    """Compare the accuracy of each model's latest and production versions, and flag regressions."""
    entry = F.struct(F.col("model_version").alias("version"), "stage", "run_id")
    roles = ["latest", "production"]
    candidates = (
        versions.groupBy("model_name")
        .agg(
            F.max(entry).alias("latest"),
            F.max(F.when(F.col("stage") == "Production", entry)).alias("production"),
        )
        .unpivot("model_name", roles, "role", "entry")
        .select("model_name", "role", "entry.*")
    )
    return (
        lookup_join(
            candidates, accuracies, ["run_id"], "left", spread_by=["model_name"]
        )
        .groupBy("model_name")
        .pivot("role", roles)
        .agg(*(F.max(name).alias(name) for name in ("version", "stage", "accuracy")))
        .select(
            "model_name",
            "latest_version",
            "latest_stage",
            "production_version",
            *(f"{r}_accuracy" for r in roles),
        )
        .withColumn(
            "latest_is_worse", F.col("latest_accuracy") < F.col("production_accuracy")
        )
    )
