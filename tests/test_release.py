"""Tests for the end-to-end training job, run logging and the model registry."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from sensorframe.errors import DataError, SettingsError, UnknownVersionError
from sensorframe.model.weights import load_network
from sensorframe.operators import metrics, model_checks, runs, splits
from sensorframe.operators.versions import DatasetVersion
from sensorframe.plans import releasing, run_settings, training, workflow
from sensorframe.queries import datasets, jobs, runs_sql
from sensorframe.schemas import CHANNELS, RUN_SETTING_DEFAULTS
from sensorframe.settings import DatasetSettings, TrainingSettings
from sensorframe.sources.tables import read_table
from sensorframe.sources.workspace import Workspace
from tests.support import odd_study
from tests.support.tables import (
    START,
    make_file_rows,
    make_dataframe,
    load_rows,
    collect_sorted_rows,
    run_sql,
)

ROWS = odd_study.make_short_examples(8)
SHORT_WINDOW_SETTINGS = DatasetSettings(window_size=12, overlap=6)
PASSING_SETTINGS = TrainingSettings(
    environment="Staging", accuracy_threshold=0, train_subjects=(2, 0)
).with_widths(4, 4, 4, 4)
REGISTERED_VERSIONS = [
    ("other", 9, "Staging", None),
    ("rnn-model", 1, "Production", None),
    ("rnn-model", 3, "Staging", None),
]


@pytest.fixture
def workspace(spark):
    return Workspace.fresh(
        spark,
        make_dataframe(
            spark, "model_versions", [(*entry, START) for entry in REGISTERED_VERSIONS]
        ),
    )


def make_dataset_version(spark, rows):
    return DatasetVersion(
        7, SHORT_WINDOW_SETTINGS, make_dataframe(spark, "dataset_examples", rows)
    )


def collect_registry_rows(workspace):
    return collect_sorted_rows(workspace.registry.read().drop("created_at"))


def get_logged_subject_ids(log, run_id, split_name):
    subjects_df = log.read("subjects").where(
        (F.col("run_id") == run_id) & (F.col("split_name") == split_name)
    )
    rows = sorted(subjects_df.select("split_pos", "subject_id").collect())
    assert [row.split_pos for row in rows] == list(range(len(rows)))
    return [row.subject_id for row in rows]


def stop(*_):
    raise InterruptedError


def test_passing_run_is_logged_and_promoted_once_after_interruption(
    spark, workspace, monkeypatch
):
    def run_job():
        return training.train_and_release(
            make_dataset_version(spark, ROWS),
            PASSING_SETTINGS,
            workspace,
            n_batches=2,
            run_key="night",
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(releasing, "register", stop)
        run_job()
    assert collect_registry_rows(workspace) == REGISTERED_VERSIONS
    with pytest.raises(SettingsError, match="was started with"):
        training.train_and_release(
            replace(make_dataset_version(spark, ROWS), number=8),
            PASSING_SETTINGS,
            workspace,
            run_key="night",
        )
    monkeypatch.setattr(training, "train", stop)
    run_job()
    run, log = run_job(), workspace.log

    summary = run.summary.first()
    assert summary[:5] == (7, 60, 12, 24, 0) and summary[-4:] == (
        True,
        True,
        4,
        "Staging",
    )
    updated_versions = [
        ("rnn-model", 3, "Archived", None),
        ("rnn-model", 4, "Staging", run.run_id),
    ]
    assert (
        collect_registry_rows(workspace) == REGISTERED_VERSIONS[:2] + updated_versions
    )
    params = collect_sorted_rows(
        log.read("params").where("experiment = 'Staging'"), "param_name", "param_value"
    )
    assert [name for name, _ in params] == sorted(
        [*RUN_SETTING_DEFAULTS, "model_name", "seed", "n_batches"]
    )
    assert {
        ("data_version", "7"),
        ("window_size", "12"),
        ("train_subjects", "table:subjects"),
    } < set(params)
    assert get_logged_subject_ids(log, run.run_id, "train") == [2, 0, 1, 3, 7]
    assert collect_sorted_rows(log.read("metrics").drop("run_id")) == sorted(
        (name, summary[name]) for name in metrics.METRICS
    )
    outcomes = collect_sorted_rows(log.read("checks"), "check_name", "outcome")
    assert outcomes == [(name, "Passed") for name in sorted(odd_study.CHECKS)]

    artifact_paths = (
        log.artifact_path(run.run_id, name)
        for name in ("predictions", "signature", "input_example")
    )
    predictions_df, signature_df, input_example_df = map(
        spark.read.parquet, artifact_paths
    )
    assert predictions_df.where("prediction = label").count() / 24 == summary.accuracy
    assert collect_sorted_rows(signature_df, "direction", "max_length") == [
        ("input", 12)
    ] * 4 + [("output", 3)]
    assert collect_sorted_rows(input_example_df) == [
        tuple(ROWS[24][name] for name in CHANNELS)
    ]
    released_model = workspace.released_model("rnn-model", "Staging")
    assert (
        released_model.version == 4
        and (
            released_model.network["lstm1.kernel"] == run.network["lstm1.kernel"]
        ).all()
    )


@pytest.mark.parametrize(
    ("extra_rows", "threshold", "reason"),
    [
        ([{**ROWS[0], "example_id": -1, "ppg": []}], 0, "checks_not_passed"),
        ([], 1.1, "accuracy_below_threshold"),
    ],
    ids=["misshapen example", "low accuracy"],
)
def test_failing_run_does_not_modify_registry(
    spark, workspace, extra_rows, threshold, reason
):
    settings = replace(PASSING_SETTINGS, accuracy_threshold=threshold)
    run = training.train_and_release(
        make_dataset_version(spark, ROWS + extra_rows), settings, workspace, n_batches=1
    )
    assert collect_sorted_rows(
        run.summary, "n_dropped", "registered", "model_version"
    ) == [(len(extra_rows), False, None)]
    assert collect_sorted_rows(workspace.log.read("refusals"), "reason") == [(reason,)]
    assert collect_registry_rows(workspace) == REGISTERED_VERSIONS


def test_sweep_logs_every_trial_and_saves_selected_network(spark, workspace):
    splits_df = splits.splits_from_lists(spark, [0], [1], [2])
    log = workspace.log
    candidates = [PASSING_SETTINGS, PASSING_SETTINGS.with_widths(2, 3, 2, 3)]
    trials = training.sweep_and_log(
        make_dataset_version(spark, ROWS), candidates, splits_df, log
    ).collect()

    assert [(trial.n_train, trial.n_validation) for trial in trials] == [(72, 12)] * 2
    for table, n_rows in [("params", 19), ("metrics", 2)]:
        assert collect_sorted_rows(log.read(table).groupBy("run_id").count()) == sorted(
            (t.run_id, n_rows) for t in trials
        )
    (selected_trial,) = [trial for trial in trials if trial.chosen]
    assert (
        load_network(
            spark, log.artifact_path(selected_trial.run_id, "weights")
        ).n_weights
        == selected_trial.n_weights
    )
    assert [get_logged_subject_ids(log, trial.run_id, "train") for trial in trials] == [
        [0, 3, 4, 5, 6, 7]
    ] * 2


@pytest.mark.parametrize("n_subjects", [10, 5000])
def test_logged_subject_lists_round_trip_without_truncation(
    spark, workspace, n_subjects
):
    examples_df = spark.range(-2, n_subjects).selectExpr(
        "id AS example_id", "id AS subject_id"
    )
    train_ids = list(range(n_subjects - 1, 2, -1))
    assigned_df = splits.with_split(
        examples_df, splits.splits_from_lists(spark, train_ids, [], [1, 99_999, -2])
    )
    settings = run_settings.resolve_settings_for_dataset(
        PASSING_SETTINGS, make_dataset_version(spark, [])
    )
    options = run_settings.RunOptions("m", 5, 2)
    run_settings.log_settings({1: settings}, options, assigned_df, workspace.log)

    assert workspace.log.read("params").where("length(param_value) > 20").isEmpty()
    assert get_logged_subject_ids(workspace.log, 1, "train") == [*train_ids, -1, 0, 2]
    assert (
        get_logged_subject_ids(workspace.log, 1, "validation"),
        get_logged_subject_ids(workspace.log, 1, "test"),
    ) == ([], [1, -2])
    logged = run_settings.read_settings(workspace.log, 1)
    assert (replace(logged.settings, train_subjects=(2, 0)), logged.options) == (
        settings,
        options,
    )
    assert collect_sorted_rows(logged.subject_splits) == collect_sorted_rows(
        splits.splits_from_lists(spark, [*train_ids, -1, 0, 2], [], [1, -2])
    )


def test_reads_string_encoded_and_empty_subject_lists_from_same_log(spark, workspace):
    legacy_params = RUN_SETTING_DEFAULTS | {
        "model_name": "m",
        "seed": "5",
        "n_batches": "2",
    }
    run_df = (
        spark.range(1)
        .toDF("run_id")
        .withColumns({name: F.lit(value) for name, value in legacy_params.items()})
    )
    workspace.log.log_params(
        run_df.withColumn("data_version", F.lit("7")),
        ["model_name", "seed", "n_batches"],
    )
    no_subjects_df = splits.splits_from_lists(spark, [], [], [])
    settings = run_settings.resolve_settings_for_dataset(
        PASSING_SETTINGS, make_dataset_version(spark, [])
    )
    run_settings.log_settings(
        {1: settings}, run_settings.RunOptions("m", 5, 2), no_subjects_df, workspace.log
    )

    legacy_splits_df, empty_splits_df = (
        run_settings.read_settings(workspace.log, run_id).subject_splits
        for run_id in (0, 1)
    )
    assert collect_sorted_rows(legacy_splits_df) == collect_sorted_rows(
        splits.splits_from_lists(spark, [0, 1, 2, 3], [4], [5, 6])
    )
    assert collect_sorted_rows(empty_splits_df) == []


@pytest.mark.parametrize(
    "wrong",
    [{"window_size": 1200}, {"overlap": 99}, {"classes": ("rest", "step", "squat")}],
    ids=str,
)
def test_rejects_dataset_settings_mismatch_before_logging(spark, workspace, wrong):
    with pytest.raises(SettingsError, match="the dataset was made with"):
        training.train_and_release(
            make_dataset_version(spark, ROWS),
            replace(PASSING_SETTINGS, **wrong),
            workspace,
        )
    assert not Path(workspace.log.root).exists()


def test_reproduces_logged_run_excluding_new_subjects(spark, workspace):
    run = training.train_and_release(
        make_dataset_version(spark, ROWS),
        PASSING_SETTINGS,
        workspace,
        seed=11,
        n_batches=2,
    )
    extended_rows = ROWS + [
        {**row, "subject_id": 50, "example_id": -1 - i}
        for i, row in enumerate(ROWS[:12])
    ]
    rerun = training.reproduce_run(
        run.run_id, workspace, {7: make_dataset_version(spark, extended_rows)}.get
    )
    assert rerun.run_id != run.run_id and collect_sorted_rows(
        rerun.summary, "n_train", "model_version"
    ) == [(60, 5)]
    assert all(
        rerun.network[name] == pytest.approx(tensor, abs=1e-6)
        for name, tensor in run.network.tensors.items()
    )
    with pytest.raises(UnknownVersionError):
        training.reproduce_run(12345, workspace)


def test_quality_gate_rejects_wrong_prediction_shape(spark, workspace, monkeypatch):
    original_predict = model_checks.predict_with_each
    monkeypatch.setattr(
        model_checks,
        "predict_with_each",
        lambda *args: original_predict(*args).withColumn(
            "logits", F.slice("logits", 1, 2)
        ),
    )
    run = training.train_and_release(
        make_dataset_version(spark, ROWS), PASSING_SETTINGS, workspace, n_batches=1
    )
    assert collect_sorted_rows(
        workspace.log.read("checks").where("outcome = 'Failed'"), "check_name"
    ) == [("test_prediction_shape",)]
    assert collect_sorted_rows(run.summary, "checks_passed", "registered") == [
        (False, False)
    ]


@pytest.mark.parametrize(
    ("model_name", "message"),
    [("absent", "no registered version"), ("other", "not trained")],
)
def test_loading_model_not_trained_in_workspace_raises(workspace, model_name, message):
    with pytest.raises(UnknownVersionError, match=message):
        workspace.released_model(model_name)


def test_rejects_unknown_versions_and_subjects_before_training(
    spark, odd_dir, workspace
):
    with pytest.raises(UnknownVersionError):
        jobs.train_and_release(spark, odd_dir, TrainingSettings(data_version=11))
    with pytest.raises(DataError, match="unknown_subject"):
        training.train_and_release(
            make_dataset_version(spark, ROWS),
            replace(PASSING_SETTINGS, test_subjects=(99,)),
            workspace,
        )


@pytest.mark.parametrize(
    "setting",
    [
        {"epochs": 0},
        {"learning_rate": 0},
        {"dropout_rate": 1},
        {"environment": "prod"},
        {"num_cell_lstm2": 0},
    ],
    ids=str,
)
def test_rejects_invalid_training_settings(setting):
    with pytest.raises(ValueError, match="must"):
        TrainingSettings(**setting)


def test_default_training_job_releases_model_from_study_tables(spark, large_study_dir):
    (summary,) = jobs.train_and_release(spark, large_study_dir).collect()
    versions = load_rows(large_study_dir, "dataset_examples")[
        "data_version"
    ].to_pylist()
    assert sum(summary[1:5]) == versions.count(summary.data_version)
    assert summary.n_test >= 100 and summary.weighted_recall == summary.accuracy >= 0.5
    assert (summary.checks_passed, summary.registered, summary.stage) == (
        True,
        True,
        "Staging",
    )


def test_workflow_registers_model_from_study_files(spark, large_study_dir):
    test_summary = (
        jobs.files_to_registered_model(spark, large_study_dir)
        .where("split_name = 'test'")
        .first()
    )
    assert (
        test_summary.n_usable >= 100
        and test_summary.accuracy >= 0.5
        and (test_summary.registered, test_summary.model_version) == (True, 1)
    )


def test_reproduces_study_run_for_every_logged_subject(spark, study_dir):
    report_df = jobs.reproduce_training_run(spark, study_dir)
    columns = ("subject_id", "split_name", "split_pos")
    rows = report_df.collect()
    assert sorted(row[:3] for row in rows) == collect_sorted_rows(
        datasets.assign_subject_splits(spark, study_dir), *columns
    )
    assert report_df.columns[3:] == [
        "data_version",
        "n_usable",
        "accuracy",
        "loss",
        "rerun_loss",
    ]
    assert all(
        row.rerun_loss == pytest.approx(row.loss, abs=1e-4) for row in rows
    ) and any(row.loss for row in rows)


def test_workflow_reports_every_split(spark, odd_dir):
    report_df = jobs.files_to_registered_model(spark, odd_dir)
    assert collect_sorted_rows(report_df, "split_name", "n_subjects", "n_examples") == [
        ("test", 1, 4 + 1),
        ("train", 3, (17 + 2 * 8 + 17) + (3 + 3) + 1),
        ("validation", 1, 1),
    ]
    meets_threshold = report_df.where("split_name = 'test'").first().accuracy >= 0.3
    expected = (True, 1, "None") if meets_threshold else (False, None, None)
    assert (
        collect_sorted_rows(report_df, "registered", "model_version", "stage")
        == [expected] * 3
    )


def test_restarted_workflow_skips_completed_preprocessing(
    spark, workspace, monkeypatch
):
    files_df = make_dataframe(
        spark,
        "recording_files",
        make_file_rows(
            odd_study.make_subject_files(0) | odd_study.make_subject_files(1)
        ),
    )
    args = (
        files_df,
        splits.splits_from_lists(spark, [0], [], [1]),
        workspace,
        SHORT_WINDOW_SETTINGS,
        PASSING_SETTINGS,
        "night",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workflow, "train_and_release", lambda *_, **__: stop())
        workflow.run_workflow(*args)
    monkeypatch.setattr(workflow, "preprocess_files", stop)
    run = workflow.run_workflow(*args, n_batches=1)
    assert collect_sorted_rows(
        run.summary, "data_version", "n_train", "n_test", "model_version"
    ) == [(0, 27, 27, 4)]


def test_bulk_release_matches_sequential_release(spark, odd_dir):
    expected = [
        list(row.values())[:4]
        for row in load_rows(odd_dir, "model_versions").to_pylist()
    ]
    pending_run_ids = {
        row["run_id"]
        for row in run_sql(odd_dir, runs_sql.QUALITY_GATE).to_pylist()
        if row["passed"]
    }
    pending_run_ids -= {run_id for *_, run_id in expected}
    for run in sorted(
        load_rows(odd_dir, "training_runs").to_pylist(),
        key=lambda r: (r["started_at"], r["run_id"]),
    ):
        if run["run_id"] in pending_run_ids:
            model_entries = [
                entry for entry in expected if entry[0] == run["model_name"]
            ]
            stage = (
                run["environment"]
                if run["environment"] in ("Staging", "Production")
                else "None"
            )
            for entry in model_entries:
                entry[2] = "Archived" if entry[2] == stage != "None" else entry[2]
            expected.append(
                [
                    run["model_name"],
                    max((entry[1] for entry in model_entries), default=0) + 1,
                    stage,
                    run["run_id"],
                ]
            )

    table_names = ("training_runs", "run_predictions", "run_checks", "model_versions")
    runs_df, predictions_df, checks_df, versions_df = (
        read_table(spark, odd_dir, name) for name in table_names
    )
    workspace = Workspace.fresh(spark, versions_df)
    for n_new in (len(pending_run_ids), 0):
        released_df = releasing.release_runs(
            runs_df, metrics.compute_run_accuracy(predictions_df), checks_df, workspace
        )
        assert released_df.where("is_new").count() == n_new
        assert collect_registry_rows(workspace) == sorted(map(tuple, expected))
    rejected_runs = collect_sorted_rows(workspace.log.read("refusals"), "run_id")
    assert (
        len(pending_run_ids) > 10 and len(rejected_runs) == len(set(rejected_runs)) > 10
    )


def test_promotion_depends_on_environment_and_is_idempotent(workspace):
    releasing.promote(workspace, "Development")
    assert collect_registry_rows(workspace) == REGISTERED_VERSIONS
    for _ in range(2):
        releasing.promote(workspace, "Production")
        assert [entry[2] for entry in collect_registry_rows(workspace)] == [
            "Production",
            "Archived",
            "Production",
        ]


def test_run_logging_is_idempotent(spark, odd_dir, workspace):
    runs_df = runs.with_defaults(read_table(spark, odd_dir, "training_runs"))
    for batch_df in (runs_df.where("run_id < 0"), runs_df):
        params_df = workspace.log.log_params(batch_df)
        metrics_df = workspace.log.log_metrics(
            batch_df.select("run_id", F.lit(None).cast("double").alias("accuracy"))
        )
    assert params_df.count() == 16 * metrics_df.count() == 16 * runs_df.count()


def test_classification_metrics_match_mllib(spark):
    labels = [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]
    predictions = [0, 0, 0, 1, 1, 1, 0, 0, 1, 1]
    predictions_df = make_dataframe(
        spark, "label int, prediction int", zip(labels, predictions)
    )
    mllib_input_df = predictions_df.select(
        *(F.col(name).cast("double") for name in predictions_df.columns)
    )
    metric_names = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(mllib_input_df)
        for name in metric_names
    ]
    actual = (
        metrics.compute_classification_metrics(predictions_df)
        .select(*metrics.METRICS)
        .first()
    )
    assert list(actual) == pytest.approx(expected) == [0.5, 0.36, 0.5, 5 / 12]
