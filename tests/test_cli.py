"""Tests for the CLI, from ingesting uploaded files to scoring with the released model."""

from dataclasses import fields

import pytest

from sensorframe import cli
from sensorframe.schemas import CHANNELS, RUN_SETTING_DEFAULTS
from sensorframe.settings import DatasetSettings, TrainingSettings
from sensorframe.sources.workspace import Workspace
from tests.support import odd_study
from tests.support.tables import collect_sorted_rows


def test_train_command_accepts_all_training_settings():
    options = vars(cli.build_parser().parse_args(["train", "--workspace", "anywhere"]))
    assert (
        {setting.name for setting in fields(TrainingSettings)}
        == set(RUN_SETTING_DEFAULTS)
        < set(options)
    )


def test_end_to_end_from_uploads_to_predictions(spark, tmp_path):
    def upload(subject_id):
        (tmp_path / f"uploads/S{subject_id + 1}").mkdir(parents=True)
        for path, content in odd_study.make_subject_files(subject_id).items():
            (tmp_path / "uploads" / path).write_bytes(content)

    def run_cli(command):
        cli.main(command.split())

    input_arg = f"--input {tmp_path}/uploads"
    workspace_arg = f"--workspace {tmp_path}/project"
    dataset_args = "--window-size 20 --overlap 10 --classes step-rest"
    split_args = "--train-subjects 0 --validation-subjects 1 --test-subjects 2"
    training_args = "--num-cell-lstm2 3 --batches-per-epoch 1 --accuracy-threshold 0"
    for subject_id in range(3):
        upload(subject_id)
    run_cli(
        f"workflow {input_arg} {workspace_arg} {dataset_args} {split_args} {training_args} --environment Staging"
    )
    upload(3)
    run_cli(f"merge {input_arg} {workspace_arg} {split_args} --since 2000-01-01")
    run_cli(f"train {workspace_arg} {split_args} {training_args}")
    run_cli(f"promote {workspace_arg} --environment Production")
    run_cli(f"export {workspace_arg} --data-version 0 --output {tmp_path}/wide")
    target_args = f"--workspace {tmp_path}/copy --table-name copied"
    run_cli(
        f"import --input {tmp_path}/wide {target_args} --overlap 10 --classes step-rest"
    )
    run_cli(
        f"score {input_arg} {workspace_arg} --stage Staging --output {tmp_path}/predictions"
    )

    workspace = Workspace(spark, f"{tmp_path}/project")
    assert workspace.datasets.open().settings == DatasetSettings(
        20, 10, ("step", "rest")
    )
    assert collect_sorted_rows(
        workspace.datasets.history(), "data_version", "n_rows"
    ) == [(0, 30), (1, 40)]
    table_names = ("dataset", "subjects_index", "wide_dataset", "wide_subjects_index")
    assert [spark.table(f"ppg_acc_{name}").count() for name in table_names] == [
        40,
        4,
        30,
        3,
    ]
    exported = workspace.datasets.open(0)
    imported = Workspace(spark, f"{tmp_path}/copy").datasets.open()
    data_cols = ("subject_id", "label", *CHANNELS)
    assert imported.settings == exported.settings
    assert collect_sorted_rows(imported.examples, *data_cols) == collect_sorted_rows(
        exported.examples, *data_cols
    )
    assert collect_sorted_rows(workspace.registry.read(), "model_version", "stage") == [
        (1, "Staging"),
        (2, "Production"),
    ]
    assert workspace.released_model("rnn-model").network[
        "lstm2.recurrent_kernel"
    ].shape == (3, 12)
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions")
    assert collect_sorted_rows(
        predictions_df.dropna().groupBy("model_version").count()
    ) == [(1, 40)]


def test_rejects_overlap_equal_to_window_size(spark, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="overlap"):
        cli.main(
            f"preprocess --source feeds --input {odd_dir} --workspace {tmp_path} --overlap 1200".split()
        )


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("list --input {tables}", "sensor"),
        ("ingest --input {tables} --output {output}", "sample_idx"),
        (
            "preprocess --input {tables} --workspace {output} --subject-splits {tables}/subject_splits.parquet",
            "n_rows",
        ),
        ("score --input {tables} --source feeds --output {output}", "model_version"),
        ("release --input {tables} --workspace {output}", "is_new"),
        ("history --workspace {output}", "n_rows"),
        (
            "stream stream_run_accuracy --input {tables} --output {output}",
            "below_threshold",
        ),
        ("query count_recordings --input {tables} --output {output}", "n_unpaired"),
    ],
    ids=lambda text: text.split()[0],
)
def test_command_prints_result(spark, odd_dir, tmp_path, capsys, command, column):
    cli.main(command.format(tables=odd_dir, output=tmp_path / "output").split())
    assert column in capsys.readouterr().out
