"""Tests that outputs are written to the shared checkpoint directory and never overwrite existing data."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from sensorframe import session, storage
from sensorframe.errors import SettingsError


def test_checkpoints_and_temp_paths_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    storage.checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert Path(storage.generate_temp_path(spark, "output")).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_write_if_absent_is_atomic_and_does_not_overwrite(spark, tmp_path):
    path = f"{tmp_path}/table"
    with pytest.raises(Exception, match="stopped"):
        storage.write_if_absent(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id"),
            path,
        )
    assert not storage.exists(spark, path)
    assert [
        storage.write_if_absent(spark.range(n_rows), path).count() for n_rows in (3, 5)
    ] == [3, 3]


def test_write_note_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_note(spark, f"{tmp_path}/note", {"name": "é"})
    with pytest.raises(FileExistsError):
        storage.write_note(spark, f"{tmp_path}/note", {})
    assert storage.read_json(spark, f"{tmp_path}/note") == {"name": "é"}


def test_session_config_takes_precedence_over_defaults(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with session.temporary_settings(spark, session.get_unset_defaults(spark, defaults)):
        assert [spark.conf.get(name) for name in defaults] == ["8", "7"]
    assert [spark.conf.get(name) for name in defaults] == ["8", "0"]
