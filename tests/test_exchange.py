"""Tests for importing and exporting a dataset as a wide table and its subject index."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorframe.errors import DataError, SettingsError
from sensorframe.operators.versions import DatasetVersion
from sensorframe.plans import exchange
from sensorframe.settings import DatasetSettings
from sensorframe.sources.dataset_store import SUBJECT_INDEX
from tests.support.tables import make_dataframe, collect_sorted_rows

WIDE_EXAMPLE = {
    "0": [[float(row), 0.0, 0.0, 1.0] for row in range(3)],
    "1": [[9.0] * 4] * 3,
    "target": [0.0, None, 1.0],
}


def write_dataset_and_index(output_dir, wide_data, index_data):
    pq.write_table(pa.table(wide_data), output_dir / exchange.WIDE)
    if index_data is not None:
        pq.write_table(pa.table(index_data), output_dir / exchange.INDEX)
    return str(output_dir)


def test_import_uses_row_order_when_key_columns_are_missing(workspace, tmp_path):
    store = workspace.datasets
    exchange.import_table_pair(
        write_dataset_and_index(tmp_path, WIDE_EXAMPLE, {"subjects_index": [1, 0, 2]}),
        store,
        1,
        ["a", "b"],
    )
    assert store.open().settings == DatasetSettings(2, 1, ("a", "b"))
    assert collect_sorted_rows(
        store.open().examples, "example_id", "subject_id", "label", "acc_x"
    ) == [
        (0, 0, 0, [0, 9]),
        (1, 2, None, [1, 9]),
        (2, 2, 1, [2, 9]),
    ]
    assert collect_sorted_rows(store.read(SUBJECT_INDEX)) == [(0, 1), (1, 0), (2, 2)]


@pytest.mark.parametrize(
    ("row_numbers", "counts"),
    [([0, 1, 2], None), ([0, 1, 2], [1, 1]), ([0, 1, 2], [4, -1]), ([0, 2, 2], [1, 2])],
)
def test_import_rejects_inconsistent_tables_without_publishing(
    workspace, tmp_path, row_numbers, counts
):
    input_dir = write_dataset_and_index(
        tmp_path,
        WIDE_EXAMPLE | {"row_no": row_numbers},
        counts and {"subject_id": [5, 8], "subjects_index": counts},
    )
    with pytest.raises(DataError):
        exchange.import_table_pair(input_dir, workspace.datasets, 1, ["a", "b"])
    assert workspace.datasets.versions() == []


def test_export_reports_excluded_rows_and_rejects_version_mismatch(spark, tmp_path):
    complete = [[1.0, math.inf]] * 4
    truncated = [[1.0]] * 4
    rows = [
        (3, 1, 8, 0, *complete),
        (2, 1, 8, 1, *truncated),
        (9, 1, 5, 2, *complete),
        (1, 1, 8, None, *complete),
    ]
    examples_df = make_dataframe(spark, "dataset_examples", rows)
    settings = DatasetSettings(2, 1)
    assert collect_sorted_rows(
        exchange.export_table_pair(
            DatasetVersion(1, settings, examples_df), str(tmp_path), "sent"
        )
    ) == [(5, 1), (8, 2)]
    assert collect_sorted_rows(
        spark.table("sent_dataset"), "row_no", "target", "1"
    ) == [(row_no, target, [None] * 4) for row_no, target in enumerate([2, None, 0])]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{exchange.LEFT_OUT}")
    ) == [(2, 8)]
    with pytest.raises(SettingsError, match="another version"):
        exchange.export_table_pair(
            DatasetVersion(2, settings, examples_df), str(tmp_path), "sent"
        )
