"""Tests that recording files ingested from a table or a root directory yield the signals written to them."""

import pyarrow as pa
import pytest

from sensorframe.errors import DataError
from sensorframe.plans import ingestion
from sensorframe.queries import files, jobs
from sensorframe.schemas import CLASSES, FUSED_SAMPLES_SCHEMA
from sensorframe.sources import decoding, input_store
from sensorframe.sources.input_store import open_input_store
from tests.support.odd_study import (
    BAD_FILES,
    FILE_RECORDINGS,
    expected_fused_samples,
    recording_files,
    make_subject_files,
)
from tests.support.tables import (
    append_rows,
    make_arrow_table,
    assert_same_table,
    make_file_rows,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture(scope="module")
def root_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("uploads") / "input store"
    write_files(root, recording_files())
    return str(root)


@pytest.fixture(params=["odd_dir", "root_dir"])
def location(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", [files.list_input_store, files.discover_subjects])
def test_directory_listing_matches_table_listing(spark, odd_dir, root_dir, query):
    assert_same_table(query(spark, root_dir), query(spark, odd_dir))


def test_validation_reports_status_for_every_file(spark, location):
    results = {
        path: result
        for path, *result in files.validate_recording_files(spark, location).collect()
    }
    assert len(results) == len(BAD_FILES) + 2 * len(FILE_RECORDINGS)
    invalid_files = {
        path: status for path, (status, *_) in results.items() if status != "ok"
    }
    assert invalid_files == {path: status for path, (status, _) in BAD_FILES.items()}
    assert results["S1/rest3_ppg.mat"] == ["unequal_length", 1200, 3]
    assert results["S3/step2_acc.mat"] == ["wrong_columns", 9, 5]
    assert results["S3/step1_acc.mat"] == ["no_matrix", None, None]
    assert results["S2/step1_acc.mat"] == ["ok", 0, 4]


def test_fuses_valid_recordings_and_quarantines_invalid_files(
    spark, location, tmp_path
):
    samples_df = ingestion.ingest_files(
        open_input_store(spark, location), str(tmp_path)
    )
    assert_same_table(
        samples_df, make_arrow_table(FUSED_SAMPLES_SCHEMA, expected_fused_samples())
    )
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "file_path", "reason"
    )
    assert dict(quarantined) == {
        path: status for path, (status, _) in BAD_FILES.items() if status != "stray"
    }


def test_quarantines_file_deleted_after_listing(spark, tmp_path):
    write_files(tmp_path / "root", make_file_rows(make_subject_files(0)))
    listing = open_input_store(spark, f"{tmp_path}/root")
    (tmp_path / "root/S1/step1_acc.mat").unlink()
    samples_df = ingestion.ingest_files(listing, str(tmp_path))
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "file_path", "reason"
    )
    assert quarantined == [
        ("S1/step1_acc.mat", "unavailable"),
        ("S1/step1_ppg.mat", "bad_partner"),
    ]
    assert collect_sorted_rows(samples_df.select("label").distinct()) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("query", "n_files"),
    [
        (files.decode_acc_files, 3),
        (files.ingest_recording_files, 6),
        (jobs.preprocess_recording_files, 6),
    ],
)
def test_each_file_is_decoded_once(spark, tmp_path, monkeypatch, query, n_files):
    append_rows(tmp_path, "recording_files", make_file_rows(make_subject_files(0)))
    append_rows(tmp_path, "subject_splits", [])
    n_decoded = spark.sparkContext.accumulator(0)
    read_matrix = decoding.read_matrix
    monkeypatch.setattr(
        decoding, "read_matrix", lambda *args: n_decoded.add(1) or read_matrix(*args)
    )
    query(spark, str(tmp_path)).collect()
    assert n_decoded.value == n_files


def test_expand_folders_lists_one_level_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(input_store, "ENTRIES_PER_BATCH", 4)
    write_files(
        tmp_path,
        make_file_rows(
            {f"S1/{name}": b"" for name in [*range(9), "deeper/a", "deeper/b"]}
        ),
    )
    folders = make_arrow_table(
        input_store._LISTING_SCHEMA, [{"file_path": "S1"}]
    ).to_batches()
    batches = list(input_store._expand_folders(folders, tmp_path.as_uri()))
    assert [len(batch) for batch in batches] == [4, 4, 2]
    assert [
        row["file_path"]
        for row in pa.Table.from_batches(batches).to_pylist()
        if row["is_folder"]
    ] == ["S1/deeper"]


def test_strict_ingestion_fails_before_writing_samples(spark, odd_dir, tmp_path):
    with pytest.raises(DataError, match="cannot be fused"):
        ingestion.ingest_files(
            open_input_store(spark, odd_dir), str(tmp_path), strict=True
        )
    assert not (tmp_path / "samples").exists()


@pytest.mark.parametrize(
    ("query", "channels", "lone_files"),
    [
        (
            files.decode_acc_files,
            slice(0, 3),
            {(0, "rest", 2): 1200, (0, "rest", 3): 1201},
        ),
        (
            files.decode_ppg_files,
            slice(3, 4),
            {(0, "rest", 3): 1200, (2, "rest", 1): 1200},
        ),
    ],
    ids=["acc", "ppg"],
)
def test_single_sensor_decoding_includes_unpaired_files(
    spark, odd_dir, query, channels, lone_files
):
    expected = [
        (s, CLASSES[label], r, i, 5 * i, *values[channels])
        for s, label, r, i, *values in expected_fused_samples()
    ]
    expected += [
        (*key, i, 1, *[1, 1, 1, 1][channels])
        for key, length in lone_files.items()
        for i in range(length)
    ]
    assert collect_sorted_rows(query(spark, odd_dir)) == sorted(expected)


def test_unreadable_files_are_reported_with_a_reason(spark, odd_dir, tmp_path):
    ingestion.decode_sensor_files(
        open_input_store(spark, odd_dir), "ppg", f"{tmp_path}/report"
    )
    report = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report"))
    assert report == [
        ("S3/squat1_ppg.mat", "corrupt"),
        ("S3/step1_ppg.mat", "wrong_columns"),
    ]


def test_ingests_exactly_the_study_files_that_pass_validation(spark, study_dir):
    listing_df = files.list_input_store(spark, study_dir)
    validation_df = files.validate_recording_files(spark, study_dir).join(
        listing_df, "file_path"
    )
    valid_files = collect_sorted_rows(
        validation_df.where("status = 'ok'"),
        "subject_id",
        "label",
        "record_id",
        "n_rows",
    )
    ingested_df = (
        files.ingest_recording_files(spark, study_dir)
        .groupBy("subject_id", "label", "record_id")
        .count()
    )
    assert valid_files and valid_files == sorted(collect_sorted_rows(ingested_df) * 2)
