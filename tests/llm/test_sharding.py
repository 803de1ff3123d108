import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorframe.errors import SettingsError
from sensorframe.llm import queries
from sensorframe.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import load_rows, table

DOC_SIZES_SCHEMA = "doc_id bigint, size bigint"


def collect_shard_assignments(docs, n_shards):
    assignments = (
        assign_shards(docs, n_shards, F.col("size"))
        .select("shard", "slot", "doc_id")
        .collect()
    )
    return sorted(map(tuple, assignments))


def test_assigns_shard_by_midpoint_byte_offset(spark):
    docs = table(spark, [(1, 10), (2, 10), (3, 30), (4, 1), (5, 9)], DOC_SIZES_SCHEMA)
    assert collect_shard_assignments(docs, 3) == [
        (0, 0, 1),
        (0, 1, 2),
        (1, 0, 3),
        (2, 0, 4),
        (2, 1, 5),
    ]


def test_shard_assignments_match_sequential_reference(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    sizes = random.Random(1).choices([0, 1, 5, 80, 4000], [5, 30, 30, 30, 1], k=3000)
    expected, offset, rows_per_shard = [], 0, [0] * 7
    for doc_id, size in enumerate(sizes):
        shard = min(6, (2 * offset + size) * 7 // (2 * sum(sizes)))
        expected.append((shard, rows_per_shard[shard], doc_id))
        rows_per_shard[shard] += 1
        offset += size
    assert (
        collect_shard_assignments(table(spark, enumerate(sizes), DOC_SIZES_SCHEMA), 7)
        == expected
    )


def test_handles_nulls_duplicates_and_oversized_row(spark):
    docs = table(
        spark,
        [(None, 2), (1, None), (2, 2), (2, 2), (3, 1000), (4, -5)],
        DOC_SIZES_SCHEMA,
    )
    assert collect_shard_assignments(docs, 4) == [
        (0, 0, None),
        (0, 1, 1),
        (0, 2, 2),
        (0, 3, 2),
        (2, 0, 3),
        (3, 0, 4),
    ]
    assert collect_shard_assignments(
        table(spark, [(1, 0), (2, None)], DOC_SIZES_SCHEMA), 4
    ) == [(0, 0, 1), (0, 1, 2)]
    assert collect_shard_assignments(table(spark, [], DOC_SIZES_SCHEMA), 4) == []
    with pytest.raises(SettingsError):
        collect_shard_assignments(docs, 0)


def test_written_shards_preserve_extra_columns_and_row_order(spark, tmp_path):
    schema = f"{DOC_SIZES_SCHEMA}, weight string, part string, tie string, first_row string, shard string"
    docs = table(spark, [(n, 1, "w", "p", "t", "f", "old") for n in range(50)], schema)
    write_shards(assign_shards(docs, 2, F.col("size")), str(tmp_path / "shards"))
    files = sorted(Path(tmp_path, "shards", "shard=1").glob("*.parquet"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    extra_columns = {
        "size": 1,
        "weight": "w",
        "part": "p",
        "tie": "t",
        "first_row": "f",
    }
    assert written_rows == [
        {"doc_id": 25 + slot, "slot": slot} | extra_columns for slot in range(25)
    ]


def test_shard_documents_balances_shard_sizes(spark, study_dir):
    encoded_texts = {
        row["doc_id"]: row["text"].encode() for row in load_rows(study_dir, "documents")
    }
    actual = queries.shard_documents(spark, study_dir).collect()
    assert {row.doc_id: row.text_crc32 for row in actual} == {
        doc_id: zlib.crc32(text) for doc_id, text in encoded_texts.items()
    }
    shard_sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(40)
    ]
    assert max(abs(size - sum(shard_sizes) / 40) for size in shard_sizes) <= max(
        row.size for row in actual
    )
