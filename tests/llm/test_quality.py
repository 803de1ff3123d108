import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from sensorframe.llm import quality, queries
from tests.llm.corpus import TEXTS_SCHEMA, load_rows, generate_text, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_noisy_text(seed, n_noisy_words):
    """Generate a 40-word text with noise symbols appended to the first ``n_noisy_words`` words."""
    return " ".join(
        word + "###" * (i < n_noisy_words)
        for i, word in enumerate(generate_text(seed, 40).split())
    )


def test_ranker_trained_on_adjacent_quality_levels_ranks_unseen_texts(spark):
    docs = table(spark, [(n, generate_noisy_text(n, 10 * (n % 5))) for n in range(400)])
    pairs = [
        (n, (n + 1 + 5 * step) % 400)
        for n in range(400)
        for step in range(4)
        if n % 5 < 4
    ] + [(1, None), (0, 999)]
    ranker = quality.fit_ranker(
        docs, table(spark, pairs, "winner_id bigint, loser_id bigint")
    )
    unseen_docs = table(
        spark, [(n, generate_noisy_text(1000 + n, 10 * (n % 5))) for n in range(50)]
    )
    actual = ranker.rejecting(unseen_docs, 0.4).with_score(unseen_docs, 0.3).collect()
    assert [
        row.doc_id % 5 for row in sorted(actual, key=lambda row: -row.score)
    ] == sorted(n % 5 for n in range(50))
    assert all(row.kept == (row.doc_id % 5 < 3) == (row.score >= 0.3) for row in actual)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(n, generate_noisy_text(n, 40 * (n % 2))) for n in range(60)]
    rows += [
        rows[0],
        (None, rows[1][1]),
        (70, None),
        (71, ""),
        (72, generate_text(1, 300_000)),
    ]
    docs = table(
        spark,
        [(*row, "old", "q") for row in rows],
        f"{TEXTS_SCHEMA}, merit string, quality string",
    )
    labels = table(
        spark,
        [(n, 1 - n % 2) for n in range(60)]
        + [(1, 1), (2, None), (None, 0), (4, 7), (99, 0)],
        LABELS_SCHEMA,
    )
    actual = (
        quality.fit_to_labels(docs, labels, max_per_label=20).with_score(docs).collect()
    )
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(rows) and all(
        0 <= row.score <= 1 and row.quality == "q" for row in actual
    )
    assert [scores[n] >= 0.5 for n in range(60)] == [n % 2 == 0 for n in range(60)]
    assert scores[None] == scores[1] and scores[70] == scores[71]
    assert all(
        row.kept
        for row in quality.fit_to_labels(docs, labels.where("quality = 0"))
        .with_score(docs)
        .collect()
    )


def test_predicts_held_out_quality_without_label_leakage(spark, study_dir, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in load_rows(study_dir, "labels")}
    actual = sorted(queries.score_quality(spark, study_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    held_out = {
        row.doc_id: row.predicted
        for row in actual
        if row.held_out and row.doc_id in labels
    }
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, predicted in held_out.items()
            if labels[doc_id] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out)}
        for doc_id, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{study_dir}/documents.parquet", tmp_path)
    assert sorted(queries.score_quality(spark, str(tmp_path)).collect()) == actual
