from collections import Counter

import pytest

import corpus_pipeline
from sensorframe.errors import SettingsError
from sensorframe.llm import queries
from tests.llm.corpus import DOCUMENTS_SCHEMA, VECTORS_SCHEMA, generate_text, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def write_tables(spark, data_dir, **tables):
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=([], DOCUMENTS_SCHEMA),
        labels=([], LABELS_SCHEMA),
        embeddings=([], VECTORS_SCHEMA),
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    texts = {
        n: f"{generate_text(n, 60)}.\n{generate_text(-n - 1, 60, 'abcdefg')}."
        for n in range(60)
    }
    # Add noisy texts for the quality filter to drop.
    texts |= {
        n: generate_text(n, 60).upper().replace(" ", "!! ") for n in range(60, 90)
    }
    texts |= {
        90: texts[0],
        91: f"{generate_text(91, 60)}.\n{texts[1].splitlines()[1]}",
        92: texts[2].replace(".", " end."),
    }
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], len(text), "k", "s")
        for n, text in texts.items()
    ]
    labels = [(n, int(n < 60)) for n in range(90)]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=(rows, f"{DOCUMENTS_SCHEMA}, kept string, score string"),
        labels=(labels, LABELS_SCHEMA),
    )

    tokenized_rows = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
    filtered_df, line_deduped_df, near_deduped_df, mixed_df = (
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert all(
        df.dtypes == input_df.dtypes
        for df in (filtered_df, line_deduped_df, near_deduped_df, mixed_df)
    )
    assert {row.doc_id for row in filtered_df.collect()} == {*range(60), 90, 91, 92}
    expected_texts = {n: texts[n] for n in [*range(60), 92]} | {
        91: f"{generate_text(91, 60)}."
    }
    assert {
        row.doc_id: (row.text, row.n_chars) for row in line_deduped_df.collect()
    } == {n: (text, len(text)) for n, text in expected_texts.items()}
    assert {row.doc_id for row in near_deduped_df.collect()} == {*range(60), 91}
    assert Counter(row.source for row in mixed_df.collect()) == pytest.approx(
        {"a": 42, "b": 33, None: 17}, abs=1
    )
    assert Counter(row.doc_id for row in tokenized_rows) == Counter(
        row.doc_id for row in mixed_df.collect()
    )
    assert all(
        len(row.token_ids) == row.n_tokens > 60 and (row.kept, row.score) == ("k", "s")
        for row in tokenized_rows
    )


def test_preserves_null_empty_and_duplicate_rows_and_restart_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        (None, generate_text(1, 30), "en", None, 1),
    ]
    rows += [(3, generate_text(2, 30), "en", "a", 1)] * 2
    data_dir = write_tables(
        spark, tmp_path, documents=(rows, DOCUMENTS_SCHEMA), labels=([], LABELS_SCHEMA)
    )
    tokenized_rows = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
    assert Counter(
        map(tuple, spark.read.parquet(f"{data_dir}/out/drop_near_duplicates").collect())
    ) == Counter(rows)
    assert sum(row.doc_id == 3 for row in tokenized_rows) == 4
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").count() == len(
        tokenized_rows
    )


def test_rejects_restart_with_different_input(
    spark, tmp_path, empty_corpus, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    data_dir = write_tables(
        spark, tmp_path, documents=([(1, "one", "en", "a", 3)], DOCUMENTS_SCHEMA)
    )
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    assert corpus_pipeline.run(spark, f"{data_dir}/", f"{data_dir}/out").count() == 1
    with pytest.raises(SettingsError, match="holds the stages of"):
        corpus_pipeline.run(spark, empty_corpus, f"{data_dir}/out")


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.mix_sources,
            "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
        ),
        (
            queries.shard_documents,
            "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
        ),
        (queries.deduplicate_lines, "doc_id bigint, text string"),
        (
            queries.tokenize_documents,
            "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        ),
        (
            queries.search_exactly,
            "query_id bigint, rank int, vec_id bigint, score bigint",
        ),
        (
            queries.cluster_similar_documents,
            "doc_id bigint, n_shingles bigint, component_id bigint",
        ),
        (
            queries.score_quality,
            "doc_id bigint, held_out boolean, score double, predicted int",
        ),
        (
            queries.find_personal_data,
            "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
            "spans string",
        ),
        (
            queries.predict_languages,
            "doc_id bigint, held_out boolean, lang_pred string, score double",
        ),
        (
            queries.search_approximately,
            "query_id bigint, rank int, vec_id bigint, score double",
        ),
        (corpus_pipeline.run, "doc_id bigint"),
    ],
)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, empty_corpus, query, columns
):
    result = query(spark, empty_corpus)
    assert (
        ", ".join(map(" ".join, result.dtypes)).startswith(columns)
        and result.collect() == []
    )
