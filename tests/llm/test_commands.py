import os
from collections import Counter

import pytest
import tokenizers

from sensorframe.llm import cli
from sensorframe.llm.pii_examples import generate_synthetic_examples
from sensorframe.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import TEXTS_SCHEMA, VECTORS_SCHEMA, generate_text, table


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes rows to a Parquet table and returns its path."""

    def write_table(rows, schema=TEXTS_SCHEMA, name="input"):
        table(spark, rows, schema).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and returns its output path."""

    def run_command(command, input_path, *options):
        cli.main(
            [
                command,
                "--input",
                input_path,
                "--output",
                f"{tmp_path}/{command}",
                *options,
            ]
        )
        return f"{tmp_path}/{command}"

    return run_command


def read(spark, path, *columns):
    return sorted(map(tuple, spark.read.parquet(path).select(*columns).collect()))


def test_saved_quality_ranker_filters_unseen_documents(spark, stored, run):
    # Documents with odd IDs are deliberately corrupted.
    rows = [
        (
            n,
            (
                generate_text(n, 50).upper().replace(" ", "!! ")
                if n % 2
                else generate_text(n, 50)
            ),
        )
        for n in range(50)
    ]
    labels_path = stored(
        [(n, 1 - n % 2) for n in range(40)], "doc_id bigint, quality int", "labels"
    )
    model_path = run("fit-quality", stored(rows[:40]), "--labels", labels_path)
    filtered_path = run(
        "filter-quality", stored(rows[40:], name="later"), "--model", model_path
    )
    assert read(spark, filtered_path, "doc_id", "text") == rows[40::2]


def test_saved_dictionaries_identify_language_of_unseen_documents(spark, stored, run):
    syllables = {"aa": ("ka", "lo", "mi", "nu"), "bb": ("sch", "tze", "urg", "eit")}
    rows = [
        (n, generate_text(n, 60, syllables[lang]), lang)
        for n, lang in enumerate([*syllables] * 12)
    ]
    model_path = run("fit-languages", stored(rows[:20], f"{TEXTS_SCHEMA}, lang string"))
    output_path = run(
        "identify-languages", stored(rows[20:], name="later"), "--model", model_path
    )
    assert read(spark, output_path, "doc_id", "text", "language") == rows[20:]


def test_saved_span_model_redacts_pii(spark, stored, run, tmp_path):
    generate_synthetic_examples(spark).write.parquet(f"{tmp_path}/annotated")
    model_path = run("fit-spans", f"{tmp_path}/annotated")
    # The email address is synthetic.
    redacted_path = run(
        "redact",
        stored([(1, "write to kim@example.org soon"), (2, None)]),
        "--model",
        model_path,
    )
    assert read(spark, redacted_path, "doc_id", "text") == [
        (1, "write to <EMAIL> soon"),
        (2, None),
    ]


def test_drops_near_duplicates_then_repeated_lines(spark, stored, run):
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    footer = generate_text(3, 10)
    docs_path = stored(
        [
            (1, f"{first}\n{footer}"),
            (2, f"so {first}\n{footer}"),
            (3, f"{second}\n{footer}"),
        ]
    )
    deduplicated_path = run(
        "drop-repeated-lines", run("drop-near-duplicates", docs_path)
    )
    assert read(spark, deduplicated_path, "doc_id", "text") == [
        (1, f"{first}\n{footer}"),
        (3, second),
    ]


def test_mixes_encodes_and_shards_overlapping_sources(spark, stored, run):
    rows = [(n, generate_text(n, 10), [["a"], ["a", "b"]][n % 2]) for n in range(40)]
    docs_path = stored(rows, f"{TEXTS_SCHEMA}, source array<string>")
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    mixed_path = run("mix", docs_path, "--weights", "a=1", "b=3")
    tokens_path = run(
        "encode", mixed_path, "--vocabulary", f"{tokenizer_dir}/{VOCABULARY_FILE}"
    )
    actual = spark.read.parquet(run("shard", tokens_path, "--shards", "4")).collect()

    assert Counter(row.picked_for for row in actual) == {"a": 10, "b": 30}
    tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/{VOCABULARY_FILE}")
    assert all(
        row.token_ids
        == tokenizer.encode(rows[row.doc_id][1], add_special_tokens=False).ids
        for row in actual
    )
    shard_sizes = [
        sum(len(row.token_ids) for row in actual if row.shard == shard)
        for shard in range(4)
    ]
    assert shard_sizes == pytest.approx(
        [sum(shard_sizes) / 4] * 4, abs=max(len(row.token_ids) for row in actual)
    )


def test_index_search_ranks_by_cosine_and_exact_search_by_inner_product(
    spark, stored, run
):
    vectors_path = stored(
        [(1, [1.0, 0.0]), (2, [3.0, 3.0]), (3, [-1.0, 0.0])], VECTORS_SCHEMA
    )
    queries_path = stored([(9, [2.0, 0.0])], VECTORS_SCHEMA, "queries")
    index_results_path = run(
        "search", queries_path, "--index", run("index", vectors_path), "-k", "1"
    )
    exact_results_path = run(
        "search-exactly",
        queries_path,
        "--data",
        vectors_path,
        "-k",
        "1",
        "--scale",
        "2",
    )
    assert read(spark, index_results_path, "query_id", "vec_id", "score") == [
        (9, 1, 1.0)
    ]
    assert read(spark, exact_results_path, "query_id", "vec_id", "score") == [
        (9, 2, 24)
    ]


def test_rejects_invalid_setting_and_existing_output(stored, run, capsys):
    docs_path = stored([(1, "one")])
    with pytest.raises(SystemExit):
        run("shard", docs_path, "--shards", "0")
    assert "at least one shard" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main(["drop-near-duplicates", "--input", docs_path, "--output", docs_path])
    assert "exists already" in capsys.readouterr().err
