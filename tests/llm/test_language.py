import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorframe.errors import SettingsError
from sensorframe.llm import queries
from sensorframe.llm.language import build_dictionaries, identify_languages
from tests.llm.corpus import TEXTS_SCHEMA, load_rows, generate_text, table

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "pe", "ra"),
    "bb": ("ба", "ве", "го", "ду", "жи", "зо"),
}


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["bb"] * 60 + ["aa"] * 30)
    ]
    return table(
        spark,
        [*rows, (90, None, "cc"), (91, "123", "cc"), (92, "no label", None)],
        f"{TEXTS_SCHEMA}, lang string",
    )


def test_dictionaries_are_size_limited_and_ordered_by_language_frequency(lessons):
    dictionaries = build_dictionaries(
        lessons, excerpts_per_language=40, excerpt_chars=50
    )
    assert (
        list(dictionaries) == ["bb", "aa"]
        and len(dictionaries["bb"].decode()) <= 40 * 52
    )
    with pytest.raises(SettingsError):
        build_dictionaries(lessons, max_languages=1)


def test_identify_languages_handles_edge_cases(spark, lessons):
    mixed_language_text = f"{generate_text(1, 3000, SYLLABLES['aa'])} {generate_text(2, 200_000, SYLLABLES['bb'])}"
    texts = [
        None,
        "",
        "12 + 3 😀",
        generate_text(3, 9, SYLLABLES["aa"]).upper().replace(" ", "!! "),
        mixed_language_text,
    ]
    rows = [*enumerate(texts), (None, texts[3]), (None, texts[3])]
    docs = table(
        spark, [(*row, "old") for row in rows], f"{TEXTS_SCHEMA}, score string"
    )
    actual = identify_languages(
        docs, build_dictionaries(lessons), keep_text=False
    ).collect()
    assert {row.doc_id: row.language for row in actual} == {
        0: "und",
        1: "und",
        2: "und",
        3: "aa",
        4: "bb",
        None: "aa",
    }
    assert len(actual) == 7 and all(
        row.score == 0 if row.language == "und" else 0.9 < row.score <= 1
        for row in actual
    )
    assert {row.best_guess for row in identify_languages(docs, {}).collect()} == {"und"}


def test_low_margin_prediction_is_undetermined(spark, lessons):
    dictionary = build_dictionaries(lessons)["aa"]
    docs = table(spark, [(1, generate_text(9, 50, SYLLABLES["aa"]))])
    actual = identify_languages(
        docs, {"first": dictionary, "second": dictionary}, keep_text=False
    ).first()
    assert tuple(actual) == (1, "und", "first", 0.5, 0.0)


def test_predicts_held_out_languages_without_label_leakage(spark, study_dir, tmp_path):
    docs = {row["doc_id"]: row for row in load_rows(study_dir, "documents")}
    actual = sorted(queries.predict_languages(spark, study_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in actual if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)

    relabelled = [
        docs[row.doc_id] | ({"lang": "xx"} if row.held_out else {}) for row in actual
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert sorted(queries.predict_languages(spark, str(tmp_path)).collect()) == actual
