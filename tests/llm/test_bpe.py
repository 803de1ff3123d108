import hashlib
import itertools
import json
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorframe.errors import SettingsError
from sensorframe.llm import bpe, queries
from sensorframe.llm.merges import BacktrackingEncoder
from tests.llm import corpus

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    ".",
    ",",
    "é",
    "́",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "ΟΔΟΣ",
    "İ",
    "ß",
    "the",
    "12",
    "😀",
    "日本",
    "\0",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)


def tokenizer_file_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return bpe.Vocabulary(tokenizer_file_path(request.param)), Tokenizer.from_file(
        tokenizer_file_path(request.param)
    )


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=15),
    st.text("ab", max_size=30),
)
def test_backtracking_encoder_matches_naive_bpe(merge_pairs, word):
    rules = {}
    for left, right in merge_pairs:
        rules.setdefault(
            (left % (len(rules) + 2), right % (len(rules) + 2)), len(rules) + 2
        )
    tokens = ["ab".index(symbol) for symbol in word]
    while candidates := [
        (rules[pair], idx)
        for idx, pair in enumerate(itertools.pairwise(tokens))
        if pair in rules
    ]:
        merged, idx = min(candidates)
        tokens[idx : idx + 2] = [merged]
    encoder = BacktrackingEncoder(
        {"a": 0, "b": 1}, [(*pair, merged) for pair, merged in rules.items()]
    )
    assert encoder.encode(word) == tokens


@given(texts=st.lists(st.none() | TEXTS, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    vocabulary, reference = both
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = vocabulary.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    assert ids.to_pylist() == expected
    assert vocabulary.spellings.decode(ids) == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


def test_encode_handles_long_words_and_full_cache(both, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 5000)
    vocabulary, reference = both
    text = f"{'a' * 100_001} {corpus.generate_text(1, 20_000).replace(' ', '')} {corpus.generate_text(2, 500)}"
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids
    ]


def test_dataframe_encode_decode_round_trip(spark):
    vocabulary = bpe.Vocabulary(tokenizer_file_path("byte_bpe_50k.json"))
    rows = [
        (1, " Grüße,\n\n  😀<|endoftext|> "),
        (2, None),
        (3, ""),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = corpus.table(
        spark,
        [(*row, "old", "old") for row in rows],
        f"{corpus.TEXTS_SCHEMA}, token_ids string, decoded string",
    )
    actual = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert sorted((row.decoded, row.doc_id) for row in actual) == sorted(
        (text or "", doc_id) for doc_id, text in rows
    )
    malformed = corpus.table(
        spark, [(None,), ([64, None, -1, 10**6, 127],)], "token_ids array<int>"
    )
    assert sorted(
        row.decoded for row in bpe.decode_ids(malformed, vocabulary).collect()
    ) == ["", "a�"]


def test_rejects_unsupported_tokenizer_option(tmp_path):
    with open(tokenizer_file_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "vocabulary.json").write_text(json.dumps(definition))
    with pytest.raises(SettingsError, match="add_prefix_space"):
        bpe.Vocabulary(str(tmp_path / "vocabulary.json"))


def test_tokenize_documents_digests_match_reference(spark, study_dir):
    reference = Tokenizer.from_file(tokenizer_file_path("word_bpe_49k.json"))
    expected = []
    for row in corpus.load_rows(study_dir, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert sorted(
        map(tuple, queries.tokenize_documents(spark, study_dir).collect())
    ) == sorted(expected)
