import math

import numpy as np
import pytest

from sensorframe import storage
from sensorframe.errors import SettingsError
from sensorframe.llm import approximate_search, quality, saved_models
from sensorframe.llm.boosting import BoostedTrees, Split
from sensorframe.llm.pii import SpanModel
from sensorframe.llm.text_features import N_FEATURES
from tests.llm.corpus import VECTORS_SCHEMA, generate_text, table


def test_ranker_round_trip_preserves_exact_scores(spark, tmp_path):
    center, scale, weights = np.random.default_rng(0).uniform(0.1, 1, (3, N_FEATURES))
    ranker = quality.QualityRanker(
        np.float32(center), np.float32(scale), weights / 100, threshold=0.25
    )
    saved_models.save_ranker(spark, ranker, str(tmp_path))
    loaded = saved_models.load_ranker(spark, str(tmp_path))
    docs = table(spark, [(n, generate_text(n, n)) for n in range(20)])
    assert sorted(loaded.with_score(docs).collect()) == sorted(
        ranker.with_score(docs).collect()
    )


@pytest.mark.parametrize(
    "dictionaries",
    [{}, {"zh": "字 ".encode(), "de": "größe".encode(), "raw": b"\xff\x00"}],
)
def test_dictionaries_round_trip_preserves_bytes_and_order(
    spark, tmp_path, dictionaries
):
    saved_models.save_dictionaries(spark, dictionaries, str(tmp_path))
    assert list(saved_models.load_dictionaries(spark, str(tmp_path)).items()) == list(
        dictionaries.items()
    )


def test_span_model_round_trip_preserves_trees_and_infinite_threshold(spark, tmp_path):
    trees = BoostedTrees([Split(1, 2, -0.5, Split(0, 0, 0.125, 0.75)), 0.25])
    model = SpanModel(trees, 1.5, -0.1, [0.5, math.inf, 0.9, 0.6])
    saved_models.save_span_model(spark, model, str(tmp_path))
    loaded = saved_models.load_span_model(spark, str(tmp_path))
    assert loaded == model
    assert loaded.trees.margins(np.array([[0, 2], [0, 3], [1, 3]])).tolist() == [
        -0.25,
        0.375,
        1.0,
    ]


def test_interrupted_save_is_not_loadable_and_retry_saves_same_index(
    spark, tmp_path, monkeypatch
):
    vectors_df = table(
        spark,
        enumerate(np.random.default_rng(1).standard_normal((200, 8)).tolist()),
        VECTORS_SCHEMA,
    )
    index = approximate_search.build_index(vectors_df, n_bits=64)
    queries_df = vectors_df.where("vec_id < 10")

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_note", raise_interrupted)
        saved_models.save_index(spark, index, str(tmp_path))
    with pytest.raises(SettingsError, match="holds no vector index"):
        saved_models.load_index(spark, str(tmp_path))

    saved_models.save_index(spark, index, str(tmp_path))
    actual = sorted(
        saved_models.load_index(spark, str(tmp_path)).search(queries_df, 3).collect()
    )
    assert len(actual) == 30 and actual == sorted(index.search(queries_df, 3).collect())


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    saved_models.save_dictionaries(spark, {"en": b"one"}, str(tmp_path))
    with pytest.raises(FileExistsError):
        saved_models.save_dictionaries(spark, {"en": b"two"}, str(tmp_path))
    assert saved_models.load_dictionaries(spark, str(tmp_path)) == {"en": b"one"}
    with pytest.raises(SettingsError, match="holds no quality ranker"):
        saved_models.load_ranker(spark, str(tmp_path))
