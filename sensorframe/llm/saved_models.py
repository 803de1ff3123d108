"""Save and load fitted models so that they can be trained once and reused by later jobs.

A model is a directory with one JSON file containing only data and no code. An index also stores its codes and vectors
there as Parquet tables. The JSON file is written last, so a directory without it is incomplete and cannot be loaded.
Models are never overwritten: saving to a directory that already contains one raises an error.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from sensorframe import storage
from sensorframe.errors import SettingsError
from sensorframe.llm.approximate_search import BitIndex
from sensorframe.llm.bit_codes import Codebook
from sensorframe.llm.boosting import BoostedTrees, Split
from sensorframe.llm.pii import SpanModel
from sensorframe.llm.pii_candidates import PII_KINDS
from sensorframe.llm.quality import QualityRanker
from sensorframe.llm.vectors import VectorSet

MODEL_FILE = "model.json"
RANKER = "quality ranker"
DICTIONARIES = "language dictionaries"
SPAN_MODEL = "span model"
INDEX = "vector index"


def save_ranker(spark: SparkSession, ranker: QualityRanker, model_dir: str) -> None:
    """Save a quality ranker with its threshold."""
    arrays = {
        name: _serialize_array(getattr(ranker, name))
        for name in ("center", "scale", "weights")
    }
    _write_model_file(
        spark, model_dir, RANKER, arrays=arrays, threshold=ranker.threshold
    )


def load_ranker(spark: SparkSession, model_dir: str) -> QualityRanker:
    """Load a saved quality ranker. Its scores are bit-identical to the original's."""
    payload = _read(spark, model_dir, RANKER)
    arrays = {
        name: _deserialize_array(entry) for name, entry in payload["arrays"].items()
    }
    return QualityRanker(**arrays, threshold=payload["threshold"])


def save_dictionaries(
    spark: SparkSession, dictionaries: Mapping[str, bytes], model_dir: str
) -> None:
    """Save language dictionaries. They contain corpus excerpts, so they need the same access controls as the corpus."""
    texts = [
        (name, content.decode(errors="surrogateescape"))
        for name, content in dictionaries.items()
    ]
    _write_model_file(spark, model_dir, DICTIONARIES, texts=texts)


def load_dictionaries(spark: SparkSession, model_dir: str) -> dict[str, bytes]:
    """Load language dictionaries in their saved order, which is used to break ties."""
    return {
        name: text.encode(errors="surrogateescape")
        for name, text in _read(spark, model_dir, DICTIONARIES)["texts"]
    }


def save_span_model(spark: SparkSession, model: SpanModel, model_dir: str) -> None:
    """Save a PII span classifier. The threshold is omitted for any PII kind that adds no spans."""
    thresholds = {
        kind: threshold
        for kind, threshold in zip(PII_KINDS, model.thresholds)
        if math.isfinite(threshold)
    }
    calibration = model.slope, model.intercept
    _write_model_file(
        spark,
        model_dir,
        SPAN_MODEL,
        trees=model.trees.trees,
        calibration=calibration,
        thresholds=thresholds,
    )


def load_span_model(spark: SparkSession, model_dir: str) -> SpanModel:
    """Load a saved PII span classifier."""

    def deserialize_node(node: list | float) -> Split | float:
        return (
            Split(*node[:2], *map(deserialize_node, node[2:]))
            if isinstance(node, list)
            else node
        )

    payload = _read(spark, model_dir, SPAN_MODEL)
    trees = BoostedTrees([deserialize_node(tree) for tree in payload["trees"]])
    return SpanModel(
        trees,
        *payload["calibration"],
        [payload["thresholds"].get(kind, math.inf) for kind in PII_KINDS],
    )


def save_index(spark: SparkSession, index: BitIndex, model_dir: str) -> None:
    """Save a vector index. Each attempt uses unique table paths, so an interrupted save can be retried in place."""
    if storage.exists(spark, f"{model_dir}/{MODEL_FILE}"):
        raise FileExistsError(model_dir)
    tables = {name: storage.generate_unique_name(name) for name in ("codes", "vectors")}
    storage.write_table(index.codes, f"{model_dir}/{tables['codes']}")
    storage.write_table(index.vectors.rows, f"{model_dir}/{tables['vectors']}")
    arrays = {
        name: _serialize_array(getattr(index.codebook, name))
        for name in ("centroids", "rotation")
    }
    _write_model_file(
        spark,
        model_dir,
        INDEX,
        tables=tables,
        arrays=arrays,
        n_rows=index.vectors.n_rows,
        n_dims=index.vectors.n_dims,
    )


def load_index(spark: SparkSession, model_dir: str) -> BitIndex:
    """Load a saved vector index. Only the codebook is read eagerly; the tables are scanned at search time."""
    payload = _read(spark, model_dir, INDEX)
    codebook = Codebook(
        **{name: _deserialize_array(entry) for name, entry in payload["arrays"].items()}
    )
    tables = {
        name: spark.read.parquet(f"{model_dir}/{path}")
        for name, path in payload["tables"].items()
    }
    return BitIndex(
        codebook,
        tables["codes"],
        VectorSet(tables["vectors"], payload["n_rows"], payload["n_dims"]),
    )


def _write_model_file(
    spark: SparkSession, model_dir: str, kind: str, **payload: Any
) -> None:
    storage.write_note(spark, f"{model_dir}/{MODEL_FILE}", {"kind": kind, **payload})


def _read(spark: SparkSession, model_dir: str, kind: str) -> dict[str, Any]:
    payload = storage.read_json(spark, f"{model_dir}/{MODEL_FILE}")
    if payload is None or payload["kind"] != kind:
        raise SettingsError(f"{model_dir} holds no {kind}")
    return payload


def _serialize_array(values: np.ndarray) -> dict[str, Any]:
    return {"type": values.dtype.name, "values": values.tolist()}


def _deserialize_array(entry: Mapping[str, Any]) -> np.ndarray:
    return np.array(entry["values"], entry["type"])
