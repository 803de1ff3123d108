"""Predefined queries on the corpus tables. Each takes ``(spark, data_dir)`` and processes a full table."""

from __future__ import annotations

import itertools
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.errors import SettingsError
from sensorframe.llm import (
    approximate_search,
    bpe,
    exact_search,
    jaccard,
    language,
    line_dedup,
    mixing,
    pii,
    quality,
    sharding,
)
from sensorframe.llm.frames import checkpoint_and_release
from sensorframe.llm.pii_candidates import PII_KINDS
from sensorframe.llm.pii_examples import generate_synthetic_examples
from sensorframe.llm.tables import read_corpus_table, read_documents
from sensorframe.llm.words import word_count

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
N_SHARDS, RECORD_HEADER_BYTES = 40, 16
VOCABULARY_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
QUERY_EVERY = 50
N_NEIGHBOURS = 5
VECTOR_SCALE = 256


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and words sampled by the standard mix, with its source's size and target."""
    docs = read_documents(spark, data_dir)
    doc_sizes_df = checkpoint_and_release(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = standard_mix(doc_sizes_df, F.col("size"))
    quotas_df = plan.quotas.withColumnRenamed("source", "quota_source")
    picks_df = plan.with_picks(doc_sizes_df).join(
        F.broadcast(quotas_df), F.col("source").eqNullSafe(F.col("quota_source"))
    )
    n_copies = F.size("picked_for")
    sampled_words = (F.col("size") * n_copies).alias("taken")
    return picks_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        n_copies.alias("n_copies"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 byte-balanced shards in ``doc_id`` order, returning their position, size and checksum.

    A record consists of its text (empty if null) and a 16-byte header. ``law`` names the balancing metric.
    ``grown_shard`` is null because changing the shard count requires a full reshard.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES
    docs = read_documents(spark, data_dir)
    records_df = checkpoint_and_release(
        docs.select(
            "doc_id", size.alias("size"), F.crc32(text_bytes).alias("text_crc32")
        )
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = sharding.assign_shards(records_df, N_SHARDS, F.col("size"))
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document, and report the removed positions."""
    return line_dedup.remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode_with_digests(docs, standard_vocabulary(tokenizer_dir)).drop(
        "token_ids"
    )


def search_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th vector, quantizing components to 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return exact_search.top_inner_products(
        _query_vectors(vectors), vectors, N_NEIGHBOURS, scale=VECTOR_SCALE
    )


def cluster_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and cluster, linking pairs with Jaccard similarity >= 85%."""
    return jaccard.cluster_documents(
        read_documents(spark, data_dir), width=4, min_percent=85
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    ranker = standard_ranker(docs, read_corpus_table(spark, data_dir, "labels"))
    scored_df = ranker.with_score(docs, QUALITY_THRESHOLD, keep_text=False)
    predicted = F.col("kept").cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII ``spans`` for each document, with counts and a digest of the standard-pattern matches."""
    model = pii.fit_span_model(generate_synthetic_examples(spark))
    spans_df = pii.with_pii_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), model
    )
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two of three folds. ``rejected`` flags low-margin predictions."""
    docs = read_documents(spark, data_dir)
    held_out = _fold(3) == 1
    dictionaries = language.build_dictionaries(docs.where(~held_out))
    predictions_df = language.identify_languages(
        docs.select("doc_id", "text"), dictionaries, keep_text=False
    )
    predicted = F.col("best_guess").alias("lang_pred")
    rejected = F.col("language") != F.col("best_guess")
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        predicted,
        "score",
        "margin",
        rejected.alias("rejected"),
    )


def search_approximately(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine for every 50th vector, using a binary-quantized index."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_search.build_index(vectors).search(
        _query_vectors(vectors), N_NEIGHBOURS
    )


def standard_mix(docs: DataFrame, size: Column) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, cycling source weights through 5, 2 and 1, with at most two epochs."""

    def assign_weights(sources: Sequence[str | None]) -> dict[str | None, int]:
        return dict(zip(sources, itertools.cycle(SOURCE_WEIGHTS)))

    return mixing.plan_mix(
        docs,
        F.array("source"),
        size,
        assign_weights,
        budget_share=MIX_BUDGET,
        max_epochs=MAX_EPOCHS,
    )


def standard_ranker(docs: DataFrame, labels: DataFrame) -> quality.QualityRanker:
    """Train the quality ranker on the labels, holding out one of five folds."""
    return quality.fit_to_labels(docs, labels.where(_fold(5) != 0))


def standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the lowercase vocabulary with end-of-word markers from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if vocabulary_dir is None:
        raise SettingsError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return bpe.Vocabulary(os.path.join(vocabulary_dir, VOCABULARY_FILE))


def _query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("vec_id") % QUERY_EVERY == 0)


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
