"""Document quality scoring with a Bradley-Terry ranking model.

A text's raw score (``merit``) is linear in its features, and text A is preferred to text B with probability
``sigmoid(merit_a - merit_b)``. The weights minimize the logistic loss on the feature differences of preference pairs.
Pairs only determine relative scores, so the filtering threshold is set to a quantile of the raw scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.errors import SettingsError
from sensorframe.llm.arrays import from_lists
from sensorframe.llm.frames import with_computed_columns
from sensorframe.llm.text_features import N_FEATURES, N_STATISTICS, text_features
from sensorframe.operators.skew import lookup_join
from sensorframe.storage import create_small_dataframe

MAX_PER_LABEL = 4_000
MAX_PAIRS = 32_000

UPDATES = 300
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3
# Clip standardized features to this magnitude so that a single outlier cannot dominate the score.
FEATURE_LIMIT = 5.0
# Quantiles are computed from a histogram of all raw scores, with at most 2 * MERIT_LIMIT / MERIT_STEP + 1 bins.
MERIT_STEP, MERIT_LIMIT = 0.001, 100.0


@dataclass(frozen=True)
class QualityRanker:
    """A linear model on standardized text features, with the minimum raw score required to keep a document."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = -1.0

    def with_merit(self, docs: DataFrame, *, keep_text: bool = True) -> DataFrame:
        """Add or replace the raw score ``merit``, which depends only on the full ``text``. Null is treated as empty."""

        def compute_raw_scores(texts: pa.Array) -> list[np.ndarray]:
            return [
                (
                    _standardize(text_features(texts), self.center, self.scale)
                    * self.weights
                ).sum(axis=1)
            ]

        return with_computed_columns(
            docs, "text", compute_raw_scores, "merit double", keep_source=keep_text
        )

    def with_score(
        self, docs: DataFrame, score_threshold: float = 0.5, *, keep_text: bool = True
    ) -> DataFrame:
        """Add or replace ``merit``, ``kept`` and a 0-1 ``score`` equal to ``score_threshold`` at the raw threshold."""
        odds_against = (
            F.exp(F.lit(self.threshold) - F.col("merit"))
            * (1 - score_threshold)
            / score_threshold
        )
        scored_df = self.with_merit(docs, keep_text=keep_text).withColumn(
            "score", 1 / (1 + odds_against)
        )
        return scored_df.withColumn("kept", F.col("score") >= score_threshold)

    def rejecting(self, docs: DataFrame, reject_fraction: float) -> QualityRanker:
        """Return a ranker that rejects the lowest-scoring ``reject_fraction`` of ``docs``, as closely as ties allow.

        Tied scores are never split, and the threshold is the midpoint between the nearest rejected and accepted
        scores. Empty input leaves the threshold unchanged.
        """
        if not 0 <= reject_fraction <= 1:
            raise SettingsError("the share to reject must be from 0 to 1")
        score_bin = F.round(
            F.greatest(F.least("merit", F.lit(MERIT_LIMIT)), F.lit(-MERIT_LIMIT))
            / MERIT_STEP
        )
        histogram = sorted(
            self.with_merit(docs.select("text"), keep_text=False)
            .groupBy(score_bin)
            .count()
            .collect()
        )
        if not histogram:
            return self
        bins, counts = np.array(histogram).T
        n_below = np.concatenate([[0], np.cumsum(counts)])
        split_index = np.abs(n_below - reject_fraction * n_below[-1]).argmin()
        raw_scores = np.concatenate(
            [[bins[0] * MERIT_STEP - 2], bins * MERIT_STEP, [bins[-1] * MERIT_STEP + 2]]
        )
        return replace(
            self,
            threshold=float(raw_scores[split_index] + raw_scores[split_index + 1]) / 2,
        )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = MAX_PAIRS,
    seed: int = 0,
) -> QualityRanker:
    """Train a ranker on a seeded sample of at most ``max_pairs`` ``(winner_id, loser_id)`` rows.

    Pairs are not deduplicated. Pairs with a null or unknown ID are ignored, and if an ID has several texts, the
    lexicographically smallest is used. With no valid pairs, all raw scores are 0 and every text is kept.
    """
    pairs_df = preferences.select("winner_id", "loser_id").dropna()
    sample = pairs_df.orderBy(
        F.xxhash64(F.lit(seed), *pairs_df.columns), *pairs_df.columns
    ).take(max_pairs)
    doc_ids = {doc_id for pair in sample for doc_id in pair}
    doc_ids_df = create_small_dataframe(
        docs.sparkSession, ({"doc_id": doc_id} for doc_id in doc_ids), "doc_id bigint"
    )
    texts_df = (
        docs.join(F.broadcast(doc_ids_df), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    features_df = with_computed_columns(
        texts_df,
        "text",
        lambda texts: [list(text_features(texts))],
        "features array<float>",
        keep_source=False,
    )
    table = features_df.toArrow().sort_by("doc_id")
    index_by_id = {
        doc_id: index for index, doc_id in enumerate(table["doc_id"].to_pylist())
    }
    pair_indices = np.array(
        [
            (index_by_id[winner], index_by_id[loser])
            for winner, loser in sample
            if winner in index_by_id and loser in index_by_id
        ]
    )
    if not len(pair_indices):
        return QualityRanker(
            np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES)
        )

    features = from_lists(table["features"])[0].reshape(-1, N_FEATURES)
    center = features.mean(axis=0)
    scale = np.ones(N_FEATURES, np.float32)
    # Leave the word features at unit norm so that together they carry about as much weight as one statistic.
    scale[:N_STATISTICS] = features[:, :N_STATISTICS].std(axis=0) + 0.01
    weights = _minimize_pairwise_loss(
        _standardize(features, center, scale), pair_indices[:, 0], pair_indices[:, 1]
    )
    return QualityRanker(center, scale, weights)


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_label: int = MAX_PER_LABEL,
    max_pairs: int = MAX_PAIRS,
    seed: int = 0,
) -> QualityRanker:
    """Train a ranker on ``labels`` (``doc_id``, ``quality``), preferring documents labelled 1 to those labelled 0.

    The weights are fitted on up to ``max_pairs`` random pairs from at most ``max_per_label`` documents per label. The
    threshold is calibrated on all labelled documents to reject as many as are labelled 0. Null and other labels are
    ignored, and conflicting labels resolve to 0. If either class is missing, every text is kept.
    """
    deduplicated_labels_df = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled_df = lookup_join(
        docs.select("doc_id", "text"), deduplicated_labels_df, ["doc_id"]
    )
    hash_ordered_df = labelled_df.select("doc_id", "quality").orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )
    negative_ids, positive_ids = (
        [
            row.doc_id
            for row in hash_ordered_df.where(f"quality = {label}").take(max_per_label)
        ]
        for label in (0, 1)
    )
    n_possible_pairs = len(positive_ids) * len(negative_ids)
    sampled_indices = (
        np.random.default_rng(seed)
        .choice(n_possible_pairs, min(max_pairs, n_possible_pairs), replace=False)
        .tolist()
    )
    pairs = (
        {
            "winner_id": positive_ids[index // len(negative_ids)],
            "loser_id": negative_ids[index % len(negative_ids)],
        }
        for index in sampled_indices
    )
    preferences = create_small_dataframe(
        docs.sparkSession, pairs, "winner_id bigint, loser_id bigint"
    )
    ranker = fit_ranker(docs, preferences, max_pairs=max_pairs, seed=seed)
    return (
        ranker.rejecting(labelled_df, 1 - labelled_df.agg(F.avg("quality")).first()[0])
        if sampled_indices
        else ranker
    )


def _standardize(
    features: np.ndarray, center: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.clip((features - center) / scale, -FEATURE_LIMIT, FEATURE_LIMIT)


def _minimize_pairwise_loss(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Minimize the mean of ``log(1 + exp(-weights @ (winner - loser)))`` using Adam with weight decay."""
    weights, first_moment, second_moment = np.zeros((3, features.shape[1]))
    for step in range(1, UPDATES + 1):
        raw_scores = features @ weights.astype(features.dtype)
        pair_errors = (1 - np.tanh((raw_scores[winners] - raw_scores[losers]) / 2)) / (
            2 * len(winners)
        )
        score_gradient = np.bincount(losers, pair_errors, len(features)) - np.bincount(
            winners, pair_errors, len(features)
        )
        gradient = (
            score_gradient.astype(features.dtype) @ features + WEIGHT_DECAY * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        step_size = (
            LEARNING_RATE
            * (1 - step / (UPDATES + 1))
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        weights = weights - step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
