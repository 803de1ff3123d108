"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Valid matches of the standard patterns are always reported. Loose patterns generate additional candidates, such as
national phone numbers or obfuscated addresses, which boosted trees score by format and context. The trees compile to a
SQL expression, so a corpus is processed in one projection of built-in functions, with no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.boosting import BoostedTrees, platt_scaling, sigmoid
from sensorframe.llm.expressions import evaluate_once, prefix_scan
from sensorframe.llm.pii_candidates import PII_KINDS, candidate_spans, certain_spans

MAX_CANDIDATES = 50_000
MIN_PRECISION = 0.97
# One in this many texts is held out from training for calibration.
CALIBRATION_FOLD = 3
# Never accept a span that is more likely non-PII than PII, however separable the sample is.
MIN_THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, their Platt scaling parameters, and a probability threshold for each of ``PII_KINDS``."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Sequence[float]

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability that a candidate is PII."""
        return 1 / (
            1 + F.exp(-self.slope * self.trees.margin_of(features) - self.intercept)
        )


def fit_span_model(
    labelled_df: DataFrame,
    *,
    max_candidates: int = MAX_CANDIDATES,
    min_precision: float = MIN_PRECISION,
) -> SpanModel:
    """Train on ``text`` and ground-truth ``spans``, deterministically sampling up to ``max_candidates`` candidates.

    A candidate is positive if a ground-truth span of the same kind contains it. Each kind uses the lowest threshold at
    which held-out candidates reach ``min_precision``; if there is none, all candidates of that kind are rejected.
    Null ``spans`` are treated as empty.
    """
    span, text_hash = F.col("span"), F.col("draw")
    kind_name = F.lit(list(PII_KINDS))[span.kind]
    is_positive = F.exists(
        "spans",
        lambda true_span: (true_span.kind == kind_name)
        & (true_span.start <= span.start)
        & (span.end <= true_span.end),
    )
    sample = (
        labelled_df.select("text", "spans", F.xxhash64("text").alias("draw"))
        .select(
            "spans", text_hash, F.explode(candidate_spans(F.col("text"))).alias("span")
        )
        .select(
            text_hash,
            "span.kind",
            "span.features",
            F.coalesce(is_positive, F.lit(False)).alias("label"),
        )
        .orderBy(text_hash, "features", "label")
        .take(max_candidates)
    )
    if not sample:
        return SpanModel(BoostedTrees([]), 0.0, 0.0, [np.inf] * len(PII_KINDS))
    text_hashes, kinds, features, labels = map(np.array, zip(*sample))
    held_out = text_hashes % CALIBRATION_FOLD == 0
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    kind_masks = (kinds == kind for kind in range(len(PII_KINDS)))
    thresholds = [
        _select_threshold(probabilities[mask], labels[mask], min_precision)
        for mask in kind_masks
    ]
    return SpanModel(trees, slope, intercept, thresholds)


def with_pii_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``spans`` with the PII found in the full ``text``, sorted by start, then in ``PII_KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``certain`` flag for standard-pattern
    matches, and a ``probability``. Certain spans are always kept, while candidates contained in another span are
    dropped. Null or empty text has no spans. Rows are processed independently, so duplicates are preserved and empty
    input produces no rows.
    """
    text = F.coalesce("text", F.lit(""))
    scored_spans = F.transform(
        candidate_spans(text),
        lambda span: _sortable_span(span, False, model.probability(span.features)),
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span.probability >= F.lit(list(model.thresholds))[span.kind],
    )
    all_spans = F.concat(
        F.transform(
            certain_spans(text), lambda span: _sortable_span(span, True, F.lit(1.0))
        ),
        accepted_spans,
    )

    def drop_nested_candidates(sorted_spans: Column) -> Column:
        return evaluate_once(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: ~span.proposed | (span.end > max_ends[i])
            ),
        )

    def to_output_span(span: Column) -> Column:
        kind = F.lit(list(PII_KINDS))[span.kind].alias("kind")
        certain = (~span.proposed).alias("certain")
        return F.struct(
            kind,
            *(span[name].alias(name) for name in ("start", "end", "probability")),
            certain,
        )

    filtered_spans = evaluate_once(F.sort_array(all_spans), drop_nested_candidates)
    keyed_spans = F.sort_array(
        F.transform(
            filtered_spans,
            lambda span: F.struct(span.start, span.kind, span.alias("entry")),
        )
    )
    return docs.withColumn(
        "spans",
        F.transform(keyed_spans, lambda keyed_span: to_output_span(keyed_span.entry)),
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Apply ``with_pii_spans`` and replace each span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into the first span's placeholder. Offsets in ``spans`` refer to the original text.
    Null text stays null.
    """
    spans = F.col("spans")

    def build_redacted_text(max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            preceding_text = F.substring(
                "text", max_ends[i] + 1, span.start - max_ends[i]
            )
            return F.when(
                span.start >= max_ends[i],
                F.concat(preceding_text, F.lit("<"), F.upper(span.kind), F.lit(">")),
            )

        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""),
            F.substr("text", F.element_at(max_ends, -1) + 1),
        )

    return with_pii_spans(docs, model).withColumn(
        "text", evaluate_once(_running_max_end(spans), build_redacted_text)
    )


def _sortable_span(span: Column, is_certain: bool, probability: Column) -> Column:
    """Build a struct that sorts a span before any span it contains, with certain spans first on ties."""
    fields = {
        "start": span.start,
        "shortness": -span.end,
        "proposed": F.lit(not is_certain),
        "kind": span.kind,
    }
    fields |= {"end": span.end, "probability": probability}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return prefix_scan(spans.getField("end"), F.greatest)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in [
        MIN_THRESHOLD,
        *np.unique(probabilities[probabilities > MIN_THRESHOLD]),
    ]:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf
