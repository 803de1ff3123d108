"""Classification metrics over predictions, for any grouping.

*Outcomes* are rows with a ``label`` and a ``prediction``. A row represents one example, or ``n_alike`` examples if
that column is present. It is scorable if it has a valid label and a prediction; other rows are counted as
skipped and excluded from all metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions import logits
from sensorframe.functions.integers import bitset_mask, div, bitset_word_index
from sensorframe.functions.labels import label_to_activity, is_valid_label
from sensorframe.operators.ordering import with_preceding_sum
from sensorframe.operators.skew import lookup_join
from sensorframe.schemas import CLASSES, N_CLASSES
from sensorframe.storage import checkpoint

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
PREDICTION_KEY = ("run_id", "example_no")


def is_correct(n_classes: int = N_CLASSES) -> Column:
    """Return whether an outcome's prediction matches its label, or null if it is not scorable."""
    label = F.col("label")
    return F.when(is_valid_label(label, n_classes), F.col("prediction") == label)


def with_prediction(predictions: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Add ``prediction``, the argmax of ``logits``. Both become null unless there is one finite logit per class."""
    scores = F.col("logits")
    validated = predictions.withColumn(
        "logits", logits.valid_logits_or_null(scores, n_classes)
    )
    return validated.withColumn("prediction", logits.argmax(scores))


def get_logged_outcomes(
    predictions: DataFrame, *extra_cols: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return the outcomes of logged examples, with ``run_id`` and ``extra_cols``. Duplicates are counted once."""
    example_no = F.col("example_no")
    return (
        with_prediction(predictions, n_classes)
        .groupBy(
            "run_id", *extra_cols, "label", "prediction", bitset_word_index(example_no)
        )
        .agg(F.bit_count(F.bit_or(bitset_mask(example_no))).alias("n_alike"))
        .drop("word")
    )


def explain_predictions(
    predictions: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return each logged example's predicted class, class name, softmax ``confidence`` and whether it is correct."""
    confidence = logits.confidence(F.col("logits"), len(classes)).alias("confidence")
    scored = with_prediction(predictions, len(classes)).select(
        *PREDICTION_KEY, "label", "prediction", confidence
    )
    return scored.distinct().select(
        *PREDICTION_KEY,
        "prediction",
        label_to_activity(F.col("prediction"), classes).alias("activity"),
        "confidence",
        is_correct(len(classes)).alias("is_right"),
    )


def compute_classification_metrics(
    outcomes: DataFrame, group_by: Sequence[str] = (), n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 in one pass; null if nothing is scorable.

    A class that is never predicted has precision 0.
    """
    correct = F.col("is_right")
    count_where = partial(_count_where, outcomes)
    n_scored = count_where(correct.isNotNull())
    precisions, f1_scores = [], []
    for label in range(n_classes):
        is_actual, is_predicted = F.col("label") == label, F.col("prediction") == label
        support, n_predicted = (
            count_where(condition & correct.isNotNull())
            for condition in (is_actual, is_predicted)
        )
        true_positives = count_where(is_actual & is_predicted)
        precisions.append(
            support * F.zeroifnull(F.try_divide(true_positives, n_predicted))
        )
        f1_scores.append(
            support
            * F.zeroifnull(F.try_divide(true_positives * 2, support + n_predicted))
        )
    accuracy = F.try_divide(count_where(correct), n_scored)
    return (
        outcomes.withColumn("is_right", is_correct(n_classes))
        .groupBy(*group_by)
        .agg(
            n_scored.alias("n_scored"),
            count_where(correct.isNull()).alias("n_skipped"),
            accuracy.alias("accuracy"),
            F.try_divide(sum(precisions), n_scored).alias("weighted_precision"),
            # Weighting recall (true positives / support) by support cancels it out, so this always equals accuracy.
            accuracy.alias("weighted_recall"),
            F.try_divide(sum(f1_scores), n_scored).alias("weighted_f1"),
        )
    )


def compute_run_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the ``accuracy`` of each run with logged predictions."""
    counts = _count_outcomes(get_logged_outcomes(predictions), ["run_id"])
    return counts.select(
        "run_id", F.try_divide("n_right", "n_scored").alias("accuracy")
    )


def compute_run_loss(predictions: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Compute the mean cross-entropy of each run's scorable examples. Numerically stable for very large logits."""
    loss = logits.cross_entropy(F.col("logits"), F.col("label"), n_classes).alias(
        "loss"
    )
    return (
        with_prediction(predictions, n_classes)
        .select(*PREDICTION_KEY, loss)
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count("loss").alias("n_scored"),
            F.count_if(F.isnull("loss")).alias("n_skipped"),
            F.avg("loss").alias("loss"),
        )
    )


def compute_loss_and_accuracy(
    scored: DataFrame, group_by: Sequence[str] = (), n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute ``n_scored``, mean cross-entropy ``loss`` and ``accuracy`` for outcomes that include ``logits``."""
    correct = is_correct(n_classes)
    return scored.groupBy(*group_by).agg(
        F.count(correct).alias("n_scored"),
        F.avg(logits.cross_entropy(F.col("logits"), F.col("label"), n_classes)).alias(
            "loss"
        ),
        F.avg(correct.cast("int")).alias("accuracy"),
    )


def compute_confusion_matrix(
    outcomes: DataFrame, group_by: Sequence[str], n_classes: int = N_CLASSES
) -> DataFrame:
    """Count every (label, prediction) pair, including zeros, with its share of the label and prediction totals."""
    label, cell = F.col("label"), F.col("cell")
    shares = [
        F.try_divide(
            "n_examples", F.sum("n_examples").over(Window.partitionBy(*group_by, axis))
        ).alias(f"share_of_{axis}")
        for axis in ("label", "prediction")
    ]
    return (
        outcomes.withColumn(
            "cell",
            F.when(
                is_valid_label(label, n_classes),
                label * n_classes + F.col("prediction"),
            ),
        )
        .groupBy(*group_by)
        .agg(
            F.array(
                *(
                    _count_where(outcomes, cell == cell_idx)
                    for cell_idx in range(n_classes**2)
                )
            ).alias("counts")
        )
        .where(F.array_max("counts") > 0)
        .select(*group_by, F.posexplode("counts").alias("cell", "n_examples"))
        .withColumns(
            {"label": div(cell, n_classes).cast("int"), "prediction": cell % n_classes}
        )
        .select(*group_by, "label", "prediction", "n_examples", *shares)
    )


def compute_accuracy_by_subject(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each model's accuracy per subject across all its runs. ``worst_rank`` 1 marks the lowest accuracy."""
    accuracy = F.sum("n_right") / F.sum("n_scored")
    counts = _count_outcomes(
        get_logged_outcomes(predictions, "subject_id"), ["run_id", "subject_id"]
    ).where("n_scored > 0")
    subject_metrics = checkpoint(
        lookup_join(
            counts,
            runs.select("run_id", "model_name"),
            ["run_id"],
            spread_by=["subject_id"],
        )
        .groupBy("model_name", "subject_id")
        .agg(
            F.count("*").alias("n_runs"),
            accuracy.alias("accuracy"),
            F.sum("n_scored").alias("n_scored"),
            F.sum("n_right").alias("n_right"),
        )
    )
    # Many subjects can tie, so rank the distinct accuracies, each weighted by its number of subjects.
    rank_key = ["model_name", "accuracy"]
    tie_counts = subject_metrics.groupBy(*rank_key).count()
    rank_offsets = with_preceding_sum(
        tie_counts, "n_worse", F.col("count"), ["accuracy"], ["model_name"]
    )
    model_metrics = subject_metrics.groupBy("model_name").agg(
        accuracy.alias("model_accuracy")
    )
    ranked = lookup_join(
        subject_metrics, rank_offsets, rank_key, spread_by=["subject_id"]
    )
    return lookup_join(
        ranked, model_metrics, ["model_name"], spread_by=["subject_id"]
    ).select(
        "model_name",
        "subject_id",
        "n_runs",
        "n_scored",
        "accuracy",
        "model_accuracy",
        (F.col("n_worse") + 1).alias("worst_rank"),
    )


def _count_outcomes(outcomes: DataFrame, group_by: Sequence[str]) -> DataFrame:
    correct = is_correct()
    return outcomes.groupBy(*group_by).agg(
        _count_where(outcomes, correct.isNotNull()).alias("n_scored"),
        _count_where(outcomes, correct).alias("n_right"),
    )


def _count_where(outcomes: DataFrame, condition: Column) -> Column:
    """Return an aggregate that counts the outcomes matching ``condition``, weighted by ``n_alike`` if present."""
    if "n_alike" in outcomes.columns:
        return F.zeroifnull(F.sum(F.when(condition, F.col("n_alike"))))
    return F.count_if(condition)
