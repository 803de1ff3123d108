"""Functions of a classifier's raw scores: an ``array<double>`` with one logit per class.

Null logits give null. Pass logits that may be malformed, such as logged ones, through ``sound`` first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.functions.signals import all_finite


def valid_logits_or_null(logits: Column, n_classes: int) -> Column:
    """Return the logits if there is exactly one finite value per class, otherwise null."""
    return F.when((F.size(logits) == n_classes) & all_finite(logits), logits)


def argmax(logits: Column) -> Column:
    """Return the zero-based index of the maximum logit, choosing the first on ties."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def probability(logits: Column, label: int, n_classes: int) -> Column:
    """Return the softmax probability of class ``label``."""
    return F.exp(F.get(logits, label) - F.array_max(logits)) / _shifted_exp_sum(
        logits, n_classes
    )


def confidence(logits: Column, n_classes: int) -> Column:
    """Return the softmax probability of the predicted class."""
    return 1 / _shifted_exp_sum(logits, n_classes)


def cross_entropy(logits: Column, label: Column, n_classes: int) -> Column:
    """Return the negative log-likelihood (natural log) of ``label``, or null if the label is invalid."""
    return (
        F.array_max(logits)
        - F.get(logits, label)
        + F.log(_shifted_exp_sum(logits, n_classes))
    )


def logit_columns(n_classes: int) -> list[Column]:
    """Expand the ``logits`` array into columns ``logit_0``, ``logit_1`` and so on."""
    return [
        F.get("logits", label).alias(f"logit_{label}") for label in range(n_classes)
    ]


def _shifted_exp_sum(logits: Column, n_classes: int) -> Column:
    # Subtract the maximum so that exp does not overflow on the very large logits of a diverged run.
    max_logit = F.array_max(logits)
    return sum(F.exp(F.get(logits, label) - max_logit) for label in range(n_classes))
