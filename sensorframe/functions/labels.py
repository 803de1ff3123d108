"""Label encoding for activities. A label is the index of an activity in the list of classes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.errors import SettingsError


def activity_to_label(activity: Column, classes: Sequence[str]) -> Column:
    """Return the index of ``activity`` in ``classes``, or null if there is no exact match."""
    if not classes or len(set(classes)) < len(classes):
        raise SettingsError(
            f"classes must be one or more distinct names, not {list(classes)}"
        )
    return F.coalesce(
        *(F.when(activity == name, label) for label, name in enumerate(classes))
    )


def label_to_activity(label: Column, classes: Sequence[str]) -> Column:
    """Return the class name at index ``label``, or null if the label is invalid."""
    return F.get(F.lit(list(classes)), label).cast("string")


def is_valid_label(label: Column, n_classes: Column | int) -> Column:
    """Return whether ``label`` is a valid class index; false for null."""
    return label.between(0, n_classes - 1).eqNullSafe(True)
