"""Typed settings for the preprocessing and training jobs."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from sensorframe.errors import SettingsError
from sensorframe.schemas import CLASSES

LATEST = "latest"
ENVIRONMENTS = ("Development", "Staging", "Production")


@dataclass(frozen=True)
class Windowing:
    """Window ``k`` contains ``size`` samples starting at ``k * stride``. A negative overlap leaves gaps."""

    size: int = 1200
    overlap: int = 600

    def __post_init__(self) -> None:
        if self.size < 1:
            raise SettingsError(f"the window size must be positive, not {self.size}")
        if self.overlap >= self.size:
            raise SettingsError(
                f"the overlap ({self.overlap}) must be below the window size ({self.size})"
            )

    @property
    def stride(self) -> int:
        """The number of samples between the starts of consecutive windows."""
        return self.size - self.overlap


@dataclass(frozen=True)
class DatasetSettings:
    """Settings used to build a dataset version. A label is an index into ``classes``."""

    window_size: int = Windowing.size
    overlap: int = Windowing.overlap
    classes: tuple[str, ...] = CLASSES

    @classmethod
    def from_note(cls, metadata: Mapping[str, Any]) -> DatasetSettings:
        """Load the settings from parsed JSON metadata, ignoring unrelated keys."""
        return cls(
            metadata["window_size"], metadata["overlap"], tuple(metadata["classes"])
        )

    @property
    def windowing(self) -> Windowing:
        """The validated window size and overlap."""
        return Windowing(self.window_size, self.overlap)


@dataclass(frozen=True)
class TrainingSettings:
    """The sixteen settings of a training run.

    ``window_size``, ``overlap`` and ``classes`` default to the dataset version's values, so that a run
    cannot accidentally mislabel its classes.
    """

    epochs: int = 1
    learning_rate: float = 0.01
    train_subjects: tuple[int, ...] = (0, 1, 2, 3)
    validation_subjects: tuple[int, ...] = (4,)
    test_subjects: tuple[int, ...] = (5, 6)
    num_cell_dense1: int = 32
    num_cell_lstm1: int = 32
    num_cell_lstm2: int = 32
    num_cell_lstm3: int = 32
    dropout_rate: float = 0.01
    window_size: int | None = None
    overlap: int | None = None
    environment: str = "Development"
    accuracy_threshold: float = 0.3
    data_version: int | str = LATEST
    classes: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        check_environment(self.environment)
        if min(self.epochs, *self.widths) < 1:
            raise SettingsError("epochs and layer widths must be at least 1")
        if not 0 < self.learning_rate < math.inf:
            raise SettingsError(
                f"the learning rate must be positive, not {self.learning_rate}"
            )
        if not 0 <= self.dropout_rate < 1:
            raise SettingsError(
                f"the dropout rate must lie in [0, 1), not {self.dropout_rate}"
            )
        if not math.isfinite(self.accuracy_threshold):
            raise SettingsError("the accuracy threshold must be a finite number")

    @property
    def subject_lists(self) -> tuple[tuple[int, ...], ...]:
        """The training, validation and test subjects."""
        return (self.train_subjects, self.validation_subjects, self.test_subjects)

    @property
    def widths(self) -> tuple[int, int, int, int]:
        """The number of units in the first linear layer and in the three LSTM layers."""
        return (
            self.num_cell_dense1,
            self.num_cell_lstm1,
            self.num_cell_lstm2,
            self.num_cell_lstm3,
        )

    def with_widths(
        self, dense1: int, lstm1: int, lstm2: int, lstm3: int
    ) -> TrainingSettings:
        """Return a copy with the given layer widths."""
        return replace(
            self,
            num_cell_dense1=dense1,
            num_cell_lstm1=lstm1,
            num_cell_lstm2=lstm2,
            num_cell_lstm3=lstm3,
        )


def check_environment(environment: str) -> None:
    """Raise ``SettingsError`` if ``environment`` is not one of ``ENVIRONMENTS``."""
    if environment not in ENVIRONMENTS:
        raise SettingsError(
            f"the environment must be one of {', '.join(ENVIRONMENTS)}, not {environment!r}"
        )
