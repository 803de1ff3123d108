"""Two-stage processing of a corpus of recordings, read from either files or sensor feeds.

The first stage validates the recordings and counts their windows, which determines what is quarantined and how
classes are balanced. The second packs the channel values into blocks, then extracts, prepares and replicates the
windows within each block's partition.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.operators import alignment, balancing, fusion, inventory, window_counts
from sensorframe.operators.blocks import (
    BlockLayout,
    extract_selected_windows,
    pack_blocks,
)
from sensorframe.operators.skew import explode_range, lookup_join
from sensorframe.schemas import RECORDING_KEY
from sensorframe.settings import DatasetSettings
from sensorframe.sources import decoding
from sensorframe.storage import checkpoint

# Maximum oversampling factor for replicating a window in the task that extracted it, without another shuffle.
COPIES_IN_PLACE = 64


class Corpus(ABC):
    """Validated recordings whose channel values have not yet been packed into blocks."""

    def __init__(self, settings: DatasetSettings) -> None:
        self.settings = settings
        self.layout = BlockLayout.for_windows(settings.windowing)

    @abstractmethod
    def spans(self) -> DataFrame:
        """Return the spans of valid recordings: ``n_windows`` consecutive windows starting at ``first_window``."""

    @abstractmethod
    def subjects(self) -> DataFrame:
        """Return a DataFrame containing every ``subject_id``, including subjects with no windows."""

    @abstractmethod
    def quarantine(self) -> DataFrame:
        """Return the rejected inputs, each with its ``reason``."""

    @abstractmethod
    def blocks(self, recordings: DataFrame | None = None) -> DataFrame:
        """Return the channel values packed into blocks, optionally filtered to ``recordings``."""

    def examples(
        self, plan: DataFrame, prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Extract the windows planned by ``balancing.plan_oversampling``, ``prepare`` each once, and replicate it.

        A single very long recording inflates its subject's oversampling factors. A class with a high factor has few
        windows, so its recordings are read separately and only their windows are reshuffled to distribute replication.
        """
        plan = checkpoint(plan)
        has_low_factor = F.col("factor") <= COPIES_IN_PLACE
        examples = balancing.replicate_windows(
            prepare(self._cut(self.blocks(), plan.where(has_low_factor)))
        )
        high_factor_spans = plan.where(~has_low_factor)
        if high_factor_spans.isEmpty():
            return examples
        high_factor_blocks = self.blocks(
            high_factor_spans.select(*RECORDING_KEY).distinct()
        )
        return examples.unionByName(
            balancing.replicate_windows_distributed(
                prepare(self._cut(high_factor_blocks, high_factor_spans))
            )
        )

    def _cut(self, blocks: DataFrame, spans: DataFrame) -> DataFrame:
        selected_windows = explode_range(
            spans,
            RECORDING_KEY,
            "window_idx",
            F.col("first_window"),
            F.col("n_windows"),
        )
        selected_windows = selected_windows.drop("first_window", "n_windows")
        return extract_selected_windows(
            blocks, selected_windows, RECORDING_KEY, self.settings.windowing
        )


class FileCorpus(Corpus):
    """Corpus backed by the recording files in an input store."""

    def __init__(
        self, files: DataFrame, settings: DatasetSettings = DatasetSettings()
    ) -> None:
        super().__init__(settings)
        self._files = files
        self._decoded = decoding.decode_files(
            inventory.recording_files(files, settings.classes), self.layout
        )
        self._judged = checkpoint(decoding.assign_file_status(self._decoded.files))

    def spans(self) -> DataFrame:
        return decoding.window_spans(self._judged, self.settings.windowing)

    def subjects(self) -> DataFrame:
        return inventory.subjects_with_files(self._files)

    def quarantine(self) -> DataFrame:
        return decoding.get_rejected_files(self._judged)

    def blocks(self, recordings: DataFrame | None = None) -> DataFrame:
        blocks = self._decoded.blocks
        if recordings is not None:
            blocks = lookup_join(
                blocks, recordings, RECORDING_KEY, "left_semi", spread_by=["block"]
            )
        return decoding.fuse_blocks(blocks)


class FeedCorpus(Corpus):
    """Corpus backed by the two row-per-sample feeds. See ``pack_blocks`` for ``bundled``."""

    def __init__(
        self,
        acc: DataFrame,
        ppg: DataFrame,
        settings: DatasetSettings = DatasetSettings(),
        *,
        bundled: bool = False,
    ) -> None:
        super().__init__(settings)
        self._bundled = bundled
        self._feeds = fusion.label_feeds(acc, ppg, settings.classes)
        self._stretches = checkpoint(window_counts.find_contiguous_ranges(acc, ppg))

    def spans(self) -> DataFrame:
        return checkpoint(
            window_counts.compute_window_spans(
                self._stretches, self.settings.windowing, self.settings.classes
            )
        )

    def subjects(self) -> DataFrame:
        return self._stretches

    def quarantine(self) -> DataFrame:
        recordings = window_counts.count_recording_windows(
            self._stretches, self.settings.windowing, self.settings.classes
        )
        return alignment.find_dropped_recordings(recordings)

    def blocks(self, recordings: DataFrame | None = None) -> DataFrame:
        feeds = self._feeds
        if recordings is not None:
            feeds = [
                lookup_join(
                    feed,
                    recordings,
                    RECORDING_KEY,
                    "left_semi",
                    spread_by=["sample_idx"],
                )
                for feed in feeds
            ]
        return pack_blocks(feeds, RECORDING_KEY, self.layout, bundled=self._bundled)
