"""Stateful streaming operators that keep state per block of sample positions.

Spark's built-in ``dropDuplicates`` and stream-stream joins keep one state row per sample, indefinitely if there is no
watermark. Here each block has one state row: a bitmap of finished items and a buffer of pending samples. Rows are
deduplicated and packed before the shuffle, so neither long recordings nor heavy duplication cause skew.

A feed has the columns ``keys``, ``sample_idx``, and one or more value columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorframe.operators.blocks import BlockLayout, assign_blocks
from sensorframe.settings import Windowing
from sensorframe.streaming import packets

# Counting stores one bit per sample and buffers no samples, so it can use large blocks.
COUNTING_BLOCK_BITS = 16


@dataclass
class _BlockState:
    """In-memory state of a block: a mask of ``finished`` items and each feed's samples, sorted by position."""

    number: int
    finished: np.ndarray
    samples: list[np.ndarray]

    def delivered_by_all(self, n_positions: int) -> np.ndarray:
        """Return a boolean mask of the positions present in every feed."""
        return sum(
            np.bincount(feed["position"], minlength=n_positions)
            for feed in self.samples
        ) == len(self.samples)

    def values_at(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each feed's value columns at ``positions``, which must be present in every feed."""
        for feed in self.samples:
            yield from _value_columns(
                feed.take(feed["position"].searchsorted(positions))
            ).values()


# Marks a block's completed items as finished, evicts samples no longer needed, and returns new rows in columnar form.
_BlockProcessor = Callable[[_BlockState], Mapping[str, Sequence]]


def join_feed_samples(feeds: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Emit each ``sample_idx`` once per key, with all value columns, as soon as it has arrived in every feed."""
    layout = BlockLayout()
    dtype = packets.build_record_dtype(
        [("sample_idx", "bigint"), *_value_types(feeds, keys)]
    )

    def process_block(block: _BlockState) -> dict:
        new_positions = np.flatnonzero(
            block.delivered_by_all(layout.length) & ~block.finished
        )
        matched = np.rec.fromarrays(
            [
                block.number * layout.length + new_positions,
                *block.values_at(new_positions),
            ],
            dtype,
        )
        block.finished[new_positions] = True
        block.samples = [
            feed.compress(~block.finished[feed["position"]]) for feed in block.samples
        ]
        return {"payload": packets.to_payloads(matched)}

    return packets.unpack(
        _apply_per_block(
            feeds, keys, layout, layout.length, process_block, "payload binary"
        ),
        keys,
        dtype,
    )


def emit_complete_windows(
    feeds: Sequence[DataFrame], keys: Sequence[str], windowing: Windowing
) -> DataFrame:
    """Emit each window once per key, as soon as all its samples have arrived in every feed."""
    layout = BlockLayout.for_windows(windowing)
    starts = np.arange(0, layout.length, windowing.stride)
    ends = starts + windowing.size
    array_fields = [
        (name, "f8", (windowing.size,)) for name, _ in _value_types(feeds, keys)
    ]
    dtype = np.dtype([("window_idx", "i8"), *array_fields])

    def filter_to_windows(window_mask: np.ndarray, feed: np.ndarray) -> np.ndarray:
        n_started, n_ended = (
            bounds[window_mask].searchsorted(feed["position"], "right")
            for bounds in (starts, ends)
        )
        return feed.compress(n_started > n_ended)

    def process_block(block: _BlockState) -> dict:
        matched_positions = np.flatnonzero(
            block.delivered_by_all(layout.length + layout.after)
        )
        is_complete = (
            matched_positions.searchsorted(ends)
            - matched_positions.searchsorted(starts)
            == windowing.size
        )
        new_indices = np.flatnonzero(is_complete & ~block.finished)
        channels = block.values_at(
            starts[new_indices, None] + np.arange(windowing.size)
        )
        windows = np.rec.fromarrays(
            [block.number * len(starts) + new_indices, *channels], dtype
        )
        block.finished[new_indices] = True
        block.samples = [
            filter_to_windows(~block.finished, feed) for feed in block.samples
        ]
        return {"payload": packets.to_payloads(windows)}

    return packets.unpack(
        _apply_per_block(
            feeds, keys, layout, len(starts), process_block, "payload binary"
        ),
        keys,
        dtype,
    )


def count_new_samples(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count previously unseen samples, grouped by key and values.

    Each row represents ``n_samples`` samples with equal values, the last at ``last_idx``. Summing over the stream
    therefore counts every sample exactly once, regardless of duplicate deliveries.
    """
    layout = BlockLayout(length=1 << COUNTING_BLOCK_BITS)

    def process_block(block: _BlockState) -> dict:
        (incoming,) = block.samples
        new_samples = incoming.compress(~block.finished[incoming["position"]])
        block.finished[new_samples["position"]] = True
        block.samples = [incoming[:0]]
        # The sort is stable, so the last sample in each group of equal values has the highest position.
        new_samples = new_samples.take(
            np.lexsort(list(_value_columns(new_samples).values()))
        )
        is_last = np.ones(len(new_samples), bool)
        is_last[:-1] = np.any(
            [
                column[1:] != column[:-1]
                for column in _value_columns(new_samples).values()
            ],
            axis=0,
        )
        return {
            "n_samples": np.diff(np.flatnonzero(is_last), prepend=-1),
            "last_idx": block.number * layout.length
            + new_samples["position"][is_last].astype(np.int64),
            **_value_columns(new_samples.compress(is_last)),
        }

    values_ddl = "".join(
        f", {name} {data_type}" for name, data_type in _value_types([feed], keys)
    )
    return _apply_per_block(
        [feed],
        keys,
        layout,
        layout.length,
        process_block,
        f"n_samples bigint, last_idx bigint{values_ddl}",
    )


def _apply_per_block(
    feeds: Sequence[DataFrame],
    keys: Sequence[str],
    layout: BlockLayout,
    n_items: int,
    process_block: _BlockProcessor,
    output_ddl: str,
) -> DataFrame:
    """Run ``process_block`` on each block with new data in a micro-batch. Each block tracks ``n_items`` items."""
    block_key = [*keys, "block"]
    dtypes = [
        packets.build_record_dtype([("position", "int"), *_value_types([feed], keys)])
        for feed in feeds
    ]

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bitmap, *buffers = state.get if state.exists else [b""] * (1 + len(dtypes))
        finished = np.unpackbits(
            np.frombuffer(bitmap + b"\0", np.uint8), count=n_items
        ).astype(bool)
        block = _BlockState(
            int(key[-1]), finished, list(map(np.frombuffer, buffers, dtypes))
        )
        for batch in batches:
            feed_ids, payloads = batch["feed"].to_numpy(), batch["payload"].to_numpy()
            block.samples = [
                _merge_samples(buffered, payloads[feed_ids == i])
                for i, buffered in enumerate(block.samples)
            ]
        output_columns = process_block(block)
        state.update(
            (
                np.packbits(block.finished).tobytes().rstrip(b"\0"),
                *map(np.ndarray.tobytes, block.samples),
            )
        )
        yield pd.DataFrame({**dict(zip(keys, key)), **output_columns})

    packed_feeds = (
        packets.pack_samples(assign_blocks(feed, layout), block_key, dtype).withColumn(
            "feed", F.lit(feed_id)
        )
        for feed_id, (feed, dtype) in enumerate(zip(feeds, dtypes))
    )
    output_schema = f"{packets.key_columns_ddl(feeds[0], keys)}, {output_ddl}"
    state_schema = "finished binary" + "".join(
        f", waiting_{feed_id} binary" for feed_id in range(len(feeds))
    )
    by_block = reduce(DataFrame.union, packed_feeds).groupBy(*block_key)
    return by_block.applyInPandasWithState(
        update_state, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _merge_samples(buffered: np.ndarray, payloads: Sequence[bytes]) -> np.ndarray:
    samples = np.frombuffer(b"".join([buffered.tobytes(), *payloads]), buffered.dtype)
    return samples.take(np.unique(samples["position"], return_index=True)[1])


def _value_columns(samples: np.ndarray) -> dict[str, np.ndarray]:
    return {name: samples[name] for name in samples.dtype.names if name != "position"}


def _value_types(
    feeds: Sequence[DataFrame], keys: Sequence[str]
) -> list[tuple[str, str]]:
    return [
        column
        for feed in feeds
        for column in feed.dtypes
        if column[0] not in (*keys, "sample_idx")
    ]
