"""Prefix filtering with multiple global token orderings, applied to the sets within a single task.

Two sets that meet the similarity threshold share a prefix token under every ordering. Unrelated sets may do so by
chance under one ordering, but rarely under all of them. Only pairs that pass every filter are verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sensorframe.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    offsets_to_row_indices,
    ranges,
    mix64,
)

N_ORDERS = 3


def compute_prefix_masks(
    tokens: np.ndarray, frequencies: np.ndarray, set_size: int, min_percent: int
) -> np.ndarray:
    """Return a bitmask for each token shared with another set, with one prefix membership bit per ordering.

    Every ordering puts tokens unique to the set first, so they fill the start of each prefix. The first ordering then
    sorts by frequency. The others sort only by the frequency's order of magnitude and break ties pseudorandomly.
    """
    prefix_length = len(tokens) + (-min_percent * set_size // 100) + 1
    magnitudes = np.frexp(frequencies)[1] // 2
    masks = np.zeros(len(tokens), np.int8)
    for order in range(N_ORDERS):
        masks[
            np.lexsort((mix64(tokens + order), magnitudes if order else frequencies))[
                :prefix_length
            ]
        ] |= (1 << order)
    return masks


class SetIndex:
    """A set similarity index over rows with ``n_shingles``, shared ``tokens`` and their prefix bitmasks (``marks``)."""

    def __init__(self, sets: pa.Table, min_percent: int):
        self._sizes = sets["n_shingles"].to_numpy()
        self._min_percent = min_percent
        tokens, offsets = from_lists(sets["tokens"])
        unique_tokens, token_ids = np.unique(tokens, return_inverse=True)
        bitmasks = from_lists(sets["marks"])[0]
        prefix_masks = [bitmasks & (1 << order) > 0 for order in range(N_ORDERS)]
        self._whole = token_ids, offsets
        self._prefixes = [
            (token_ids[mask], lengths_to_offsets(mask)[offsets])
            for mask in prefix_masks
        ]
        self._held = np.zeros(len(unique_tokens), bool)
        first_prefix_ids, first_prefix_offsets = self._prefixes[0]
        self._holders = offsets_to_row_indices(first_prefix_offsets)[
            np.argsort(first_prefix_ids)
        ]
        self._holder_borders = lengths_to_offsets(
            np.bincount(first_prefix_ids, minlength=len(unique_tokens))
        )

    def candidates(self, row: int, eligible: np.ndarray) -> np.ndarray:
        """Return ``eligible`` rows that pass the size filter and share a prefix token with ``row`` in all orderings."""
        token_ids, offsets = self._prefixes[0]
        query_tokens = token_ids[offsets[row] : offsets[row + 1]]
        has_overlap = np.zeros(len(eligible), bool)
        has_overlap[
            self._holders[
                ranges(
                    self._holder_borders[query_tokens],
                    self._holder_borders[query_tokens + 1],
                )
            ]
        ] = True
        candidate_rows = np.flatnonzero(has_overlap & eligible)
        sizes = self._sizes[candidate_rows]
        query_size = self._sizes[row]
        candidate_rows = candidate_rows[
            100 * np.minimum(sizes, query_size)
            >= self._min_percent * np.maximum(sizes, query_size)
        ]
        for prefixes in self._prefixes[1:]:
            candidate_rows = candidate_rows[
                self._n_common(*prefixes, row, candidate_rows) > 0
            ]
        return candidate_rows

    def partners(self, row: int, eligible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold and their Jaccard similarities."""
        candidate_rows = self.candidates(row, eligible)
        intersection_sizes = self._n_common(*self._whole, row, candidate_rows)
        union_sizes = (
            self._sizes[row] + self._sizes[candidate_rows] - intersection_sizes
        )
        meets_threshold = 100 * intersection_sizes >= self._min_percent * union_sizes
        return (
            candidate_rows[meets_threshold],
            (intersection_sizes / union_sizes)[meets_threshold],
        )

    def _n_common(
        self,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        row: int,
        candidate_rows: np.ndarray,
    ) -> np.ndarray:
        if not len(candidate_rows):
            return candidate_rows
        query_tokens = token_ids[offsets[row] : offsets[row + 1]]
        starts = offsets[candidate_rows]
        ends = offsets[candidate_rows + 1]
        self._held[query_tokens] = True
        cumulative_matches = lengths_to_offsets(
            self._held[token_ids[ranges(starts, ends)]]
        )
        self._held[query_tokens] = False
        return np.diff(cumulative_matches[lengths_to_offsets(ends - starts)])


def merge_classes(
    sets: pa.Table, cluster_ids: np.ndarray, join_sides: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge clusters of similar rows on different join sides, keeping the lowest ID. Same-cluster pairs are skipped."""
    index = SetIndex(sets, min_percent)
    cluster_ids = cluster_ids.copy()
    for row in range(len(sets)):
        matched_rows = index.partners(
            row, (join_sides > join_sides[row]) & (cluster_ids != cluster_ids[row])
        )[0]
        if len(matched_rows):
            ids_to_merge = cluster_ids[[row, *matched_rows]]
            cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
    return cluster_ids
