"""Column expressions for processing regex matches within a row."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_CHUNK_SIZE = 256
CHARS_BEFORE, CHARS_AFTER = 32, 12


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly or inside lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative results of ``combine`` over an integer array.

    Appending to an array copies it, so the scan runs in chunks to stay efficient on long arrays.
    """

    def scan_element(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(_last(acc), value)))

    def scan_array(array: Column) -> Column:
        def scan_chunk(acc: Column, offset: Column) -> Column:
            scanned = F.aggregate(
                F.slice(array, offset + 1, SCAN_CHUNK_SIZE),
                F.array(_last(acc)),
                scan_element,
            )
            return F.concat(acc, F.slice(scanned, 2, SCAN_CHUNK_SIZE))

        return F.aggregate(
            F.sequence(F.lit(0), F.size(array), F.lit(SCAN_CHUNK_SIZE)),
            F.array(F.lit(0)),
            scan_chunk,
        )

    return evaluate_once(values, scan_array)


def find_regex_matches(text: Column, pattern: str, prefilter: Column) -> Column:
    """Return the leftmost non-overlapping matches, or an empty array where the cheaper ``prefilter`` check fails.

    Each match has a ``value``, ``start`` and exclusive ``end`` offsets in code points, and ``before`` and ``after``
    context that stops at the adjacent match. The pattern must not match the empty string.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match_struct(ends: Column, value: Column, i: Column) -> Column:
            return F.struct(
                value.alias("value"),
                (ends[i + 1] - F.length(value)).alias("start"),
                ends[i + 1].alias("end"),
                F.right(gaps[i], F.lit(CHARS_BEFORE)).alias("before"),
                F.left(gaps[i + 1], F.lit(CHARS_AFTER)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        offsets = prefix_scan(segment_lengths, operator.add)
        return evaluate_once(
            offsets,
            lambda ends: F.transform(
                values, lambda value, i: build_match_struct(ends, value, i)
            ),
        )

    def locate_matches_or_empty(values: Column) -> Column:
        matches = evaluate_once(
            F.split(text, pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return evaluate_once(
        F.when(prefilter, F.regexp_extract_all(text, F.lit(pattern), 0)),
        locate_matches_or_empty,
    )


def _last(values: Column) -> Column:
    return F.element_at(values, -1)
