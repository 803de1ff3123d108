"""Parsers for recording paths and manually entered numbers. Malformed input yields null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.functions.signals import finite

# A subject or record number: no leading zero, and short enough to fit in 64 bits.
_NUMBER = "([1-9][0-9]{0,17})"


def parse_subject_folder(folder: Column) -> Column:
    """Parse the zero-based subject id from a folder name. Folder ``S1`` maps to subject 0."""
    return F.regexp_extract(folder, _whole(f"S{_NUMBER}"), 1).try_cast("bigint") - 1


def parse_recording_path(path: Column, classes: Sequence[str]) -> dict[str, Column]:
    """Parse ``S<n>/<activity><r>_<sensor>.mat`` into named fields. All are null if the path does not match."""
    activity_pattern = "|".join(map(re.escape, classes))
    pattern = _whole(rf"S{_NUMBER}/({activity_pattern}){_NUMBER}_(acc|ppg)\.mat")
    subject, activity, record, sensor = (
        F.regexp_extract(path, pattern, group) for group in (1, 2, 3, 4)
    )
    return {
        "subject_id": subject.try_cast("bigint") - 1,
        "activity": F.nullif(activity, F.lit("")),
        "record_id": record.try_cast("bigint"),
        "sensor": F.nullif(sensor, F.lit("")),
    }


def parse_id(text: Column) -> Column:
    """Parse up to 18 digits as a ``bigint``, ignoring surrounding spaces."""
    return _parse(text, "[0-9]{1,18}", "bigint")


def parse_int(text: Column) -> Column:
    """Parse an optional minus sign and up to 9 digits as an ``int``, ignoring surrounding spaces."""
    return _parse(text, "-?[0-9]{1,9}", "int")


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation as a ``double``, ignoring surrounding spaces."""
    return finite(
        _parse(text, r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", "double")
    )


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    # A cast alone is too lenient: it also accepts tabs, "NaN" and "1d".
    return F.when(F.trim(text).rlike(_whole(pattern)), text.try_cast(data_type))


def _whole(pattern: str) -> str:
    # Unlike $, \z does not match before a trailing newline.
    return rf"\A(?:{pattern})\z"
