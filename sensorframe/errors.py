"""Library exceptions. Jobs quarantine invalid data by default and fail on it only in strict mode."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 5


class SensorframeError(Exception):
    """Base exception for jobs that cannot run with the given settings or data."""


class SettingsError(SensorframeError, ValueError):
    """A setting is invalid or conflicts with other settings."""


class SchemaError(SensorframeError, ValueError):
    """A column declared in the table schema is missing or has the wrong type."""


class DataError(SensorframeError, ValueError):
    """The data failed a validation check requested by the caller."""


class UnknownVersionError(SensorframeError, LookupError):
    """The requested dataset or model version does not exist."""


def raise_on_invalid_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise a ``DataError`` with a few example rows if ``invalid_df`` is not empty."""
    examples = [row.asDict() for row in invalid_df.take(MAX_ERROR_EXAMPLES)]
    if examples:
        raise DataError(f"{message}, for example: {examples}")
