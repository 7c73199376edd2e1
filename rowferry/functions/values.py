"""Bulk load normalisation: empty strings become null and timestamps are truncated to seconds.

No expression here depends on the session time zone, so wall-clock times that fall in a daylight
saving gap are preserved.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_trunc, expr, substring_index, when
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)

_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return when(text != "", text)


def floor_timestamp_ntz(timestamp: Column, seconds: int = 1) -> Column:
    """Round a `timestamp_ntz` down to a multiple of `seconds`.

    Avoids `date_trunc`, which would convert the value through the session time zone.
    """
    origin = expr(_YEAR_ONE)
    elapsed = (timestamp - origin).cast("bigint")
    if seconds > 1:
        elapsed = elapsed - elapsed % seconds
    return origin + elapsed.cast("interval second")


def truncate_to_seconds(timestamp: Column, data_type: DataType) -> Column:
    """Truncate a timestamp to whole seconds, never rounding up."""
    if isinstance(data_type, TimestampType):
        return date_trunc("second", timestamp)
    return floor_timestamp_ntz(timestamp)


def normalise_value(value: Column, data_type: DataType) -> Column:
    """Normalise a value to match what a bulk load stores."""
    if isinstance(data_type, StringType):
        return empty_to_null(value)
    if isinstance(data_type, TIMESTAMP_TYPES):
        return truncate_to_seconds(value, data_type)
    return value


def calendar_month(value: Column) -> Column:
    """Format a date or timestamp as `yyyy-MM`."""
    return substring_index(value.cast("date").cast("string"), "-", 2)
