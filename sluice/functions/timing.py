"""Event time, processing time and window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(ts_seconds: Column) -> Column:
    """Event-time timestamp from epoch seconds (null stays null)."""
    return F.timestamp_seconds(ts_seconds)


def seconds_to_micros(seconds: int | float) -> int:
    return int(round(seconds * 1_000_000))


def interval(seconds: int | float) -> str:
    """Spark interval text for a number of seconds, for ``window`` and watermarks."""
    if float(seconds).is_integer():
        return f"{int(seconds)} seconds"
    return f"{seconds_to_micros(seconds)} microseconds"
