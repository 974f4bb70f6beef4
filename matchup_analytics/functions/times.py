"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc`` and ``unix_micros`` would convert these values using the session time zone, shifting any that
fall in a daylight-saving gap. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, minute


def floor_time(timestamp_column: str, minutes: int = 60) -> Column:
    """Round a timestamp down to the start of its bucket. Buckets are ``minutes`` long and aligned to midnight."""
    minute_of_day = hour(timestamp_column) * 60 + minute(timestamp_column)
    midnight = col(timestamp_column).cast("date").cast("timestamp_ntz")
    return midnight + expr("INTERVAL 1 MINUTE") * (
        minute_of_day - minute_of_day % minutes
    )


def seconds_between(start_column: str, end_column: str) -> Column:
    """Return ``end_column`` minus ``start_column`` in seconds, with microsecond precision."""
    elapsed = (col(end_column) - col(start_column)).cast("interval second")
    return elapsed.cast("decimal(18,6)").cast("double")
