"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc`` and ``timestampdiff`` use the session time zone, so daylight saving transitions affect
their results. These functions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")
