"""Fixed-width UTC time buckets, aligned to the Unix epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def bucket_number(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the bucket containing the timestamp."""
    return floor_divide(unix_micros(timestamp), bucket_seconds * MICROS_PER_SECOND)


def bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return timestamp_seconds(bucket_index * bucket_seconds)


def floor_time(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round the timestamp down to the start of its bucket."""
    return bucket_start(bucket_number(timestamp, bucket_seconds), bucket_seconds)
