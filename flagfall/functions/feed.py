"""Column functions for the latency of live feed messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
ON_TIME_SECONDS = 600


def delay_seconds(played_at: Column, received_at: Column) -> Column:
    """Return the seconds between event time and arrival time, or null if either is missing."""
    return (F.unix_micros(received_at) - F.unix_micros(played_at)) / MICROS_PER_SECOND


def is_on_time(delay: Column) -> Column:
    """Check whether the delay is non-null and at most ten minutes. Never returns null."""
    return delay.isNotNull() & (delay <= ON_TIME_SECONDS)
