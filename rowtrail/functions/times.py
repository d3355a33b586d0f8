"""Exact time conversions that use integer arithmetic and do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Inclusive bounds of the years 1 to 9999, in epoch microseconds.
MIN_EPOCH_MICROS = -62_135_596_800_000_000
MAX_EPOCH_MICROS = 253_402_300_799_999_999


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        micros.between(MIN_EPOCH_MICROS, MAX_EPOCH_MICROS), F.timestamp_micros(micros)
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        millis.between(MIN_EPOCH_MICROS // 1000, MAX_EPOCH_MICROS // 1000),
        F.timestamp_millis(millis),
    )


def time_bucket_index(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the epoch-aligned bucket that contains a timestamp. Indexes before 1970 are negative."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(width_micros)), F.lit(width_micros)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        time_bucket_index(timestamp, MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        time_bucket_index(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
