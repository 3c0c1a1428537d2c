"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def timestamp_lit(value: date | datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal. Dates map to midnight, and naive datetimes are treated as UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / 3600


def epoch_micros(timestamp: Column) -> Column:
    return (
        (timestamp - timestamp_lit(EPOCH)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")
