"""Expressions over UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROS_PER_SECOND = 1_000_000


def utc_timestamp(dt: datetime | None = None) -> Column:
    """Return a timestamp literal, defaulting to now. Naive datetimes are treated as UTC."""
    dt = dt or datetime.now(UTC)
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in decimal seconds."""
    return (end - start).cast("decimal(19,6)")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (seconds_between(F.expr(_EPOCH), timestamp) * _MICROS_PER_SECOND).cast(
        "long"
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros
