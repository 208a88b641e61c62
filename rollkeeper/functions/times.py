"""Arithmetic on ``timestamp_ntz`` that doesn't depend on the session's time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` all convert through the session time zone, which
shifts timestamps that fall into a daylight-saving gap. Casts and intervals don't.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit, month, substring_index, trunc, year

SECONDS_PER_DAY = 86_400

# Preserves microseconds in JSON and CSV, which truncate timestamps to milliseconds by default.
TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A naive ``value`` is treated as UTC; an aware one is converted to UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that decreases as ``timestamp`` increases, for latest-first ordering inside a struct."""
    return timestamp_literal(_EPOCH) - timestamp


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop the fractional seconds from ``timestamp``."""
    return substring_index(timestamp.cast("string"), ".", 1).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return trunc(timestamp.cast("date"), "month")


def months_since(first_month: date, timestamp: Column) -> Column:
    """Return the calendar months from ``first_month`` to a timestamp or date; negative for earlier months."""
    day = timestamp.cast("date")
    return (year(day) - first_month.year) * 12 + month(day) - first_month.month
