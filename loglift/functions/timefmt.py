"""Epoch numbers to date and time strings, independent of the session time zone.

Event logs carry times as epoch milliseconds or seconds.  The loading jobs store
them as text: ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss``.  Spark's
``from_unixtime`` and ``date_format`` follow the session time zone, so the same
job would write different dates on differently configured clusters.  Here the
whole seconds are added to a ``TIMESTAMP_NTZ`` epoch, shifted into the wanted
zone with ``convert_timezone`` and cast to text, which no session setting
touches.  Values outside the years 1 to 9999 (typically milliseconds passed
where seconds are expected) give NULL instead of an error or a garbage year.

All helpers return Catalyst expressions, so they stay inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglift.functions.columns import as_column

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 (UTC).
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

_UNIT_DIVISOR = {"s": 1, "ms": 1000, "us": 1000000}


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def truncating_div(c, divisor: int) -> Column:
    """Integer division that cuts toward zero, like a cast of ``c / divisor`` to long.

    ``a - a % d`` is an exact multiple of ``d`` carrying the sign of ``a``
    (remainder, not modulo), so the division below has no fractional part.
    """
    col = as_column(c).cast("long")
    if divisor == 1:
        return col
    d = F.lit(divisor).cast("long")
    return ((col - col % d) / d).cast("long")


def epoch_seconds(c, unit: str = "ms") -> Column:
    """Whole epoch seconds of an epoch value in ``unit`` ('s', 'ms' or 'us')."""
    return truncating_div(c, _UNIT_DIVISOR[unit])


def local_timestamp(c, unit: str = "ms", tz: str = "UTC") -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` in zone ``tz``; NULL outside the years 1-9999."""
    sec = epoch_seconds(c, unit)
    in_range = sec.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    utc = F.timestamp_add("SECOND", sec, _epoch())
    wall = utc if tz.upper() == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    return F.when(in_range, wall)


def epoch_time(c, unit: str = "ms", tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an epoch value, sub-second part cut off."""
    return local_timestamp(c, unit, tz).cast("string")


def epoch_date(c, unit: str = "ms", tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` text of an epoch value."""
    return local_timestamp(c, unit, tz).cast("date").cast("string")


def elapsed_ms(end_ms, start_s) -> Column:
    """``end_ms - 1000 * start_s``; negative kept, NULL on NULL input or 64-bit overflow."""
    start_ms = F.try_multiply(as_column(start_s).cast("long"), F.lit(1000).cast("long"))
    return F.try_subtract(as_column(end_ms).cast("long"), start_ms)


def millis_timestamp(c) -> Column:
    """An epoch-millisecond value as a ``TIMESTAMP`` instant with millisecond precision."""
    return F.timestamp_millis(as_column(c).cast("long"))

