"""Time arithmetic on timestamp columns (microsecond exact, no time-zone shifts)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_hours(ts, hours: int) -> Column:
    """``ts + hours`` as an interval addition (keeps the timestamp type)."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(int(hours)))


def whole_hours_between(start, end) -> Column:
    """Whole elapsed hours from ``start`` to ``end`` (truncated toward zero)."""
    return F.timestamp_diff("HOUR", _col(start), _col(end))


def hours_between(start, end) -> Column:
    """Fractional hours from ``start`` to ``end`` at microsecond precision."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_HOUR)
