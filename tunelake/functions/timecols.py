"""Time conversions that do not depend on the session time zone.

Log times are epoch milliseconds. Results are ``timestamp_ntz`` values holding UTC wall-clock
time, computed by adding to an NTZ epoch, so a session configured for any zone gives the same
answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_utc(ms: ColumnOrName) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def epoch_seconds_utc(ms: ColumnOrName) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` cut down to the whole second."""
    return F.timestamp_add("SECOND", F.floor(_col(ms) / F.lit(1000)), _epoch())


def instant_to_utc(ts: ColumnOrName) -> Column:
    """A zoned ``timestamp`` (an instant) to the UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch())


def hour_start(ts: ColumnOrName) -> Column:
    """The start of the hour holding a ``timestamp_ntz``, without any time-zone conversion
    (``date_trunc`` would return a zoned timestamp read in the session zone)."""
    return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", _epoch(), _col(ts)), _epoch())


def utc_date(ms: ColumnOrName) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_millis_utc(ms))


# Weekday numberings used by the star-schema loads.
WEEKDAY_CONVENTIONS = ("monday0", "sunday0", "sunday1")


def weekday(ts: ColumnOrName, convention: str) -> Column:
    """Day of week under one of three numberings: Monday = 0, Sunday = 0 or Sunday = 1."""
    t = _col(ts)
    if convention == "monday0":
        return F.weekday(t)
    if convention == "sunday0":
        return F.dayofweek(t) - 1
    if convention == "sunday1":
        return F.dayofweek(t)
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def calendar_parts(ts: ColumnOrName, convention: str = "monday0") -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday of a timestamp."""
    t = _col(ts)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday(t, convention).alias("weekday"),
    ]
