"""Coercions and keys: text to numbers without failing, fixed decimal scales, hashed keys."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_int(c: Column | str) -> Column:
    """Text or number to ``int``; values that are not whole numbers in range become NULL."""
    return _col(c).try_cast("int")


def truncate_scale(c: Column | str, scale: int = 0, mode: str = "truncate") -> Column:
    """Fit a number to ``scale`` decimals, cutting toward zero (``truncate``) or rounding half up.

    Bulk loads that name no rounding option cut toward zero, so x.75 and x.25 both give x.
    """
    x = _col(c)
    if mode == "truncate":
        if not scale:
            return F.when(x < 0, F.ceil(x)).otherwise(F.floor(x)).cast("bigint")
        # As decimals: in binary, 0.29 * 100 is just below 29.
        exact = x.cast("string").cast("decimal(38,18)")
        cut = F.when(exact < 0, F.ceil(exact, F.lit(scale))).otherwise(F.floor(exact, F.lit(scale)))
        return cut.cast("double")
    if mode == "round":
        return F.round(x, scale)
    raise ValueError(f"unknown mode {mode!r}")


def whole_seconds(c: Column | str) -> Column:
    """A duration in seconds cut toward zero to a whole number of seconds."""
    return truncate_scale(c, 0, "truncate")


def hash_key(session_id: Column | str, start_time: Column | str) -> Column:
    """Lower-case MD5 hex of the session id text followed by the time as 'yyyy-MM-dd HH:mm:ss'.

    NULL when either input is NULL. The key repeats when two plays share a session and second.
    """
    return F.md5(
        F.concat(
            _col(session_id).cast("string"),
            F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss"),
        )
    )


def approx_distinct(c: Column | str, rsd: float = 0.005) -> Column:
    """HyperLogLog distinct count of ``c`` with relative standard deviation ``rsd`` at most.

    The sketch of a small group holds little more than its values, so many small groups are cheap."""
    registers = math.ceil(math.log2((1.04 / rsd) ** 2))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_col(c).cast("string"), F.lit(registers))), F.lit(0))
