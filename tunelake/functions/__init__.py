"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay in
whole-stage code generation and never start a Python worker."""

from tunelake.functions.coerce import approx_distinct, as_int, hash_key, truncate_scale, whole_seconds
from tunelake.functions.timecols import (
    calendar_parts,
    epoch_millis_utc,
    epoch_seconds_utc,
    hour_start,
    instant_to_utc,
    utc_date,
    weekday,
)

__all__ = [
    "approx_distinct",
    "as_int",
    "calendar_parts",
    "epoch_millis_utc",
    "epoch_seconds_utc",
    "hash_key",
    "hour_start",
    "instant_to_utc",
    "truncate_scale",
    "utc_date",
    "weekday",
    "whole_seconds",
]
