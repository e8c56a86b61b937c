"""Time arithmetic on timestamps: whole days, clamping and grid ticks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_SECOND)).cast("long")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour days elapsed (not midnights crossed)."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("long")


def backfill_days(start: Column, end: Column, cap: int = 30) -> Column:
    """History to request for a gap: whole days elapsed plus one, clamped to 1..cap."""
    return F.least(F.greatest(whole_days(start, end) + 1, F.lit(1)), F.lit(cap)).cast("int")


def floor_to(ts: Column, step_seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``step_seconds`` since the epoch."""
    step = step_seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def ceil_to(ts: Column, step_seconds: int) -> Column:
    """``ts`` rounded up to a multiple of ``step_seconds`` since the epoch."""
    step = step_seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.ceil(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))
