"""Small column helpers: time bounds, money in cents, key structs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value) -> Column:
    """A zone-less timestamp literal; a date means midnight."""
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def in_period(col: str | Column, start, end, closed: str = "left") -> Column:
    """``col`` within a period; ``closed`` is 'left' [s, e), 'right' (s, e] or 'both' [s, e]."""
    c = F.col(col) if isinstance(col, str) else col
    lo = c >= ts(start) if closed in ("left", "both") else c > ts(start)
    hi = c < ts(end) if closed == "left" else c <= ts(end)
    return lo & hi


def cents(col: str | Column) -> Column:
    """A decimal(18,2) amount as whole cents (bigint), exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(100)).cast("bigint")


def money(col: str | Column) -> Column:
    """Whole cents back to decimal(18,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def idiv(num: Column, den: Column) -> Column:
    """Integer division that is null on a zero or null denominator."""
    return F.when(den != 0, F.floor(num / den)).cast("bigint")
