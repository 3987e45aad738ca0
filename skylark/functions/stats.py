"""Small numeric expressions shared by the profiling and feature operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(col: Column | str) -> Column:
    """The value with NaN turned into NULL, so aggregates skip it like a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def sd_or_zero(col: Column | str) -> Column:
    """Sample standard deviation (divisor n - 1) that is 0 for a single value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) == 1, F.lit(0.0)).otherwise(F.stddev_samp(c))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def floor_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds``-long interval holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / seconds) * seconds)
