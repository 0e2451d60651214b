"""Date and time expressions.

``as_of`` stands in for the wall clock, so reruns give the same answer.
Elapsed time is measured in microseconds so that fractional and whole
24-hour days come out exactly, which ``datediff`` (calendar days) and
``timestampdiff`` (truncation) do not give.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-01-01 00:00:00"
MICROS_PER_DAY = 86_400_000_000


def ts_lit(value: str) -> Column:
    """A UTC timestamp literal, whatever the session time zone."""
    return F.lit(value + "Z").cast("timestamp")


def whole_days(later: Column, earlier: Column) -> Column:
    """Floor of (later - earlier) in whole 24-hour periods, as bigint."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def fractional_days(later: Column, earlier: Column) -> Column:
    """(later - earlier) in days, fractional."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_DAY))
