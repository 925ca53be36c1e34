"""Time helpers for timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(unit: str, col: Column) -> Column:
    """`col` truncated to `unit` ('hour', 'day' ...), keeping the type
    timestamp without time zone (date_trunc alone returns a zoned type)."""
    return F.date_trunc(unit, col).cast("timestamp_ntz")
