"""Broadcast a join side only when its size is proven small.

A lookup's size is proven by counting at most ``max_rows + 1`` of its rows (a
bounded action that stops early); above the bound the frame is returned as is
and Spark plans a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound for lookup sides (zones, days of a calendar, weather days).
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_known(df: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a frame whose row count is known from its construction (e.g. a generated calendar)."""
    return F.broadcast(df) if rows <= max_rows else df
