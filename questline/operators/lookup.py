"""Joins against small lookup tables (places, games) with a checked size.

A lookup side is broadcast only after counting that it stays under a row bound;
a larger one falls back to an ordinary join that Spark plans as a shuffle, so a
lookup that grows with the data can never exhaust executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if(df: DataFrame, bounded: bool) -> DataFrame:
    """Broadcast a lookup already known to be bounded, e.g. a subset of a checked table."""
    return F.broadcast(df) if bounded else df
