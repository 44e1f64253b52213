"""Join-side sizing: broadcast only what has been counted and found small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be shipped whole to every executor.
BROADCAST_ROW_LIMIT = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Counts at most ``max_rows + 1`` rows, so the check itself stays cheap."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its row count is proven below the limit, else ``df``
    unchanged so that the planner falls back to a shuffle join."""
    return F.broadcast(df) if is_small(df, max_rows) else df
