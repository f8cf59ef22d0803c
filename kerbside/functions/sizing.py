"""Size-checked broadcasting.

A side is broadcast only when its row count has been checked against a
bound; beyond the bound the join stays a shuffle join, which adaptive
execution may still convert or split for skew at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (rows) that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows
