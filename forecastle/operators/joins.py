"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest reference table (rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_or_distinct(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Key list for a semi or anti join: broadcast as is when small (duplicates do not change
    such a join), else deduplicated for a shuffled join."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df.distinct()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    Larger tables are returned unchanged, so the planner falls back to a shuffled join
    (adaptive execution still splits skewed partitions there).
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
