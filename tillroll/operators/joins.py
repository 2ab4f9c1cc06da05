"""Broadcasting a join side only after checking its size.

The planner estimates a filtered scan as large as the whole table, so a
selective lookup (one customer's receipt ids, the customers with one first
name) would be joined by shuffling both sides. Counting the side first proves
the bound; past it the join is left to the planner and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a key side that may be broadcast to every executor.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df
