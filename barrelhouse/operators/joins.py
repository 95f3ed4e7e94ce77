"""Joins against dimension-sized tables.

A side is broadcast only after its row count has been checked against a bound; a larger
side falls back to a shuffled join. The check reads at most ``max_rows + 1`` rows, so it
stays cheap whatever the table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (counties, stores, items, days) stay far below this many rows.
DEFAULT_BROADCAST_ROWS = 500_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a dimension-sized ``small`` side, broadcasting it when checked small."""
    return big.join(small_side(small, max_rows), on, how)
