"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension table that may be shipped to every task.  A station or
# file directory row is a few hundred bytes, so this stays well under the
# memory a broadcast may take; larger dimensions fall back to a shuffle join,
# where adaptive execution splits skewed partitions.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(dim)`` if it has at most ``max_rows`` rows, else ``dim`` unchanged.

    Counting the dimension is one small job over a small table; it turns
    the broadcast from an assumption into a checked bound.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
