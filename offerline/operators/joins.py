"""Join helpers that keep broadcasts behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (in rows) that is ever shipped whole to every executor.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only if it provably holds at most ``max_rows``.

    The check runs a ``limit(max_rows + 1).count()`` job, which reads at most
    that many rows.  A larger side is returned unhinted, so Spark falls back
    to a shuffle join sized by AQE.
    """
    return counted_broadcast(df, max_rows)[0]


def counted_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, int]:
    """:func:`bounded_broadcast` that also returns the rows counted (at most ``max_rows + 1``)."""
    n = df.limit(max_rows + 1).count()
    return (F.broadcast(df) if n <= max_rows else df), n
