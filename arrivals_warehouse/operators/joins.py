"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast after checking that it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows. A larger side is left to the
    planner, which shuffles both sides (and adaptive execution can still switch
    to a broadcast from the measured size).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def never_broadcast(df: DataFrame) -> DataFrame:
    """A side of a join that grows with the input, so that both sides are shuffled whatever its size.

    Spark would otherwise build a table of up to ten million bytes of rows in the driver, several
    times as large there, for each such join.
    """
    return df.hint("merge")


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast for a side whose row count is bounded by construction.

    Used for lookups parsed from fixed line ranges of the code-label file and for
    literal code lists, which cannot hold more rows than their source lines.
    """
    return F.broadcast(df)
