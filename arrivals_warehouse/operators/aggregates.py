"""Aggregates and rankings shared by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_distinct_null_as_value(c: Column | str) -> Column:
    """Exact distinct count in which null counts as one value when present."""
    c = F.col(c) if isinstance(c, str) else c
    return F.count_distinct(F.struct(c.alias("v")))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in that order.

    The cut happens first (a distributed take-ordered), so the numbering window
    sees at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Dense 1, 2, 3 ... numbering within each partition, with no shared ranks."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
