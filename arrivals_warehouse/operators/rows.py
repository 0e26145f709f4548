"""Keeping one row per key, chosen by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import bounded_broadcast

#: The sketch of repeated keys has 2^19 numbers of 64 bits, 4 MB at any number of rows.
_WORD_BITS = 19

#: Rows in a task where they are all held in memory.
ROWS_PER_TASK = 500_000


def pick_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
    tasks: int = 1,
) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending, nulls first).

    Implemented as ``min`` over a struct of the order keys followed by the kept
    columns, so ties on ``order`` are broken by the columns themselves, in the
    given order. ``min`` is combined map-side, so a key repeated many times is
    reduced to one row per task before the shuffle and no group is collected
    into one task.

    The rows of a task are sorted for that. Tables of several ``tasks`` (see ``tasks_for``) are therefore
    dealt before, by key and by stretches of rows, so that the rows to sort don't grow with the files
    that a task reads, and a key repeated many times is still reduced in many places.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    fields += [F.col(f"`{c}`").alias(c) for c in columns]
    best = df.select(*keys, F.struct(*fields).alias("__best"))
    if tasks > 1:
        stretch = F.floor(F.monotonically_increasing_id() / ROWS_PER_TASK).alias("__stretch")
        dealt = best.select("*", stretch).repartition(tasks, *keys, "__stretch")
        best = dealt.groupBy(*keys, "__stretch").agg(F.min("__best").alias("__best")).repartition(tasks, *keys)
    best = best.groupBy(*keys).agg(F.min("__best").alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in columns])


def tasks_for(df: DataFrame) -> int:
    """Into how many tasks the rows of ``df`` are dealt, so that a task holds no more of them when the table grows.

    Spark joins small shuffle partitions by their compressed size, and ids compress so well that one task can
    get tens of millions of them; a number of partitions that is asked for stays.
    """
    return df.count() // ROWS_PER_TASK + 1


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key no other row has, and the rest: all rows of repeated keys and a few single ones.

    Only the keys are shuffled, to count them. Each repeated key sets the three bits that it hashes to in one word of a
    sketch of fixed size, and a row whose bits are not all set is single. With very many repeated keys more
    single rows end up in the rest, but never a repeated one among the single rows.
    """
    place = F.xxhash64(key)
    word = F.shiftrightunsigned(place, 64 - _WORD_BITS).alias("__word")
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(place, at).bitwiseAND(63).cast("int")) for at in (0, 6, 12)]
    own = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).alias("__own")
    repeated = df.select(key).repartition(tasks_for(df), key).groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(word, own)
    sketch = bounded_broadcast(repeated.groupBy("__word").agg(F.bit_or("__own").alias("__bits")))
    marked = df.select("*", word, own).join(sketch, "__word", "left")
    is_set = F.coalesce(F.col("__bits").bitwiseAND(F.col("__own")) == F.col("__own"), F.lit(False))
    return marked.where(~is_set).select(*df.columns), marked.where(is_set).select(*df.columns)
