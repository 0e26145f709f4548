"""Sets of values that many rows have together."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of the bit strings that a task gathers before it passes them on; few enough to stay in a processor's cache.
BLOCK_BYTES = 4 << 20

#: Columns by their number, each with one of its values.
Value = tuple[int, str]


def frequent_values(df: DataFrame, enough: int) -> dict[Value, int]:
    """The values that at least so many rows have, with the number of these rows."""
    cells = F.array(*(F.struct(F.lit(k).alias("at"), F.col(c).alias("value")) for k, c in enumerate(df.columns)))
    counted = df.select(F.inline(cells)).where("value is not null").groupBy("at", "value").count().where(F.col("count") >= enough)
    return {(r["at"], r["value"]): r["count"] for r in counted.collect()}


def value_bits(df: DataFrame, values: Sequence[Value]) -> DataFrame:
    """Blocks of rows as bits: for each value, which rows of the block have it. values are in order of columns."""
    columns = [(k, pa.array([v for _, v in own], pa.string())) for k, own in groupby(values, key=lambda v: v[0])]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"bits": pa.array([np.concatenate(parts, axis=1).tobytes()], pa.binary())})

        for batch in batches:
            has = np.zeros((len(values), -(-batch.num_rows // 64) * 64), bool)
            first = 0
            for k, own in columns:
                place = pc.fill_null(pc.index_in(batch.column(k), own, skip_nulls=True), -1).to_numpy()
                has[first : first + len(own), : batch.num_rows] = place == np.arange(len(own))[:, None]
                first += len(own)
            parts.append(np.packbits(has, axis=1))
            size += parts[-1].nbytes
            if size > BLOCK_BYTES:
                yield block()
                parts, size = [], 0
        if size:
            yield block()

    return df.mapInArrow(pack, "bits binary")


def count_grown(bits: DataFrame, n_values: int, grown: Sequence[tuple[tuple[int, ...], list[int]]]) -> list[int]:
    """The rows that have a set and one more value, for each set of grown and each of the values beside it."""
    ends = np.cumsum([0, *(len(more) for _, more in grown)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(ends[-1], np.int64)
        for block in (b for batch in batches for b in batch.column("bits")):
            has = np.frombuffer(block.as_buffer(), np.uint64).reshape(n_values, -1)
            for (own, more), at in zip(grown, ends):
                rows[at : at + len(more)] += np.bitwise_count(has[more] & np.bitwise_and.reduce(has[list(own)])).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(rows)), "n": rows})

    found = bits.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    return [n for _, n in sorted(found)]


def frequent_sets(bits: DataFrame, values: Sequence[Value], enough: int) -> dict[tuple[int, ...], int]:
    """Sets of two or more values, by their places in values, that at least so many rows have, with the number of these rows.

    Patterns grow by one value at a time, and only those that are frequent themselves grow further. All
    rows are counted for each length, by their bits. The sets pass through the driver; for m columns there are
    at most 2^m sets for each row that is left when the table is divided by enough, however large it is.
    """
    found: dict[tuple[int, ...], int] = {}
    last = [(k,) for k in range(len(values))]
    while last:
        grown = []
        for _, group in groupby(last, key=lambda s: s[:-1]):
            family = list(group)
            for k, own in enumerate(family):
                more = [s[-1] for s in family[k + 1 :] if values[s[-1]][0] != values[own[-1]][0]]
                if more:
                    grown.append((own, more))
        if not grown:
            break
        sets = [(*own, v) for own, more in grown for v in more]
        counted = {s: n for s, n in zip(sets, count_grown(bits, len(values), grown), strict=True) if n >= enough}
        found |= counted
        last = sorted(counted)
    return found
