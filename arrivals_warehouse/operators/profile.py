"""Column profiles from plain grouped counts, which Spark combines before it shuffles them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .rows import ROWS_PER_TASK

#: A column with more values than this has them counted in tasks of their own.
FEW_VALUES = 100_000


def _missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """`(column, nulls, fraction)` for every column; NaN counts as missing."""
    aggs = [F.count_if(_missing(df, c)).alias(c) for c in df.columns]
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    long = counts.unpivot("__rows", df.columns, "column", "nulls")
    return long.select(
        "column",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.try_divide(F.col("nulls").cast("double"), F.col("__rows").cast("double")).alias("fraction"),
    )


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """`(table, column, type, rows, non_null, distinct)` for every column of ``df``.

    ``non_null`` skips nulls and NaN; ``distinct`` counts distinct non-null values.
    """

    def value(name: str):
        c = F.col(f"`{name}`")
        # As numbers, 0.0 and -0.0 are one value.
        c = F.when(c == 0, F.lit(0.0)).otherwise(c) if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)) else c
        return F.when(~_missing(df, name), c.cast("string"))

    aggs = {"rows": F.count(F.lit(1))}
    for i, c in enumerate(df.columns):
        aggs |= {f"non_null_{i}": F.count(value(c)), f"about_{i}": F.approx_count_distinct(f"`{c}`")}
    totals = df.agg(*(a.alias(name) for name, a in aggs.items())).first()
    # The estimates only tell which columns have so many values that each of these is sent to one of many tasks by itself.
    many = [i for i in range(len(df.columns)) if totals[f"about_{i}"] > FEW_VALUES]
    few = [i for i in range(len(df.columns)) if i not in many]

    def values(chosen: list[int]) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(i).alias("i"), value(df.columns[i]).alias("value")) for i in chosen))
        return df.select(F.inline(pairs)).where("value is not null")

    parts = [values(few)] if few else []
    if many:
        tasks = sum(totals[f"about_{i}"] for i in many) // ROWS_PER_TASK + 1
        parts.append(values(many).repartition(tasks, "i", "value"))
    found = reduce(DataFrame.union, (part.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("distinct")) for part in parts))
    columns = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), totals["rows"], totals[f"non_null_{i}"]) for i, f in enumerate(df.schema.fields)],
        "i int, column string, type string, rows bigint, non_null bigint",
    )
    distinct = F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct")
    return columns.join(found, "i", "left").select(F.lit(table).alias("table"), "column", "type", "rows", "non_null", distinct)
