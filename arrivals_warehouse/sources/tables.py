"""Readers for the warehouse inputs.

Every reader applies a declared schema; nothing is inferred. Paths are Hadoop
URIs, so the same code reads local folders and object stores.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads Parquet, discovering partition columns; with a schema, types come from it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        # Partition columns come back last; restore the declared order.
        df = df.select(*[F.col(f"`{f.name}`") for f in schema.fields])
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the five raw input tables, stored as `<tables_dir>/<name>.parquet`."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.RAW_TABLES[name])


# Stands for an unquoted empty field while parsing; never expected in real text.
NULL_MARK = "\u0000"


def read_csv_strings(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    null_tokens: Iterable[str] = (),
) -> DataFrame:
    """Reads delimited text with a header, every column as a string.

    Quotes inside quoted fields are doubled (``escape='"'``) and surrounding
    spaces are kept. Tokens listed in ``null_tokens`` become null.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        # An unquoted empty field is null and a quoted one ("") the empty string.
        .option("nullValue", NULL_MARK)
        .csv(path)
    )
    tokens = list(null_tokens)
    if tokens:
        df = df.select(
            *[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in df.columns]
        )
    return df


def read_csv_typed(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    headers: Mapping[str, str] | None = None,
    sep: str = ",",
    null_tokens: Iterable[str] = (),
) -> DataFrame:
    """Reads delimited text with a header and gives it the declared types, column by name.

    Spark applies a supplied CSV schema by position, so the file is read as text and
    each declared column is selected by its header name (``headers`` maps header
    text to column name) and cast. Unreadable numbers become null. A header that the
    file lacks is an error.
    """
    raw = read_csv_strings(spark, path, sep=sep, null_tokens=null_tokens)
    by_name = {v: k for k, v in (headers or {}).items()}
    missing = [h for h in (by_name.get(name, name) for name in schema.fieldNames()) if h not in raw.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(map(repr, missing))}")
    cols = []
    for field in schema.fields:
        header = by_name.get(field.name, field.name)
        src = F.col(f"`{header}`")
        if isinstance(field.dataType, T.StringType):
            cols.append(src.alias(field.name))
        elif isinstance(field.dataType, (T.IntegerType, T.LongType)):
            # '12.0' is a valid whole number in these files: go through double.
            cols.append(
                F.coalesce(src.try_cast(field.dataType), src.try_cast("double").try_cast(field.dataType))
                .alias(field.name)
            )
        elif isinstance(field.dataType, T.DateType):
            cols.append(F.try_to_date(src, "yyyy-MM-dd").alias(field.name))
        else:
            cols.append(src.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_text_lines(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Numbered lines of text files: `(path, line_no, line)`, numbered from 1 per file.

    Each file is read whole by one task, which suits code lists of a few thousand
    lines; the line number is the position in the file, not a read order. The
    bytes are decoded with ``encoding`` (SAS format files are often Latin-1).
    Line ends (`\\n` or `\\r\\n`) are removed; a final line end adds no empty line.
    """
    files = spark.read.format("binaryFile").load(path).select(
        F.col("path"),
        F.regexp_replace(F.decode("content", encoding), r"\r?\n\z", "").alias("value"),
    )
    lines = files.select(
        "path", F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "line")
    )
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
