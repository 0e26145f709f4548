"""Intermediate tables in the shared folder that the session names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arrivals_warehouse.session import new_output_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    Later steps neither compute it again nor lose it with an executor, and Spark knows
    its true size when it plans a join with it.
    """
    path = new_output_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
