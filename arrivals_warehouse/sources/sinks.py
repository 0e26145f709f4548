"""Writers for staged and published tables.

Published tables fail if the target exists unless ``mode='overwrite'`` is
given. Overwrites of partitioned tables are static: the whole folder is
replaced, so a rerun after a partial write leaves no stale partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
import threading
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Writes unpartitioned Parquet."""
    df.write.mode(mode).option("partitionOverwriteMode", "static").parquet(path)
    return path


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "errorifexists",
    overwrite: str = "static",
    rebalance: bool = True,
) -> str:
    """Writes Parquet partitioned by ``partition_by``.

    Rows are first rebalanced on the partition columns, so each task writes few
    folders and adaptive execution splits a folder that holds a large share of
    the rows instead of leaving it to one task. Small shuffle partitions are not
    merged for this write: a table of many small folders (a calendar layout) is
    then written by all tasks in parallel instead of one task opening every
    file. ``overwrite='dynamic'`` replaces only the partitions present in ``df``.
    With ``rebalance=False`` rows are written where they are (no shuffle): right
    for large inputs that already arrive grouped by the partition columns.
    """
    if not rebalance:
        df.write.mode(mode).option("partitionOverwriteMode", overwrite).partitionBy(*partition_by).parquet(path)
        return path
    with _uncoalesced(df.sparkSession):
        (
            df.hint("rebalance", *partition_by)
            .write.mode(mode)
            .option("partitionOverwriteMode", overwrite)
            .partitionBy(*partition_by)
            .parquet(path)
        )
    return path


_coalesce_lock = threading.Lock()
#: For each session with partitioned writes under way, their number and the setting as it was.
_writing: dict[int, tuple[int, str | None]] = {}


@contextmanager
def _uncoalesced(spark: SparkSession) -> Iterator[None]:
    """Partition coalescing off while any partitioned write of this session runs.

    Writes may run concurrently from several threads; a session's first one in turns
    its setting off and the last one out restores it.
    """
    session = spark._jsparkSession.hashCode()
    with _coalesce_lock:
        users, before = _writing.get(session, (0, spark.conf.get(COALESCE_SETTING, None)))
        _writing[session] = users + 1, before
        spark.conf.set(COALESCE_SETTING, "false")
    try:
        yield
    finally:
        with _coalesce_lock:
            users, before = _writing.pop(session)
            if users > 1:
                _writing[session] = users - 1, before
            elif before is None:
                spark.conf.unset(COALESCE_SETTING)
            else:
                spark.conf.set(COALESCE_SETTING, before)


CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Writes a CSV folder with a header; quotes inside quoted text are doubled.

    Surrounding spaces are kept. Null is written as an empty field and the empty
    string as ``""``, so both survive a read-back with the same options.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path
