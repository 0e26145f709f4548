"""The recurring run: monthly arrival files into the fact, traveller and time tables.

Each load finds the rows that its month brings and no earlier load has written, and writes them to a
part of its own in each of the three tables. The load's entry in the log comes last. It is one small file, and readers
follow the log, so they see all three tables before a load or all three after it. A load that was
stopped leaves parts that the log doesn't name; the next load replaces them.

Layout: ``<root>/<table>/load=N/`` with the partition layout of the full build below it, and ``<root>/loads/load=N/``.
"""

from __future__ import annotations

from copy import copy
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .. import schemas
from ..sources import read_parquet, write_parquet, write_partitioned
from . import star
from .model import Warehouse
from .warehouse import read_staged, run_concurrently, write_staged_arrivals

LOADED_TABLES = ("immigrations", "immigrants", "time")
LOAD_LOG = schemas._schema("load bigint, year int, month int, table string, added bigint")


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished load and table, with the number of rows that it added."""
    try:
        log = read_parquet(spark, f"{root}/loads", LOAD_LOG)
        log.schema
        return log
    except AnalysisException:
        return spark.createDataFrame([], LOAD_LOG)


def read_loaded(spark: SparkSession, root: str, table: str, log: list[Row] | None = None) -> DataFrame:
    """One of the three tables as of the last finished load, or as of the given entries of the log."""
    schema, _ = schemas.PUBLISHED[table]
    log = load_log(spark, root).collect() if log is None else log
    parts = [entry for entry in log if entry.table == table and entry.added]
    if not parts:
        return spark.createDataFrame([], schema)
    base = f"{root}/{table}"
    return spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/load={p.load}" for p in parts)).select(*schema.fieldNames())


def not_in(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The rows that the table does not hold; nulls are equal to each other."""
    known = table.select(*(F.col(c).alias(f"known_{c}") for c in rows.columns))
    return rows.join(known, reduce(and_, (F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in rows.columns)), "left_anti")


def write_part(rows: DataFrame, root: str, table: str, load: int) -> int:
    """Writes a load's part of one table and returns its number of rows."""
    schema, partition_by = schemas.PUBLISHED[table]
    path = f"{root}/{table}/load={load}"
    rows = rows.select(*schema.fieldNames())
    if partition_by:
        write_partitioned(rows, path, partition_by, mode="overwrite")
    else:
        write_parquet(rows, path, mode="overwrite")
    return rows.sparkSession.read.schema(schema).parquet(path).count()


def load_month(w: Warehouse, arrivals: DataFrame, root: str, year: int, month: int) -> int:
    """Loads the staged arrivals of one file month; returns the number of the load.

    Afterwards the three tables hold what a full build gives for all months loaded so far. Fact partitions of
    other months are neither read nor written. Loading a month again adds the rows that it has gained, or nothing.
    """
    spark = w.spark
    records = arrivals.where((F.col("i94yr") == year) & (F.col("i94mon") == month))
    log = load_log(spark, root).collect()
    same_month = (F.col("year") == year) & (F.col("month") == month)
    new = {
        "immigrations": not_in(star.fact_immigrations(records, w.staged_airports), read_loaded(spark, root, "immigrations", log).where(same_month)),
        "immigrants": not_in(star.dim_immigrants(records, w.travel_modes, w.visa_categories, w.countries), read_loaded(spark, root, "immigrants", log)),
        "time": not_in(star.dim_time(records), read_loaded(spark, root, "time", log)),
    }
    load = max((entry.load for entry in log), default=0) + 1
    added = run_concurrently({table: partial(write_part, rows, root, table, load) for table, rows in new.items()})
    entries = spark.createDataFrame([(load, year, month, table, added[table]) for table in LOADED_TABLES], LOAD_LOG)
    write_parquet(entries.drop("load").coalesce(1), f"{root}/loads/load={load}", mode="overwrite")
    return load


def load_by_month(w: Warehouse, root: str) -> DataFrame:
    """Loads every file month of the arrival records in ascending order; returns `(year, month, table, added, rows)`.

    ``rows`` is the size of the table after the load. The records are landed by month first, and the lookups once, so
    each load reads its own month only. The list of months is brought to the driver to drive the loop.
    """
    spark = w.spark
    lookups = {"countries": w.countries, "airports": w.staged_airports}
    tasks = {name: partial(write_parquet, df, f"{root}/staging/{name}", "overwrite") for name, df in lookups.items()}
    run_concurrently(tasks | {"arrivals": partial(write_staged_arrivals, w.staged_arrivals, f"{root}/staging/arrivals")})
    arrivals = read_staged(spark, root, "arrivals")
    w = copy(w)
    w.__dict__.update(countries=read_staged(spark, root, "countries"), staged_airports=read_staged(spark, root, "airports"))
    months = arrivals.select("i94yr", "i94mon").distinct().dropna().orderBy("i94yr", "i94mon").collect()
    loads = [load_month(w, arrivals, root, int(m.i94yr), int(m.i94mon)) for m in months]
    so_far = Window.partitionBy("table").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    log = load_log(spark, root).withColumn("rows", F.sum("added").over(so_far))
    return log.where(F.col("load") >= min(loads, default=0)).select("year", "month", "table", "added", "rows")


def _first_month_sql() -> str:
    """Rows of each table by the file month that brought them first, with running totals, in DuckDB SQL."""
    file_month = "CAST(trunc(i94yr) AS INTEGER) * 12 + CAST(trunc(i94mon) AS INTEGER) - 1"
    travellers = star.IMMIGRANTS_SQL.replace("SELECT DISTINCT", f"SELECT {file_month} AS file_month,")
    dates = f"SELECT {file_month} AS file_month, {star.SAS_DATE_SQL.format(x='arrdate')} AS arrival_date FROM arrival_records"
    return star.warehouse_sql(f"""
, firsts AS (
    SELECT 'immigrations' AS "table", year * 12 + month - 1 AS file_month FROM fact
    UNION ALL SELECT 'immigrants', min(file_month) FROM ({travellers}) GROUP BY immigrant_id, gender, visa_type, occupation, mode, visa_category, country
    UNION ALL SELECT 'time', min(file_month) FROM ({dates}) GROUP BY arrival_date),
loads AS (
    SELECT file_month, "table" FROM (SELECT DISTINCT {file_month} AS file_month FROM arrival_records), (SELECT unnest(['immigrations', 'immigrants', 'time']) AS "table")),
counts AS (SELECT "table", file_month, count(*) AS added FROM firsts GROUP BY ALL)
SELECT CAST(file_month // 12 AS INTEGER) AS year, CAST(file_month % 12 + 1 AS INTEGER) AS month, "table", coalesce(added, 0) AS added,
       CAST(sum(coalesce(added, 0)) OVER (PARTITION BY "table" ORDER BY file_month) AS BIGINT) AS rows
FROM loads LEFT JOIN counts USING ("table", file_month)""")


LOADS_BY_MONTH_SQL = _first_month_sql()
