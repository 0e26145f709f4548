"""The batch run: staging, publishing, checks, incremental loads and SQL access.

Layout under an output folder::

    staging/<name>/          the nine small staged tables and the staged arrivals (Parquet)
    <table>/                 the seven published tables, partitioned as in ``schemas.PUBLISHED``

Staging is always replaced. Published tables fail if present unless
``mode='overwrite'``; an overwrite replaces the whole folder, so a run that
stopped part-way (even inside a write) leaves nothing behind once rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .. import schemas
from ..functions import register_sql_functions
from ..operators import tasks_for
from ..sources import read_csv_typed, read_parquet, write_csv, write_parquet, write_partitioned
from . import quality, star
from ..session import shared_root
from .model import Warehouse
from .records import dedupe_arrival_records

STAGING = "staging"
# Independent table writes submitted at the same time.
PARALLEL_WRITES = 4


class CheckFailed(RuntimeError):
    """A warehouse check other than id uniqueness did not pass."""


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def write_published(df: DataFrame, root: str, table: str, mode: str = "errorifexists") -> str:
    """Writes one published table with its partition layout."""
    schema, partition_by = schemas.PUBLISHED[table]
    df = df.select(*schema.fieldNames())
    path = _path(root, table)
    if partition_by:
        return write_partitioned(df, path, partition_by, mode=mode)
    return write_parquet(df, path, mode=mode)


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A published table read back with its declared types and column order."""
    schema, _ = schemas.PUBLISHED[table]
    return read_parquet(spark, _path(root, table), schema)


def run_concurrently(tasks: dict[str, Callable[[], str]], workers: int = PARALLEL_WRITES) -> dict[str, str]:
    """Runs independent Spark writes from a few threads, so small jobs share the cluster.

    Spark schedules jobs from different threads side by side. Every task is
    waited for; the first failure is raised after all have finished.
    """
    results, errors = {}, []
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as error:
                errors.append(error)
    if errors:
        raise errors[0]
    return results


def write_staged_arrivals(df: DataFrame, path: str) -> str:
    """Lands the staged arrivals partitioned by file year and month, replacing earlier staging.

    Monthly jobs then read only their month's folder. The rows are not
    shuffled for this layout: arrival files come a month at a time.
    """
    return write_partitioned(df, path, ["i94yr", "i94mon"], mode="overwrite", rebalance=False)


def write_staging(w: Warehouse, root: str) -> dict[str, str]:
    """Writes the staged tables and the staged arrivals, replacing earlier staging."""
    tasks = {
        name: partial(write_parquet, df, _path(root, STAGING, name), "overwrite")
        for name, df in w.staged().items()
    }
    tasks["arrivals"] = partial(write_staged_arrivals, w.staged_arrivals, _path(root, STAGING, "arrivals"))
    return run_concurrently(tasks)


def read_staged(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = schemas.STAGE_ARRIVALS if name == "arrivals" else schemas.STAGED[name]
    return read_parquet(spark, _path(root, STAGING, name), schema)


def staged_warehouse(w: Warehouse, root: str) -> Warehouse:
    """A warehouse whose published tables are computed from the staged files.

    The staged arrivals are the one large materialised input: the fact, the
    traveller dimension and the time dimension all read those 14 columns.
    """
    spark = w.spark
    staged = Warehouse(
        spark, w.arrival_records, w.label_lines, w.airport_codes, w.city_demographics, w.city_temperatures
    )
    staged.__dict__.update(
        {
            "countries": read_staged(spark, root, "countries"),
            "ports": read_staged(spark, root, "ports"),
            "state_codes": read_staged(spark, root, "state_codes"),
            "visa_categories": read_staged(spark, root, "visa_categories"),
            "travel_modes": read_staged(spark, root, "travel_modes"),
            "staged_airports": read_staged(spark, root, "airports"),
            "staged_states": read_staged(spark, root, "states"),
            "staged_cities": read_staged(spark, root, "cities"),
            "staged_temperature": read_staged(spark, root, "temperature"),
            "staged_arrivals": read_staged(spark, root, "arrivals"),
        }
    )
    return staged


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """`(table, rows)` for each table, as one union of per-table counts."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def check_published(spark: SparkSession, root: str, published: dict[str, DataFrame] | None = None) -> DataFrame:
    """The quality report over the published tables as read back."""
    t = published or {name: read_published(spark, root, name) for name in ("time", "immigrations", "temperature", "states")}
    return quality.quality_report(t["time"], t["immigrations"], t["temperature"], t["states"])


def is_published(spark: SparkSession, root: str, table: str) -> bool:
    """Whether the folder of a published table exists."""
    try:
        read_published(spark, root, table).schema
        return True
    except AnalysisException:
        return False


def keep_report(spark: SparkSession, rows: list, root: str, name: str) -> DataFrame:
    """Writes check results beside the tables, in a folder of this run, and reads them back."""
    path = _path(root, "reports", f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}")
    write_parquet(spark.createDataFrame(rows, schemas.CHECK_RESULT).coalesce(1), path)
    return read_parquet(spark, path, schemas.CHECK_RESULT)


def one_airport_fact(w: Warehouse, airports: DataFrame) -> DataFrame:
    """The fact from the current version of each record and one airport per port."""
    current = dedupe_arrival_records(w.arrival_records)
    return star.fact_one_airport_per_port(star.stage_arrivals(current), airports, tasks_for(w.arrival_records))


def build_warehouse(
    w: Warehouse, root: str, mode: str = "errorifexists", one_airport_per_port: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Runs the whole build into ``root`` and returns `(rows per table, check report)`.

    Nothing is written if any published table exists and ``mode`` is not ``overwrite``.
    All check results are kept under ``<root>/reports``; then :class:`CheckFailed` is
    raised when a check failed. Id
    uniqueness is reported but only enforced with ``one_airport_per_port``,
    which also joins each port to its single airport of smallest id.
    """
    spark = w.spark
    present = [table for table in schemas.PUBLISHED if is_published(spark, root, table)] if mode != "overwrite" else []
    if present:
        raise FileExistsError(f"{root} already holds {', '.join(present)}")
    write_staging(w, root)
    staged = staged_warehouse(w, root)
    if one_airport_per_port:
        staged.__dict__["immigrations"] = one_airport_fact(w, staged.staged_airports)
    enforce_unique_ids = one_airport_per_port
    run_concurrently(
        {table: partial(write_published, df, root, table, mode) for table, df in staged.published().items()}
    )
    # One read-back per table (one listing of its folders) serves both the checks and the counts.
    published = {t: read_published(spark, root, t) for t in schemas.PUBLISHED}
    results = check_published(spark, root, published).collect()
    report = keep_report(spark, results, root, "build")
    failed = [
        r for r in results if not r["passed"] and (r["check"] != "id_unique" or enforce_unique_ids)
    ]
    if failed:
        raise CheckFailed("; ".join(f"{r['table']}.{r['check']}: {r['observed']} != {r['expected']}" for r in failed))
    return row_counts(published), report


def upsert_fact_month(w: Warehouse, root: str, year: int, month: int) -> DataFrame:
    """Replaces the fact partitions of one file month with rows recomputed from its records.

    The month's folder is replaced as a whole, with every `state_code` folder in it, also
    those that the new rows no longer fill; other months are untouched. Running it
    twice gives the same table.
    """
    month_records = w.staged_arrivals.where((F.col("i94yr") == year) & (F.col("i94mon") == month))
    rows = star.fact_immigrations(month_records, w.staged_airports).drop("year", "month")
    path = _path(root, "immigrations", f"year={int(year)}", f"month={int(month)}")
    write_partitioned(rows, path, ["state_code"], mode="overwrite")
    fact = read_published(w.spark, root, "immigrations")
    return fact.where((F.col("year") == year) & (F.col("month") == month))


#: Fact columns and the dimension columns in which each of their values should occur.
FACT_LINKS = {
    "immigrant_id": ("immigrants", "immigrant_id"),
    "state_code": ("states", "state_code"),
    "city_code": ("cities", "city_code"),
    "airport_id": ("airports", "airport_id"),
    "arrival_date": ("time", "arrival_date"),
}


def audit_published(spark: SparkSession, root: str) -> DataFrame:
    """Checks a published warehouse and its links without changing a table; keeps and returns the report.

    The tables are opened as temporary views of their names. A failed check is a row of the report, not an error.
    To the five build checks it adds, for each link, the number of fact rows whose key no dimension row has.
    """
    publish_views(spark, root)
    tables = {table: spark.table(table) for table in schemas.PUBLISHED}
    rows = check_published(spark, root, tables).collect()
    for column, (table, key) in FACT_LINKS.items():
        known = tables[table].select(F.col(key).alias(column)).distinct()
        orphans = tables["immigrations"].where(F.col(column).isNotNull()).join(known, column, "left_anti").count()
        rows.append(("immigrations", f"orphan_{column}", orphans, 0, orphans == 0))
    return keep_report(spark, rows, root, "audit")


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        df = read_parquet(spark, path, schema)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append_new_dates(dates: DataFrame, path: str) -> None:
    """Appends to the time table at ``path`` the dates of ``dates`` it does not hold yet.

    Dates compare null-safe, so at most one all-null row is ever written; the
    new rows keep the table's year and month partition layout.
    """
    spark = dates.sparkSession
    existing = _read_or_empty(spark, path, schemas.TIME).select(F.col("arrival_date").alias("_known"))
    new = dates.select("arrival_date").distinct().join(
        existing, F.col("arrival_date").eqNullSafe(F.col("_known")), "left_anti"
    )
    write_partitioned(star.with_calendar_parts(new), path, ["year", "month"], mode="append")


def extend_dim_time(arrivals: DataFrame, path: str) -> None:
    """The monthly step: adds the arrival dates of one file's records not yet in the table."""
    append_new_dates(star.arrival_dates(arrivals), path)


def incremental_dim_time(arrivals: DataFrame, path: str) -> DataFrame:
    """Builds the time table one file month at a time, then returns it.

    One pass reduces the records to their distinct (file month, arrival date)
    pairs, a calendar-bounded set that is checkpointed; each month's step then
    appends from its own dates. The list of file months is brought to the
    driver to drive the loop (one row per month).
    """
    spark = arrivals.sparkSession
    shared_root(spark)
    monthly = (
        arrivals.select("i94yr", "i94mon", star.sas_date("arrdate").alias("arrival_date"))
        .distinct()
        .checkpoint(eager=True)
    )
    months = monthly.select("i94yr", "i94mon").distinct().orderBy("i94yr", "i94mon").collect()
    for m in months:
        in_month = F.col("i94yr").eqNullSafe(m["i94yr"]) & F.col("i94mon").eqNullSafe(m["i94mon"])
        append_new_dates(monthly.where(in_month), path)
    return _read_or_empty(spark, path, schemas.TIME)


def export_staging_csv(w: Warehouse, root: str) -> DataFrame:
    """Writes each staged table as a CSV folder with a header and returns `(table, rows)` read back."""
    spark = w.spark
    back = {}
    for name, df in w.staged().items():
        path = _path(root, "csv", name)
        write_csv(df, path, mode="overwrite")
        back[f"stage_{name}"] = read_staged_csv(spark, path, schemas.STAGED[name])
    return row_counts(back)


def read_staged_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A staged table read back from its CSV folder with declared types."""
    return read_csv_typed(spark, path, schema)


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Registers the published tables as temporary views and the SQL conversion functions.

    Returns `(view, columns, rows)` per view.
    """
    register_sql_functions(spark)
    tables = {}
    for table in schemas.PUBLISHED:
        df = read_published(spark, root, table)
        df.createOrReplaceTempView(table)
        tables[table] = spark.table(table)
    counts = row_counts(tables)
    widths = spark.createDataFrame(
        [(t, len(df.columns)) for t, df in tables.items()], "table string, columns int"
    )
    return counts.join(widths, "table").select(F.col("table").alias("view"), "columns", "rows")


# --- DuckDB SQL for the whole runs over the warehouse's common table expressions, used as test oracles ---

def _runs_sql() -> tuple[str, str, str, str]:
    from .star import warehouse_sql

    published = {
        "immigrations": "fact", "immigrants": "immigrants", "states": "dim_states", "cities": "dim_cities",
        "temperature": "dim_temperature", "airports": "dim_airports", "time": "dim_time",
    }
    staged = {
        "stage_countries": "countries", "stage_ports": "ports", "stage_state_codes": "state_codes",
        "stage_visa_categories": "visa_categories", "stage_travel_modes": "travel_modes",
        "stage_airports": "staged_airports", "stage_states": "staged_states", "stage_cities": "staged_cities",
        "stage_temperature": "staged_temperature",
    }
    counts = "\nUNION ALL\n".join(
        f"SELECT '{table}' AS \"table\", count(*) AS rows FROM {cte}" for table, cte in published.items()
    )
    exports = "\nUNION ALL\n".join(
        f"SELECT '{table}' AS \"table\", count(*) AS rows FROM {cte}" for table, cte in staged.items()
    )
    views = "\nUNION ALL\n".join(
        f"SELECT '{table}' AS view, CAST({len(schemas.PUBLISHED[table][0].fields)} AS INTEGER) AS columns, "
        f"count(*) AS rows FROM {cte}"
        for table, cte in published.items()
    )
    month = "SELECT * FROM fact WHERE year = 2016 AND month = 7"
    return warehouse_sql(counts), warehouse_sql(exports), warehouse_sql(views), warehouse_sql(month)


PUBLISHED_ROW_COUNTS_SQL, STAGED_ROW_COUNTS_SQL, PUBLISHED_VIEWS_SQL, FACT_JULY_2016_SQL = _runs_sql()
