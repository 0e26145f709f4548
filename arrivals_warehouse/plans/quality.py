"""Checks of the published tables and profiles of the raw inputs.

Each check returns rows `(table, check, observed, expected, passed)` instead of
raising, so one report shows every result. Checks of one table share a single
aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import count_distinct_null_as_value, null_profile, table_profile

EXPECTED_TIME_MAX_YEAR = 2016
EXPECTED_TEMPERATURE_MAX_YEAR = 2013
EXPECTED_STATE_ROWS = 49


def _result(table: str, check: str, observed: Column, expected: Column) -> Column:
    observed = observed.cast("bigint")
    expected = expected.cast("bigint")
    return F.struct(
        F.lit(table).alias("table"),
        F.lit(check).alias("check"),
        observed.alias("observed"),
        expected.alias("expected"),
        F.coalesce(observed == expected, F.lit(False)).alias("passed"),
    )


def _rows(agg: DataFrame) -> DataFrame:
    return agg.select(F.explode(F.array(*[F.col(c) for c in agg.columns])).alias("r")).select("r.*")


def max_year_check(df: DataFrame, table: str, expected: int) -> DataFrame:
    """Latest non-null `year` equals `expected`; an empty table fails."""
    return _rows(df.agg(_result(table, "max_year", F.max("year"), F.lit(expected)).alias("c")))


def check_time_max_year(time: DataFrame, expected: int = EXPECTED_TIME_MAX_YEAR) -> DataFrame:
    return max_year_check(time, "time", expected)


def check_temperature_max_year(
    temperature: DataFrame, expected: int = EXPECTED_TEMPERATURE_MAX_YEAR
) -> DataFrame:
    return max_year_check(temperature, "temperature", expected)


def _id_not_null(fact: DataFrame) -> Column:
    return _result("immigrations", "id_not_null", F.count_if(F.col("id").isNull()), F.lit(0))


def _id_unique(fact: DataFrame) -> Column:
    return _result(
        "immigrations", "id_unique", count_distinct_null_as_value("id"), F.count(F.lit(1))
    )


def check_id_not_null(fact: DataFrame) -> DataFrame:
    """No fact row lacks its id; an empty fact passes."""
    return _rows(fact.agg(_id_not_null(fact).alias("c")))


def check_id_unique(fact: DataFrame) -> DataFrame:
    """The number of distinct ids (null as one value) equals the number of fact rows."""
    return _rows(fact.agg(_id_unique(fact).alias("c")))


def fact_checks(fact: DataFrame) -> DataFrame:
    """Both fact checks from one aggregate pass."""
    return _rows(fact.agg(_id_not_null(fact).alias("a"), _id_unique(fact).alias("b")))


def check_states_row_count(states: DataFrame, expected: int = EXPECTED_STATE_ROWS) -> DataFrame:
    return _rows(states.agg(_result("states", "row_count", F.count(F.lit(1)), F.lit(expected)).alias("c")))


def quality_report(
    time: DataFrame,
    fact: DataFrame,
    temperature: DataFrame,
    states: DataFrame,
    time_year: int = EXPECTED_TIME_MAX_YEAR,
    temperature_year: int = EXPECTED_TEMPERATURE_MAX_YEAR,
    state_rows: int = EXPECTED_STATE_ROWS,
) -> DataFrame:
    """All five checks, one row each, one aggregate pass per table."""
    return (
        check_time_max_year(time, time_year)
        .unionByName(fact_checks(fact))
        .unionByName(check_temperature_max_year(temperature, temperature_year))
        .unionByName(check_states_row_count(states, state_rows))
    )


def arrival_null_profile(arrivals: DataFrame) -> DataFrame:
    """Missing values (null or NaN) per column of the raw arrival records."""
    return null_profile(arrivals)


def input_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, rows, non-null and distinct counts per column of every input table."""
    out = None
    for name, df in tables.items():
        p = table_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


# --- DuckDB SQL for the checks and profiles, used as test oracles ---

def _check_sql(table: str, check: str, observed: str, expected: str, source: str) -> str:
    return (
        f"SELECT '{table}' AS \"table\", '{check}' AS \"check\", CAST({observed} AS BIGINT) AS observed, "
        f"CAST({expected} AS BIGINT) AS expected, coalesce(CAST({observed} AS BIGINT) = CAST({expected} AS BIGINT), false) AS passed "
        f"FROM {source}"
    )


def _oracle(select: str) -> str:
    from .star import warehouse_sql

    return warehouse_sql(select)


_TIME_MAX_YEAR = _check_sql("time", "max_year", "max(year)", str(EXPECTED_TIME_MAX_YEAR), "dim_time")
_ID_NOT_NULL = _check_sql("immigrations", "id_not_null", "count(*) FILTER (WHERE id IS NULL)", "0", "fact")
_ID_UNIQUE = _check_sql(
    "immigrations", "id_unique",
    "count(DISTINCT id) + coalesce(max(CASE WHEN id IS NULL THEN 1 ELSE 0 END), 0)", "count(*)", "fact",
)
_TEMPERATURE_MAX_YEAR = _check_sql(
    "temperature", "max_year", "max(year)", str(EXPECTED_TEMPERATURE_MAX_YEAR), "dim_temperature"
)
_STATES_ROW_COUNT = _check_sql("states", "row_count", "count(*)", str(EXPECTED_STATE_ROWS), "dim_states")

CHECK_TIME_MAX_YEAR_SQL = _oracle(_TIME_MAX_YEAR)
CHECK_ID_NOT_NULL_SQL = _oracle(_ID_NOT_NULL)
CHECK_ID_UNIQUE_SQL = _oracle(_ID_UNIQUE)
CHECK_TEMPERATURE_MAX_YEAR_SQL = _oracle(_TEMPERATURE_MAX_YEAR)
CHECK_STATES_ROW_COUNT_SQL = _oracle(_STATES_ROW_COUNT)
QUALITY_REPORT_SQL = _oracle(
    "\nUNION ALL\n".join([_TIME_MAX_YEAR, _ID_NOT_NULL, _ID_UNIQUE, _TEMPERATURE_MAX_YEAR, _STATES_ROW_COUNT])
)


def _profiles_sql() -> tuple[str, str]:
    from .. import schemas

    def missing(name: str, dtype) -> str:
        if dtype.simpleString() == "double":
            return f'("{name}" IS NULL OR isnan("{name}"))'
        return f'"{name}" IS NULL'

    rows = [
        f"SELECT '{f.name}' AS \"column\", count(*) FILTER (WHERE {missing(f.name, f.dataType)}) AS nulls, "
        f"count(*) FILTER (WHERE {missing(f.name, f.dataType)}) / nullif(count(*), 0) AS fraction FROM arrival_records"
        for f in schemas.ARRIVAL_RECORDS.fields
    ]
    nulls = "\nUNION ALL\n".join(rows)
    profile = []
    for table, schema in schemas.RAW_TABLES.items():
        for f in schema.fields:
            profile.append(
                f"SELECT '{table}' AS \"table\", '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS type, "
                f"count(*) AS rows, count(*) FILTER (WHERE NOT {missing(f.name, f.dataType)}) AS non_null, "
                f'count(DISTINCT "{f.name}") AS "distinct" FROM {table}'
            )
    return nulls, "\nUNION ALL\n".join(profile)


NULL_PROFILE_SQL, TABLE_PROFILE_SQL = _profiles_sql()
