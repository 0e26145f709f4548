"""The date and coordinate conversions as SQL functions of the session.

They are SQL-bodied temporary functions, so queries that call them plan to the
same native expressions as the DataFrame code: no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "sas_date": (
        "x DOUBLE", "DATE",
        "CASE WHEN x IS NULL OR isnan(x) OR x = 0 THEN NULL "
        "ELSE date_add(DATE'1960-01-01', try_cast(floor(x) AS INT)) END",
    ),
    "signed_latitude": (
        "x STRING", "DOUBLE",
        "CASE WHEN contains(x, 'N') THEN try_cast(substr(x, 1, length(x) - 1) AS DOUBLE) "
        "ELSE -try_cast(substr(x, 1, length(x) - 1) AS DOUBLE) END",
    ),
    "signed_longitude": (
        "x STRING", "DOUBLE",
        "CASE WHEN contains(x, 'E') THEN try_cast(substr(x, 1, length(x) - 1) AS DOUBLE) "
        "ELSE -try_cast(substr(x, 1, length(x) - 1) AS DOUBLE) END",
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Registers sas_date, signed_latitude and signed_longitude as temporary SQL functions."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}"
        )
    return list(SQL_FUNCTIONS)
