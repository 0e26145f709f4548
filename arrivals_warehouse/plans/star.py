"""The star schema: staged arrivals, the immigrations fact and six dimensions.

The arrival records are the only table that grows with the history. Every
lookup they meet is either parsed from the label file or a literal code list
(bounded, broadcast) or the staged airport table (checked for size before it
is broadcast), so the big side is never shuffled for a join. The remaining
shuffles are the duplicate removal each table's definition asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar_parts, sas_date, signed_latitude, signed_longitude, whole
from ..operators import bounded_broadcast, broadcast_if_small, pick_row, tasks_for
from ..schemas import IMMIGRANTS, IMMIGRATIONS, STAGE_ARRIVALS, STATES, TEMPERATURE, TIME


def stage_arrivals(arrival_records: DataFrame) -> DataFrame:
    """The 14 columns the warehouse uses, every row kept, values unchanged."""
    return arrival_records.select(*[F.col(f.name) for f in STAGE_ARRIVALS.fields])


def fact_rows(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrival records paired with the airports of their port and state, before duplicate removal.

    The join is on `i94port = city_code` and `i94addr = state_code` (exact text;
    null never matches). A port with several airports gives one row per airport.
    """
    side = broadcast_if_small(airports.select("airport_id", "city_code", "state_code"))
    joined = arrivals.join(
        side,
        (arrivals["i94port"] == side["city_code"]) & (arrivals["i94addr"] == side["state_code"]),
    )
    return joined.select(
        whole("cicid", "bigint").alias("id"),
        whole("i94yr").alias("year"),
        whole("i94mon").alias("month"),
        whole("i94cit").alias("country_code"),
        "airport_id",
        F.col("i94addr").alias("state_code"),
        "count",
        F.col("i94port").alias("city_code"),
        sas_date("arrdate").alias("arrival_date"),
        whole("cicid", "bigint").alias("immigrant_id"),
    )


def fact_immigrations(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """The fact table: one row per distinct (record, airport) pairing; `id` is not unique."""
    return fact_rows(arrivals, airports).distinct().select(*IMMIGRATIONS.fieldNames())


def fact_by_record(arrivals: DataFrame, airports: DataFrame, tasks: int) -> DataFrame:
    """The same with all rows of an id in one of so many tasks, where they can be joined by id without being shuffled again."""
    return fact_rows(arrivals, airports).repartition(tasks, "id").distinct().select(*IMMIGRATIONS.fieldNames())


def one_airport_per_port(airports: DataFrame) -> DataFrame:
    """Each port code with only its airport of smallest `airport_id`."""
    return pick_row(airports, ["city_code"], [F.col("airport_id")], [c for c in airports.columns])


def fact_one_airport_per_port(arrivals: DataFrame, airports: DataFrame, tasks: int | None = None) -> DataFrame:
    """Fact variant joined to one airport per port, so that `id` identifies a record.

    ``arrivals`` holds one version of each record.
    """
    return fact_by_record(arrivals, one_airport_per_port(airports), tasks or tasks_for(arrivals))


def dim_immigrants(
    arrivals: DataFrame, modes: DataFrame, visas: DataFrame, countries: DataFrame
) -> DataFrame:
    """Each record with its mode, visa category and country decoded; distinct rows.

    Records with a null or unlisted mode, visa or country are dropped (inner joins
    on whole-number codes against broadcast code lists).
    """
    keyed = arrivals.select(
        whole("cicid", "bigint").alias("immigrant_id"),
        "gender",
        F.col("visatype").alias("visa_type"),
        F.col("occup").alias("occupation"),
        whole("i94mode").alias("mode_id"),
        whole("i94visa").alias("visa_id"),
        whole("i94cit").alias("country_id"),
    )
    decoded = (
        keyed.join(bounded_broadcast(modes.withColumnRenamed("id", "mode_id")), "mode_id")
        .join(bounded_broadcast(visas.withColumnRenamed("id", "visa_id")), "visa_id")
        .join(bounded_broadcast(countries.withColumnRenamed("id", "country_id")), "country_id")
    )
    return decoded.select(
        "immigrant_id", "gender", "visa_type", "occupation", "mode",
        F.col("category").alias("visa_category"), "country",
    ).distinct().select(*IMMIGRANTS.fieldNames())


def dim_states(staged_states: DataFrame) -> DataFrame:
    """The staged state roll-up with 12 columns (households count left out)."""
    return staged_states.select(*STATES.fieldNames())


def dim_cities(staged_cities: DataFrame) -> DataFrame:
    """The staged port-city demographics, unchanged."""
    return staged_cities


def dim_temperature(staged_temperature: DataFrame) -> DataFrame:
    """Staged readings with year, month and signed numeric coordinates."""
    return staged_temperature.select(
        "city_code",
        F.col("dt").alias("date"),
        F.year("dt").alias("year"),
        F.month("dt").alias("month"),
        "avg_temp",
        "avg_temp_uncertainty",
        signed_latitude("latitude").alias("latitude"),
        signed_longitude("longitude").alias("longitude"),
    ).select(*TEMPERATURE.fieldNames())


def dim_airports(staged_airports: DataFrame) -> DataFrame:
    """Staged airport-port pairs with coordinates rounded to 2 places, halves away from zero."""
    return staged_airports.withColumns(
        {"latitude": F.round("latitude", 2), "longitude": F.round("longitude", 2)}
    )


def arrival_dates(arrivals: DataFrame) -> DataFrame:
    """Distinct arrival dates of the records (null included once)."""
    return arrivals.select(sas_date("arrdate").alias("arrival_date")).distinct()


def with_calendar_parts(dates: DataFrame) -> DataFrame:
    parts = calendar_parts("arrival_date")
    return dates.select("arrival_date", *[c.alias(n) for n, c in parts.items()]).select(*TIME.fieldNames())


def dim_time(arrivals: DataFrame) -> DataFrame:
    """Each distinct arrival date of all records with year, month, day, ISO week and weekday.

    A null date (day 0, null or NaN) gives one all-null row.
    """
    return with_calendar_parts(arrival_dates(arrivals))


# --- the warehouse in DuckDB SQL over views named after the five input tables,
# used as test oracles. `WAREHOUSE_SQL_CTES` defines every staged and published
# table as a common table expression; each oracle selects from them. ---

SAS_DATE_SQL = (
    "CASE WHEN {x} IS NULL OR isnan({x}) OR {x} = 0 THEN NULL "
    "ELSE DATE '1960-01-01' + CAST(floor({x}) AS INTEGER) END"
)

FACT_ROWS_SQL = f"""
SELECT CAST(trunc(a.cicid) AS BIGINT) AS id, CAST(trunc(a.i94yr) AS INTEGER) AS year,
       CAST(trunc(a.i94mon) AS INTEGER) AS month, CAST(trunc(a.i94cit) AS INTEGER) AS country_code,
       s.airport_id, a.i94addr AS state_code, a.count, a.i94port AS city_code,
       {SAS_DATE_SQL.format(x='a.arrdate')} AS arrival_date, CAST(trunc(a.cicid) AS BIGINT) AS immigrant_id
FROM arrival_records a JOIN {{airports}} s ON a.i94port = s.city_code AND a.i94addr = s.state_code
"""

FACT_SQL = "SELECT DISTINCT * FROM (" + FACT_ROWS_SQL.format(airports="staged_airports") + ")"

ONE_AIRPORT_PER_PORT_SQL = (
    "SELECT DISTINCT * FROM ("
    + FACT_ROWS_SQL.format(
        airports="(SELECT * FROM staged_airports QUALIFY row_number() OVER "
        "(PARTITION BY city_code ORDER BY airport_id) = 1)"
    )
    + ")"
)

IMMIGRANTS_SQL = """
SELECT DISTINCT CAST(trunc(a.cicid) AS BIGINT) AS immigrant_id, a.gender, a.visatype AS visa_type,
       a.occup AS occupation, m.mode, v.category AS visa_category, c.country
FROM arrival_records a
JOIN travel_modes m ON CAST(trunc(a.i94mode) AS INTEGER) = m.id
JOIN visa_categories v ON CAST(trunc(a.i94visa) AS INTEGER) = v.id
JOIN countries c ON CAST(trunc(a.i94cit) AS INTEGER) = c.id
"""

TIME_SQL = f"""
SELECT arrival_date, CAST(year(arrival_date) AS INTEGER) AS year, CAST(month(arrival_date) AS INTEGER) AS month,
       CAST(day(arrival_date) AS INTEGER) AS day, CAST(weekofyear(arrival_date) AS INTEGER) AS week,
       CAST(dayofweek(arrival_date) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT {SAS_DATE_SQL.format(x='arrdate')} AS arrival_date FROM arrival_records)
"""

SIGNED_SQL = (
    "CASE WHEN contains({x}, '{letter}') THEN TRY_CAST(substr({x}, 1, length({x}) - 1) AS DOUBLE) "
    "ELSE -TRY_CAST(substr({x}, 1, length({x}) - 1) AS DOUBLE) END"
)

DIM_TEMPERATURE_SQL = f"""
SELECT city_code, dt AS date, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
       avg_temp, avg_temp_uncertainty,
       {SIGNED_SQL.format(x='latitude', letter='N')} AS latitude,
       {SIGNED_SQL.format(x='longitude', letter='E')} AS longitude
FROM staged_temperature
"""

DIM_AIRPORTS_SQL = """
SELECT * REPLACE (round(latitude, 2) AS latitude, round(longitude, 2) AS longitude) FROM staged_airports
"""

DIM_STATES_SQL = "SELECT * EXCLUDE (num_households) FROM staged_states"


def _warehouse_ctes() -> str:
    from . import codes, places

    ctes = {
        "ports": codes.PORTS_SQL,
        "countries": codes.COUNTRIES_SQL,
        "state_codes": codes.STATE_CODES_SQL,
        "visa_categories": codes.VISA_CATEGORIES_SQL,
        "travel_modes": codes.TRAVEL_MODES_SQL,
        "staged_airports": places.STAGED_AIRPORTS_SQL,
        "staged_states": places.STAGED_STATES_SQL,
        "staged_cities": places.STAGED_CITIES_SQL,
        "staged_temperature": places.STAGED_TEMPERATURE_SQL,
        "fact": FACT_SQL,
        "immigrants": IMMIGRANTS_SQL,
        "dim_time": TIME_SQL,
        "dim_temperature": DIM_TEMPERATURE_SQL,
        "dim_airports": DIM_AIRPORTS_SQL,
        "dim_states": DIM_STATES_SQL,
        "dim_cities": "SELECT * FROM staged_cities",
    }
    return ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())


WAREHOUSE_SQL_CTES = _warehouse_ctes()


def warehouse_sql(select: str) -> str:
    """An oracle query: `select` over the warehouse's common table expressions."""
    return f"WITH {WAREHOUSE_SQL_CTES}\n{select}"


STAGE_PORTS_ORACLE = warehouse_sql("SELECT * FROM ports")
STAGE_COUNTRIES_ORACLE = warehouse_sql("SELECT * FROM countries")
STAGE_STATE_CODES_ORACLE = warehouse_sql("SELECT * FROM state_codes")
STAGE_AIRPORTS_ORACLE = warehouse_sql("SELECT * FROM staged_airports")
STAGE_STATES_ORACLE = warehouse_sql("SELECT * FROM staged_states")
STAGE_CITIES_ORACLE = warehouse_sql("SELECT * FROM staged_cities")
STAGE_TEMPERATURE_ORACLE = warehouse_sql("SELECT * FROM staged_temperature")
STAGE_ARRIVALS_ORACLE = (
    "SELECT cicid, i94yr, i94mon, i94cit, i94port, arrdate, i94mode, i94addr, i94bir, i94visa, "
    "count, occup, gender, visatype FROM arrival_records"
)
FACT_IMMIGRATIONS_ORACLE = warehouse_sql("SELECT * FROM fact")
DIM_IMMIGRANTS_ORACLE = warehouse_sql("SELECT * FROM immigrants")
DIM_TIME_ORACLE = warehouse_sql("SELECT * FROM dim_time")
DIM_TEMPERATURE_ORACLE = warehouse_sql("SELECT * FROM dim_temperature")
DIM_AIRPORTS_ORACLE = warehouse_sql("SELECT * FROM dim_airports")
DIM_STATES_ORACLE = warehouse_sql("SELECT * FROM dim_states")
DIM_CITIES_ORACLE = warehouse_sql("SELECT * FROM dim_cities")
SAS_ARRIVAL_DATES_ORACLE = (
    f"SELECT cicid, arrdate, {SAS_DATE_SQL.format(x='arrdate')} AS arrival_date FROM arrival_records"
)
