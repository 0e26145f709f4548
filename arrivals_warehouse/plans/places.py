"""Staged place tables: airports, state and city demographics, US temperatures.

Ports come from the label file (at most a few hundred rows, broadcast). The
demographics table is small and fixed; the temperature table grows with the
history and is only filtered and joined to the broadcast port list.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import capitalize, iso_date, round_half_even, split_first_comma
from ..operators import bounded_broadcast, pick_row
from ..schemas import RACE_COLUMNS

AIRPORT_TYPES = ["small_airport", "medium_airport", "large_airport"]
FIRST_TEMPERATURE_DATE = _dt.date(1900, 1, 1)
TEMPERATURE_COUNTRY = "United States"

# City totals, in the order that picks one row when a city's rows disagree.
CITY_TOTALS = [
    "total_population",
    "female_population",
    "number_of_veterans",
    "foreign_born",
    "average_household_size",
]


def _ports_by_name(ports: DataFrame) -> DataFrame:
    return bounded_broadcast(
        ports.select(
            F.col("code").alias("port_code"),
            F.lower("city").alias("port_city"),
            F.col("state_code").alias("port_state"),
        )
    )


def stage_airports(airport_codes: DataFrame, ports: DataFrame) -> DataFrame:
    """International US airports, each paired with every port whose city names its municipality.

    Kept: `iso_country` `us` in any case, a small, medium or large airport type, a name
    containing `International` and a municipality. Names match lower-cased, whatever
    the state. Coordinates `"lon, lat"` split at the first comma into doubles.
    """
    kept = airport_codes.where(
        (F.lower("iso_country") == "us")
        & F.col("type").isin(AIRPORT_TYPES)
        & F.col("name").contains("International")
        & F.col("municipality").isNotNull()
    )
    lon, lat = split_first_comma("coordinates")
    paired = kept.join(_ports_by_name(ports), F.lower("municipality") == F.col("port_city"))
    return paired.select(
        F.col("ident").alias("airport_id"),
        F.col("port_code").alias("city_code"),
        F.lower("municipality").alias("city"),
        F.col("port_state").alias("state_code"),
        "type",
        "name",
        "elevation_ft",
        "gps_code",
        "iata_code",
        "local_code",
        lat.alias("latitude"),
        lon.alias("longitude"),
    )


def _city_totals(demographics: DataFrame) -> DataFrame:
    """One row of totals per city (lower-cased name, state code)."""
    d = demographics.withColumn("city_key", F.lower("city"))
    return pick_row(
        d,
        ["city_key", "state_code"],
        [F.col(c) for c in CITY_TOTALS],
        CITY_TOTALS + ["state", "city"],
    )


def _race_pivot(demographics: DataFrame, keys: list[str], agg) -> DataFrame:
    pivoted = demographics.groupBy(*keys).pivot("race", list(RACE_COLUMNS)).agg(agg)
    return pivoted.withColumnsRenamed(RACE_COLUMNS)


def stage_states(demographics: DataFrame) -> DataFrame:
    """State totals, persons per household and race shares rolled up from the cities.

    Totals sum one row per city, nulls as 0. Households per city are population
    over household size, rounded half-even. Race shares are the state's mean
    count per race, normalised to add to 1 over the races present.
    """
    cities = _city_totals(demographics).withColumn(
        "households",
        round_half_even(F.try_divide(F.col("total_population").cast("double"), F.col("average_household_size")))
        .try_cast("bigint"),
    )

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    totals = cities.groupBy("state_code", "state").agg(
        total("total_population").alias("population"),
        total("female_population").alias("female_population"),
        total("number_of_veterans").alias("num_veterans"),
        total("foreign_born").alias("foreign_born"),
        total("households").alias("num_households"),
    )
    means = _race_pivot(demographics, ["state_code"], F.avg("count"))
    races = list(RACE_COLUMNS.values())
    mean_sum = sum((F.coalesce(F.col(r), F.lit(0.0)) for r in races[1:]), F.coalesce(F.col(races[0]), F.lit(0.0)))
    shares = means.select(
        "state_code", *[F.try_divide(F.col(r), mean_sum).alias(r) for r in races]
    )
    out = totals.join(shares, "state_code", "left").withColumn(
        "avg_households",
        round_half_even(F.try_divide(F.col("population").cast("double"), F.col("num_households").cast("double")), 2),
    )
    return out.select(
        "state_code", "state", "population", "female_population", "num_veterans", "foreign_born",
        "num_households", "avg_households", *races,
    )


def stage_cities(demographics: DataFrame, ports: DataFrame) -> DataFrame:
    """One row per port whose city and state appear in the demographics.

    Share of a race = the city's count for it (the largest if repeated, 0 if absent)
    over the city's total population.
    """
    totals = _city_totals(demographics)
    counts = _race_pivot(
        demographics.withColumn("city_key", F.lower("city")), ["city_key", "state_code"], F.max("count")
    )
    races = list(RACE_COLUMNS.values())
    cities = totals.join(counts, ["city_key", "state_code"], "left")
    shares = [
        F.try_divide(F.coalesce(F.col(r), F.lit(0)).cast("double"), F.col("total_population").cast("double")).alias(r)
        for r in races
    ]
    matched = cities.join(
        _ports_by_name(ports),
        (F.col("port_state") == F.col("state_code")) & (F.col("port_city") == F.col("city_key")),
    )
    return matched.select(
        F.col("port_code").alias("city_code"),
        capitalize("city").alias("city"),
        "state_code",
        "state",
        F.col("total_population").cast("bigint").alias("total_population"),
        F.col("female_population").cast("bigint").alias("female_population"),
        F.col("number_of_veterans").cast("bigint").alias("num_veterans"),
        F.col("foreign_born").cast("bigint").alias("foreign_born"),
        F.col("average_household_size").alias("avg_households"),
        *shares,
    )


def stage_temperature(temperatures: DataFrame, ports: DataFrame) -> DataFrame:
    """US readings from 1900 on, one row per reading and port of that city name.

    Null temperatures are kept; unreadable dates are dropped. Repeated readings
    stay repeated.
    """
    us = temperatures.where(F.col("country") == TEMPERATURE_COUNTRY).withColumn("dt_date", iso_date("dt"))
    recent = us.where(F.col("dt_date") >= F.lit(FIRST_TEMPERATURE_DATE))
    paired = recent.join(_ports_by_name(ports), F.lower("city") == F.col("port_city"))
    return paired.select(
        F.col("port_code").alias("city_code"),
        F.col("dt_date").alias("dt"),
        F.col("average_temperature").alias("avg_temp"),
        F.col("average_temperature_uncertainty").alias("avg_temp_uncertainty"),
        "latitude",
        "longitude",
    )


# --- the staged places in DuckDB SQL over views `ports`, `airport_codes`,
# `city_demographics` and `city_temperatures`, used as test oracles ---

STAGED_AIRPORTS_SQL = """
SELECT a.ident AS airport_id, p.code AS city_code, lower(a.municipality) AS city,
       p.state_code, a.type, a.name, a.elevation_ft, a.gps_code, a.iata_code, a.local_code,
       TRY_CAST(trim(CASE WHEN strpos(a.coordinates, ',') > 0
                          THEN substr(a.coordinates, strpos(a.coordinates, ',') + 1) END) AS DOUBLE) AS latitude,
       TRY_CAST(trim(CASE WHEN strpos(a.coordinates, ',') > 0
                          THEN substr(a.coordinates, 1, strpos(a.coordinates, ',') - 1)
                          ELSE a.coordinates END) AS DOUBLE) AS longitude
FROM airport_codes a JOIN ports p ON lower(a.municipality) = lower(p.city)
WHERE lower(a.iso_country) = 'us'
  AND a.type IN ('small_airport', 'medium_airport', 'large_airport')
  AND contains(a.name, 'International')
  AND a.municipality IS NOT NULL
"""

CITY_TOTALS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT lower(city) AS city_key, state_code, state, city, total_population, female_population,
         number_of_veterans, foreign_born, average_household_size,
         row_number() OVER (
           PARTITION BY lower(city), state_code
           ORDER BY total_population NULLS FIRST, female_population NULLS FIRST,
                    number_of_veterans NULLS FIRST, foreign_born NULLS FIRST,
                    average_household_size NULLS FIRST, state NULLS FIRST, city NULLS FIRST) AS rn
  FROM city_demographics
) WHERE rn = 1
"""

STAGED_STATES_SQL = f"""
SELECT t.state_code, t.state, t.population, t.female_population, t.num_veterans, t.foreign_born,
       t.num_households,
       round_even(t.population / nullif(t.num_households, 0) * 100, 0) / 100 AS avg_households,
       m.native / nullif(m.total, 0) AS native, m.asian / nullif(m.total, 0) AS asian,
       m.black / nullif(m.total, 0) AS black, m.hispanic / nullif(m.total, 0) AS hispanic,
       m.white / nullif(m.total, 0) AS white
FROM (
  SELECT state_code, state,
         CAST(coalesce(sum(total_population), 0) AS BIGINT) AS population,
         CAST(coalesce(sum(female_population), 0) AS BIGINT) AS female_population,
         CAST(coalesce(sum(number_of_veterans), 0) AS BIGINT) AS num_veterans,
         CAST(coalesce(sum(foreign_born), 0) AS BIGINT) AS foreign_born,
         CAST(coalesce(sum(CAST(round_even(total_population / nullif(average_household_size, 0), 0) AS BIGINT)), 0) AS BIGINT) AS num_households
  FROM ({CITY_TOTALS_SQL}) GROUP BY state_code, state
) t LEFT JOIN (
  SELECT state_code, native, asian, black, hispanic, white,
         coalesce(native, 0) + coalesce(asian, 0) + coalesce(black, 0) + coalesce(hispanic, 0) + coalesce(white, 0) AS total
  FROM (
    SELECT state_code,
           avg(CASE WHEN race = 'American Indian and Alaska Native' THEN count END) AS native,
           avg(CASE WHEN race = 'Asian' THEN count END) AS asian,
           avg(CASE WHEN race = 'Black or African-American' THEN count END) AS black,
           avg(CASE WHEN race = 'Hispanic or Latino' THEN count END) AS hispanic,
           avg(CASE WHEN race = 'White' THEN count END) AS white
    FROM city_demographics GROUP BY state_code
  )
) m ON t.state_code = m.state_code
"""

STAGED_CITIES_SQL = f"""
SELECT p.code AS city_code, upper(substr(c.city, 1, 1)) || lower(substr(c.city, 2)) AS city,
       c.state_code, c.state, c.total_population, c.female_population,
       c.number_of_veterans AS num_veterans, c.foreign_born, c.average_household_size AS avg_households,
       coalesce(r.native, 0) / nullif(c.total_population, 0) AS native,
       coalesce(r.asian, 0) / nullif(c.total_population, 0) AS asian,
       coalesce(r.black, 0) / nullif(c.total_population, 0) AS black,
       coalesce(r.hispanic, 0) / nullif(c.total_population, 0) AS hispanic,
       coalesce(r.white, 0) / nullif(c.total_population, 0) AS white
FROM ({CITY_TOTALS_SQL}) c
LEFT JOIN (
  SELECT lower(city) AS city_key, state_code,
         max(CASE WHEN race = 'American Indian and Alaska Native' THEN count END) AS native,
         max(CASE WHEN race = 'Asian' THEN count END) AS asian,
         max(CASE WHEN race = 'Black or African-American' THEN count END) AS black,
         max(CASE WHEN race = 'Hispanic or Latino' THEN count END) AS hispanic,
         max(CASE WHEN race = 'White' THEN count END) AS white
  FROM city_demographics GROUP BY lower(city), state_code
) r ON c.city_key = r.city_key AND c.state_code = r.state_code
JOIN ports p ON p.state_code = c.state_code AND lower(p.city) = c.city_key
"""

STAGED_TEMPERATURE_SQL = """
SELECT p.code AS city_code, CAST(try_strptime(t.dt, '%Y-%m-%d') AS DATE) AS dt,
       t.average_temperature AS avg_temp, t.average_temperature_uncertainty AS avg_temp_uncertainty,
       t.latitude, t.longitude
FROM city_temperatures t JOIN ports p ON lower(t.city) = lower(p.city)
WHERE t.country = 'United States' AND CAST(try_strptime(t.dt, '%Y-%m-%d') AS DATE) >= DATE '1900-01-01'
"""
