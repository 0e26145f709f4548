"""Climate jobs: annual means, anomalies, warming trends, station coordinates, nearest stations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import haversine_km, signed_latitude, signed_longitude, split_fields, unit_vector
from ..functions.geo import EARTH_RADIUS_KM
from ..operators import pick_row
from ..operators.joins import BROADCAST_MAX_ROWS

BASELINE_YEARS = (1951, 1980)
MIN_TREND_YEARS = 10


def complete_annual_means(temperature: DataFrame) -> DataFrame:
    """Mean temperature per port city and year, for years with a reading in all 12 months."""
    readings = temperature.where(F.col("avg_temp").isNotNull() & ~F.isnan("avg_temp"))
    annual = readings.groupBy("city_code", "year").agg(
        F.count_distinct("month").alias("months"), F.avg("avg_temp").alias("annual_mean")
    )
    return annual.where(F.col("months") == 12).select("city_code", "year", "annual_mean")


def temperature_anomalies(temperature: DataFrame, baseline_years: tuple[int, int] = BASELINE_YEARS) -> DataFrame:
    """Annual mean per complete year minus the city's mean over the baseline years."""
    annual = complete_annual_means(temperature)
    lo, hi = baseline_years
    baseline = (
        annual.where(F.col("year").between(lo, hi))
        .groupBy("city_code")
        .agg(F.avg("annual_mean").alias("baseline"))
    )
    return annual.join(baseline, "city_code", "left").select(
        "city_code", "year", "annual_mean", "baseline",
        (F.col("annual_mean") - F.col("baseline")).alias("anomaly"),
    )


def temperature_trend_per_city(temperature: DataFrame, min_years: int = MIN_TREND_YEARS) -> DataFrame:
    """Least-squares slope of the annual mean against year, in degrees per decade."""
    annual = complete_annual_means(temperature)
    fits = annual.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("years"), F.regr_slope("annual_mean", "year").alias("slope")
    )
    cities = temperature.select("city_code").distinct()
    joined = cities.join(fits, "city_code", "left")
    years = F.coalesce(F.col("years"), F.lit(0)).cast("bigint")
    return joined.select(
        "city_code", years.alias("years"),
        F.when(years >= min_years, F.col("slope") * 10.0).alias("slope_per_decade"),
    )


def best_periods(values: np.ndarray, least: int = 10) -> list[int]:
    """Where the periods of a series begin, for the cut with the least cost among all possible ones.

    A period has at least the given number of values. It costs the squared differences from its mean plus
    2 ln(n) times the variance of the noise, which is taken from successive values. Equal costs go to fewer periods, then to earlier breaks.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    values = values - values.mean()
    penalty = 2 * math.log(n) * float((np.diff(values) ** 2).sum()) / (2 * (n - 1))
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    # Costs that differ by less than the rounding of the sums are equal.
    step = max(float(squares[-1]), 1e-12) * 1e-10
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for end in range(least, n + 1):
        choices = []
        for start in (s for s in best if s <= end - least):
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            choices.append((best[start][0] + max(spread, 0.0) + penalty, [*best[start][1], start]))
        lowest = min(cost for cost, _ in choices)
        best[end] = min((c for c in choices if c[0] <= lowest + step), key=lambda c: (len(c[1]), c[1]))
    return best[n][1]


def temperature_break_points(temperature: DataFrame, least: int = 10) -> DataFrame:
    """The periods between which the yearly temperature level of a port city shifted.

    Each city's complete years are cut at the best places by dynamic programming. A group holds one row
    for each year, so its size doesn't grow with the number of readings.
    """

    def periods(city: pd.DataFrame) -> pd.DataFrame:
        city = city.sort_values("year")
        starts = best_periods(city["annual_mean"].to_numpy(), least)
        parts = [city.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(city)])]
        means = [float(p["annual_mean"].mean()) for p in parts]
        return pd.DataFrame({
            "city_code": city["city_code"].iloc[0], "period": range(1, len(parts) + 1),
            "first_year": [p["year"].iloc[0] for p in parts], "last_year": [p["year"].iloc[-1] for p in parts],
            "years": [len(p) for p in parts], "mean_temp": means, "change": [None, *np.diff(means)],
        })

    columns = "city_code string, period int, first_year int, last_year int, years bigint, mean_temp double, change double"
    return complete_annual_means(temperature).groupBy("city_code").applyInPandas(periods, columns)


def station_coordinates(temperatures: DataFrame) -> DataFrame:
    """Each distinct station text with its reading count and signed decimal degrees."""
    return temperatures.groupBy("city", "country", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("readings")
    ).select(
        "city", "country", "latitude", "longitude", "readings",
        signed_latitude("latitude").alias("lat"), signed_longitude("longitude").alias("lon"),
    )


def airport_coordinates(airport_codes: DataFrame) -> DataFrame:
    """Every airport's coordinate text split into numeric longitude and latitude."""
    lon, lat = split_fields("coordinates")
    return airport_codes.select("ident", lon.alias("longitude"), lat.alias("latitude"))


def us_stations(temperatures: DataFrame, country: str = "United States") -> DataFrame:
    """Distinct US stations with signed coordinates; unreadable coordinates dropped."""
    return (
        temperatures.where(F.col("country") == country)
        .select("city", "latitude", "longitude")
        .distinct()
        .select(
            "city", F.col("latitude").alias("lat_text"), F.col("longitude").alias("lon_text"),
            signed_latitude("latitude").alias("lat"), signed_longitude("longitude").alias("lon"),
        )
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    )


def _cells(df: DataFrame, size: float) -> DataFrame:
    return df.withColumns({f"_c{a}": F.floor(F.col(f"_{a}") / size).cast("int") for a in "xyz"})


def _on_sphere(df: DataFrame, lat: str, lon: str) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumns({"_x": x, "_y": y, "_z": z})


def first_cell_size(stations: int) -> float:
    """A starting cell edge that puts a few stations in an airport's 27-cell block on average.

    Stations lie on the unit sphere (area 4*pi); a cell of edge s cuts about
    s*s of it, so 27 cells hold about 27 * n * s*s / (4*pi) stations.
    """
    if stations <= 0:
        return 2.0
    return max(0.002, min(2.0, math.sqrt(4 * 4 * math.pi / (27 * stations))))


def nearest_station_to_airport(
    airports: DataFrame, stations: DataFrame, cell_size: float | None = None
) -> DataFrame:
    """For each airport, the station at the least haversine distance.

    Points are placed on a grid over their x, y, z coordinates on the unit
    sphere. An airport looks at the stations in the 27 cells around its own and
    is settled when the best distance is below the distance to anything outside
    that block (a chord is at least the gap to the block's faces). Unsettled
    airports repeat with cells twice as large; once a cell spans the whole
    sphere every station is a candidate, so the answer is exact while each
    airport is compared with nearby stations only. The first cell edge follows
    from the number of stations (counted once; the station grid is broadcast
    only when that count is at most the broadcast limit). Ties go to the station city,
    then latitude text, then longitude text. Airports are null-padded when there
    are no stations.
    """
    points = airports.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~F.isnan("latitude") & ~F.isnan("longitude")
    ).select("airport_id", "latitude", "longitude")
    points = _on_sphere(pick_row(points, ["airport_id"], [F.col("latitude"), F.col("longitude")]), "latitude", "longitude")
    located = _on_sphere(stations, "lat", "lon").select(
        "city", "lat_text", "lon_text", "lat", "lon", "_x", "_y", "_z"
    ).checkpoint(eager=True)
    station_count = located.count()
    small = station_count <= BROADCAST_MAX_ROWS
    offsets = F.sequence(F.lit(-1), F.lit(1))
    found = None
    pending = points
    size = cell_size or first_cell_size(station_count)
    while True:
        covers_all = size >= 2.0
        probes = (
            _cells(pending, size)
            .withColumn("_dx", F.explode(offsets))
            .withColumn("_dy", F.explode(offsets))
            .withColumn("_dz", F.explode(offsets))
            .withColumns({f"_p{a}": F.col(f"_c{a}") + F.col(f"_d{a}") for a in "xyz"})
        )
        st = _cells(located, size).select(
            "city", "lat_text", "lon_text", "lat", "lon",
            *[F.col(f"_c{a}").alias(f"_p{a}") for a in "xyz"],
        )
        st = F.broadcast(st) if small else st
        cand = probes.join(st, ["_px", "_py", "_pz"]).withColumn(
            "distance_km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        )
        best = pick_row(
            cand,
            ["airport_id"],
            [F.col("distance_km"), F.col("city"), F.col("lat_text"), F.col("lon_text")],
            ["distance_km", "city", "lat", "lon"],
        )
        judged = _cells(pending, size).join(best, "airport_id", "left")
        if covers_all:
            settled = judged.select("airport_id", "distance_km", "city", "lat", "lon")
            found = settled if found is None else found.unionByName(settled)
            break
        # Distance from the airport to the nearest face of its 3x3x3 block of cells.
        gaps = [
            F.least(
                F.col(f"_{a}") - (F.col(f"_c{a}") - 1) * size,
                (F.col(f"_c{a}") + 2) * size - F.col(f"_{a}"),
            )
            for a in "xyz"
        ]
        safe_km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.least(*gaps) / 2))
        judged = judged.withColumn(
            "_settled", F.coalesce(F.col("distance_km") < safe_km, F.lit(False))
        ).checkpoint(eager=True)
        settled = judged.where("_settled").select("airport_id", "distance_km", "city", "lat", "lon")
        found = settled if found is None else found.unionByName(settled)
        pending = judged.where(~F.col("_settled")).select(*points.columns)
        if pending.isEmpty():
            break
        size *= 2
    return found.select(
        "airport_id",
        F.col("city").alias("station_city"),
        F.col("lat").alias("station_latitude"),
        F.col("lon").alias("station_longitude"),
        "distance_km",
    )


# --- DuckDB SQL for the climate jobs, used as test oracles ---

def _climate_sql() -> tuple[str, str, str, str, str]:
    from .star import SIGNED_SQL, warehouse_sql

    annual = """
annual AS (
  SELECT city_code, year, avg(avg_temp) AS annual_mean
  FROM dim_temperature WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)
  GROUP BY city_code, year HAVING count(DISTINCT month) = 12)"""
    anomalies = warehouse_sql(f"""
, {annual.strip()}
SELECT a.city_code, a.year, a.annual_mean, b.baseline, a.annual_mean - b.baseline AS anomaly
FROM annual a LEFT JOIN (SELECT city_code, avg(annual_mean) AS baseline FROM annual
                         WHERE year BETWEEN 1951 AND 1980 GROUP BY city_code) b ON a.city_code = b.city_code
""")
    trend = warehouse_sql(f"""
, {annual.strip()}
SELECT c.city_code, coalesce(f.years, 0) AS years,
       CASE WHEN coalesce(f.years, 0) >= 10 THEN f.slope * 10.0 END AS slope_per_decade
FROM (SELECT DISTINCT city_code FROM dim_temperature) c
LEFT JOIN (SELECT city_code, count(*) AS years, regr_slope(annual_mean, year) AS slope FROM annual GROUP BY city_code) f
  ON c.city_code = f.city_code
""")
    stations = f"""
SELECT city, country, latitude, longitude, count(*) AS readings,
       {SIGNED_SQL.format(x='latitude', letter='N')} AS lat, {SIGNED_SQL.format(x='longitude', letter='E')} AS lon
FROM city_temperatures GROUP BY city, country, latitude, longitude
"""
    airports = r"""
SELECT ident,
       TRY_CAST(regexp_replace(string_split(coordinates, ',')[1], '\s', '', 'g') AS DOUBLE) AS longitude,
       TRY_CAST(regexp_replace(string_split(coordinates, ',')[2], '\s', '', 'g') AS DOUBLE) AS latitude
FROM airport_codes
"""
    nearest = warehouse_sql(f"""
, stations AS (
  SELECT * FROM (
    SELECT DISTINCT city, latitude AS lat_text, longitude AS lon_text,
           {SIGNED_SQL.format(x='latitude', letter='N')} AS lat, {SIGNED_SQL.format(x='longitude', letter='E')} AS lon
    FROM city_temperatures WHERE country = 'United States')
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
points AS (
  SELECT DISTINCT ON (airport_id) airport_id, latitude, longitude FROM staged_airports
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  ORDER BY airport_id, latitude, longitude),
pairs AS (
  SELECT p.airport_id, s.city, s.lat_text, s.lon_text, s.lat, s.lon,
         2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin((radians(s.lat) - radians(p.latitude)) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(p.longitude)) / 2), 2)))) AS distance_km
  FROM points p, stations s)
SELECT p.airport_id, b.city AS station_city, b.lat AS station_latitude, b.lon AS station_longitude, b.distance_km
FROM points p LEFT JOIN (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY distance_km, city, lat_text, lon_text) = 1
) b ON p.airport_id = b.airport_id
""")
    return anomalies, trend, stations, airports, nearest


(
    TEMPERATURE_ANOMALIES_SQL,
    TEMPERATURE_TREND_SQL,
    STATION_COORDINATES_SQL,
    AIRPORT_COORDINATES_SQL,
    NEAREST_STATION_SQL,
) = _climate_sql()
