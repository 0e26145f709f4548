"""Coordinate expressions: hemisphere-lettered text, `lon, lat` pairs and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _signed(x: Column, positive_letter: str) -> Column:
    magnitude = x.substr(F.lit(1), F.length(x) - 1)
    value = magnitude.try_cast("double")
    return F.when(x.contains(positive_letter), value).otherwise(-value)


def signed_latitude(x: Column | str) -> Column:
    """`12.50N` -> 12.5; any text without an upper-case `N` is southern (negative)."""
    x = F.col(x) if isinstance(x, str) else x
    return _signed(x, "N")


def signed_longitude(x: Column | str) -> Column:
    """`7.25E` -> 7.25; any text without an upper-case `E` is western (negative)."""
    x = F.col(x) if isinstance(x, str) else x
    return _signed(x, "E")


def split_first_comma(x: Column | str) -> tuple[Column, Column]:
    """(longitude, latitude) of `"lon, lat"` text split at its first comma, trimmed."""
    x = F.col(x) if isinstance(x, str) else x
    parts = F.split(x, ",", 2)
    lon = F.trim(F.get(parts, 0)).try_cast("double")
    lat = F.trim(F.get(parts, 1)).try_cast("double")
    return lon, lat


def split_fields(x: Column | str) -> tuple[Column, Column]:
    """(longitude, latitude) from the first two comma-separated fields, spaces removed."""
    x = F.col(x) if isinstance(x, str) else x
    parts = F.split(x, ",")

    def field(i: int) -> Column:
        return F.regexp_replace(F.get(parts, i), r"\s", "").try_cast("double")

    return field(0), field(1)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude and longitude in degrees."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
