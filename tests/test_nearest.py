"""Nearest-station search against a brute-force scan of every pair."""

import math
import random

import pytest

from arrivals_warehouse.plans.climate import nearest_station_to_airport


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


@pytest.mark.parametrize("seed, n_stations, cell", [(1, 300, None), (2, 40, None), (3, 300, 0.004)])
def test_grid_search_equals_brute_force(spark, seed, n_stations, cell):
    rng = random.Random(seed)
    stations = []
    for i in range(n_stations):
        lat, lon = round(rng.uniform(-89.9, 89.9), 2), round(rng.uniform(-180, 180), 2)
        stations.append((f"S{i % 37}", f"{lat}", f"{lon}", lat, lon))
    # Two stations at the same place with different names: the smaller city wins.
    stations += [("B", "10.0", "10.0", 10.0, 10.0), ("A", "10.0", "10.0", 10.0, 10.0)]
    airports = [(f"K{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    airports += [("KNP", 90.0, 0.0), ("KDL", 0.0, 179.99), ("KTIE", 10.0, 10.0), ("KNULL", None, 5.0)]
    sdf = spark.createDataFrame(stations, "city string, lat_text string, lon_text string, lat double, lon double")
    adf = spark.createDataFrame(airports, "airport_id string, latitude double, longitude double")
    got = {r.airport_id: r for r in nearest_station_to_airport(adf, sdf, cell).collect()}
    assert set(got) == {a for a, lat, _ in airports if lat is not None}
    for airport_id, lat, lon in airports:
        if lat is None:
            continue
        best = min(stations, key=lambda s: (haversine(lat, lon, s[3], s[4]), s[0], s[1], s[2]))
        row = got[airport_id]
        assert row.station_city == best[0] and (row.station_latitude, row.station_longitude) == (best[3], best[4])
        assert row.distance_km == pytest.approx(haversine(lat, lon, best[3], best[4]), abs=1e-6)


def test_no_stations_gives_null_columns(spark):
    sdf = spark.createDataFrame([], "city string, lat_text string, lon_text string, lat double, lon double")
    adf = spark.createDataFrame([("K1", 1.0, 2.0)], "airport_id string, latitude double, longitude double")
    row = nearest_station_to_airport(adf, sdf).first()
    assert row.airport_id == "K1" and row.station_city is None and row.distance_km is None
