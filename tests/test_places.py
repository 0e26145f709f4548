"""Demographic roll-ups, airports, the fact and the dimensions on small hand-built tables."""

import datetime as dt

import pytest

from arrivals_warehouse import schemas
from arrivals_warehouse.plans import places, star
from arrivals_warehouse.plans.codes import stage_travel_modes, stage_visa_categories

RACE = "American Indian and Alaska Native"


def demographics(spark, rows):
    full = [
        (city, "Oregon", None, None, None, total, vets, None, size, st, race, count)
        for city, st, total, vets, size, race, count in rows
    ]
    return spark.createDataFrame(full, schemas.CITY_DEMOGRAPHICS)


@pytest.fixture
def ports(spark):
    return spark.createDataFrame(
        [("AAA", "ALDER", "OR"), ("AAB", "ALDER", "ME")], schemas.STAGE_PORTS
    )


def test_state_rollup(spark):
    d = demographics(
        spark,
        [
            ("Alder", "OR", 1001, None, 2.0, "White", 800),
            ("Alder", "OR", 1001, None, 2.0, "Asian", 400),
            ("Hazel", "OR", 499, None, None, "White", 400),
        ],
    )
    row = places.stage_states(d).first().asDict()
    assert row["population"] == 1500 and row["num_veterans"] == 0
    assert row["num_households"] == 500 and row["avg_households"] == 3.0
    assert row["white"] == pytest.approx(0.6) and row["asian"] == pytest.approx(0.4)
    assert row["native"] is None and row["black"] is None


def test_city_rows_and_q4_case_folding(spark, ports):
    d = demographics(
        spark,
        [
            ("Alder", "OR", 1001, None, 2.0, "White", 800),
            ("Alder", "OR", 1001, None, 2.0, "Asian", 400),
            ("Alder", "OR", 1001, None, 2.0, "Asian", 300),
            ("Hazel", "OR", 499, None, None, "White", 400),
        ],
    )
    rows = places.stage_cities(d, ports).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert (r["city_code"], r["city"], r["state_code"]) == ("AAA", "Alder", "OR")
    assert r["white"] == pytest.approx(800 / 1001) and r["asian"] == pytest.approx(400 / 1001)
    assert r["native"] == 0.0


def test_city_totals_disagreeing_rows_pick_smallest(spark, ports):
    d = demographics(
        spark,
        [("Alder", "OR", 2000, 5, 2.0, "White", 800), ("alder", "OR", 1001, None, 2.0, RACE, 10)],
    )
    r = places.stage_cities(d, ports).first()
    assert r["total_population"] == 1001 and r["num_veterans"] is None


def airports_input(spark):
    rows = [
        ("K1", "large_airport", "Alder International", None, None, "US", None, "Alder", None, None, None, "-120.456, 45.123"),
        ("K2", "small_airport", "Alder International Field", None, None, "us", None, "ALDER", None, None, None, "-120.5, 45.2"),
        ("K3", "heliport", "Alder International Heliport", None, None, "US", None, "Alder", None, None, None, "1, 2"),
        ("K4", "large_airport", "Alder international", None, None, "US", None, "Alder", None, None, None, "1, 2"),
        ("K5", "large_airport", "Alder International", None, None, "CA", None, "Alder", None, None, None, "1, 2"),
        ("K6", "large_airport", "Nowhere International", None, None, "US", None, None, None, None, None, "1, 2"),
    ]
    return spark.createDataFrame(rows, schemas.AIRPORT_CODES)


def arrivals_input(spark):
    base = dict.fromkeys(schemas.ARRIVAL_RECORDS.fieldNames())
    rows = []
    for cicid, port, addr, cit, mode, arrdate in [
        (1.0, "AAA", "OR", 901.0, 1.0, 20545.0),
        (1.0, "AAA", "OR", 901.0, 1.0, 20545.0),
        (2.0, "AAA", "TX", 901.0, 3.0, 20547.0),
        (3.0, "AAB", "ME", 999.0, 1.0, 0.0),
        (4.0, "AAA", None, 901.0, None, 20545.0),
    ]:
        r = dict(base, cicid=cicid, i94port=port, i94addr=addr, i94cit=cit, i94mode=mode, arrdate=arrdate,
                 i94yr=2016.0, i94mon=4.0, i94visa=1.0, count=1.0, visatype="B1")
        rows.append(tuple(r[c] for c in schemas.ARRIVAL_RECORDS.fieldNames()))
    return spark.createDataFrame(rows, schemas.ARRIVAL_RECORDS)


def test_airports_fact_and_dimensions(spark, ports):
    airports = places.stage_airports(airports_input(spark), ports)
    assert {(r.airport_id, r.city_code, r.city) for r in airports.collect()} == {
        ("K1", "AAA", "alder"), ("K1", "AAB", "alder"), ("K2", "AAA", "alder"), ("K2", "AAB", "alder"),
    }
    k1 = airports.where("airport_id = 'K1'").first()
    assert (k1.longitude, k1.latitude) == (-120.456, 45.123)

    arrivals = star.stage_arrivals(arrivals_input(spark))
    fact = star.fact_immigrations(arrivals, airports).collect()
    by_id = {}
    for r in fact:
        by_id.setdefault(r.id, []).append(r)
    assert {k: len(v) for k, v in by_id.items()} == {1: 2, 3: 2}
    assert all(r.arrival_date is None for r in by_id[3])

    countries = spark.createDataFrame([(901, "North examplia")], schemas.STAGE_COUNTRIES)
    immigrants = star.dim_immigrants(arrivals, stage_travel_modes(spark), stage_visa_categories(spark), countries)
    assert sorted((r.immigrant_id, r.mode) for r in immigrants.collect()) == [(1, "Air"), (2, "land")]

    time = star.dim_time(arrivals).collect()
    assert {r.arrival_date for r in time} == {dt.date(2016, 4, 1), dt.date(2016, 4, 3), None}
    null_row = [r for r in time if r.arrival_date is None][0]
    assert all(v is None for v in null_row)

    one = star.fact_one_airport_per_port(arrivals, airports).collect()
    assert sorted((r.id, r.airport_id) for r in one) == [(1, "K1"), (3, "K1")]


def test_temperature_keeps_null_readings_from_1900(spark, ports):
    temps = spark.createDataFrame(
        [
            ("1899-12-01", 1.0, 0.1, "Alder", "United States", "45.12N", "120.45W"),
            ("1900-01-01", None, 0.1, "Alder", "United States", "45.12N", "120.45W"),
            ("1900-01-01", 2.0, 0.1, "Alder", "Canada", "45.12N", "120.45W"),
            ("not a date", 2.0, 0.1, "Alder", "United States", "45.12N", "120.45W"),
        ],
        schemas.CITY_TEMPERATURES,
    )
    staged = places.stage_temperature(temps, ports).collect()
    assert sorted(r.city_code for r in staged) == ["AAA", "AAB"]
    dim = star.dim_temperature(places.stage_temperature(temps, ports)).first()
    assert (dim.year, dim.month, dim.latitude, dim.longitude) == (1900, 1, 45.12, -120.45)
