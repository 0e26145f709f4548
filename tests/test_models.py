"""Forecasts, segments, predictions and name matching against brute-force answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrivals_warehouse import schemas
from arrivals_warehouse.plans import matching, models
from arrivals_warehouse.sources import read_table


def records(spark, rows):
    """Arrival rows from (cicid, port, year, month, country, visa) tuples; other columns null."""
    names = schemas.ARRIVAL_RECORDS.fieldNames()
    out = []
    for cicid, port, yr, mon, cit, visa in rows:
        r = dict.fromkeys(names)
        r.update(cicid=float(cicid), i94port=port, i94yr=float(yr), i94mon=float(mon), i94cit=float(cit),
                 i94visa=float(visa), count=1.0, visatype="B2")
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, schemas.ARRIVAL_RECORDS)


def test_forecast_matches_least_squares(spark):
    rows = []
    cicid = 0
    # Port AAA: months 1..5 with 3, 5, 4, 0 (a gap), 8 travellers; BBB: one month only.
    for month, n in [(1, 3), (2, 5), (3, 4), (5, 8)]:
        for _ in range(n):
            cicid += 1
            rows.append((cicid, "AAA", 2016, month, 100, 2))
    rows.append((cicid, "AAA", 2016, 5, 100, 2))  # a repeated record counts once
    rows.append((9999, "BBB", 2016, 12, 100, 1))
    got = {r.i94port: r for r in models.forecast_monthly_arrivals(records(spark, rows)).collect()}
    # AAA is silent after May; it still gets the month after the table's last one.
    slope, intercept = np.polyfit(np.arange(12), [3, 5, 4, 0, 8, *[0] * 7], 1)
    assert got["AAA"].forecast == pytest.approx(max(0.0, intercept + slope * 12))
    assert (got["AAA"].year, got["AAA"].month, got["AAA"].history_months) == (2017, 1, 12)
    assert (got["BBB"].year, got["BBB"].month, got["BBB"].forecast) == (2017, 1, 1.0)


def test_forecast_uses_months_of_earlier_years(spark):
    counts = [9, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 4]
    rows = [(100 * t + k, "AAA", 2015 + t // 12, t % 12 + 1, 100, 2) for t, n in enumerate(counts) for k in range(n)]
    got = models.forecast_monthly_arrivals(records(spark, rows)).first()
    slope, intercept = np.polyfit(np.arange(24), counts, 1)
    assert got.forecast == pytest.approx(intercept + slope * 24) and got.history_months == 24


def test_backtest_forecasts_the_last_month_from_the_earlier_ones(spark):
    rows = []
    cicid = 0
    for month, n in [(1, 3), (2, 5), (3, 4), (4, 6), (6, 9)]:
        for _ in range(n):
            cicid += 1
            rows.append((cicid, "AAA", 2016, month, 100, 2))
    rows.append((9999, "BBB", 2016, 6, 100, 1))
    got = {r.i94port: r for r in models.forecast_backtest(records(spark, rows)).collect()}
    assert set(got) == {"AAA"}
    slope, intercept = np.polyfit(np.arange(5), [3, 5, 4, 6, 0], 1)
    expected = max(0.0, intercept + slope * 5)
    r = got["AAA"]
    assert (r.year, r.month, r.actual) == (2016, 6, 9)
    assert r.forecast == pytest.approx(expected) and r.abs_error == pytest.approx(abs(expected - 9))


def test_segments_group_identical_mixes(spark):
    rows = []
    cicid = 0
    for port, mix in [("AAA", [(100, 1)] * 9), ("AAB", [(100, 1)] * 3), ("CCC", [(200, 3)] * 5), ("CCD", [(200, 3)] * 2),
                      ("EEE", [(100, 1), (200, 3)] * 2), ("FFF", [(float("nan"), 2)])]:
        for cit, visa in mix:
            cicid += 1
            rows.append((cicid, port, 2016, 1, cit, visa))
    got = {r.i94port: r for r in models.cluster_ports_by_origin_mix(records(spark, rows), k=4).collect()}
    assert set(got) == {"AAA", "AAB", "CCC", "CCD", "EEE", "FFF"}
    assert got["FFF"].top_country is None and got["FFF"].pleasure_share == 1.0
    assert got["AAA"].segment == got["AAB"].segment
    assert got["CCC"].segment == got["CCD"].segment
    assert got["AAA"].segment != got["CCC"].segment
    assert got["AAA"].business_share == 1.0 and got["CCC"].student_share == 1.0
    assert got["EEE"].top_country == 100


def test_prediction_beats_the_majority_class_on_held_out_records(spark, data_root):
    arrivals = read_table(spark, f"{data_root}/sf0.01", "arrival_records")
    scored = models.predict_visa_category(arrivals)
    n = scored.count()
    assert n > 0 and scored.select("cicid").distinct().count() == n
    accuracy = scored.agg(F.avg((F.col("i94visa") == F.col("predicted")).cast("double"))).first()[0]
    majority = scored.groupBy("i94visa").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_matching_equals_brute_force(spark):
    ports = spark.createDataFrame(
        [("P1", "SAINT LOUIS", "MO"), ("P2", "FORT WORTH", "TX"), ("P3", "O''HARE", "IL"), ("P4", "ALDER", "OR"),
         ("P5", "ALDEN", "NY"), ("P6", "BIRCH BAY", "WA")],
        schemas.STAGE_PORTS,
    )
    names = ["St. Louis", "Ft Worth", "Saint Louiss", "Alder", "Aldr", "Aldex", "Birchbay", "Oak", "Birh By", "O'Hare", "-"]
    df = spark.createDataFrame([("airport", n) for n in names], "source string, name string")
    got = {(r.name, r.city_code, r.distance) for r in matching.match_places(df, ports).collect()}

    def key(s):
        return spark.createDataFrame([(s,)], "s string").select(matching.normalized("s")).first()[0]

    port_keys = {code: key(city) for code, city, _ in ports.collect()}
    expected = set()
    for n in names:
        k = key(n)
        if not k:
            continue
        d = {code: levenshtein(k, pk) for code, pk in port_keys.items()}
        best = min(d.values())
        if best <= 2:
            expected |= {(n, code, best) for code, v in d.items() if v == best}
    assert got == expected


def test_every_us_municipality_is_matched(spark):
    airports = spark.createDataFrame(
        [("US", "small_airport", "Alder Field", "Alder"), ("us", "heliport", "Clinic", "Birch"), ("CA", "large_airport", "X International", "Oak"), ("US", "closed", "Y", None)],
        "iso_country string, type string, name string, municipality string",
    )
    cities = spark.createDataFrame([("United States", "Elm"), ("France", "Ash")], "country string, city string")
    assert {tuple(r) for r in matching.place_names(airports, cities).collect()} == {("airport", "Alder"), ("airport", "Birch"), ("temperature", "Elm")}
