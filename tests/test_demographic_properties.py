"""State and city roll-ups on generated demographics against the rules written with pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arrivals_warehouse import schemas
from arrivals_warehouse.plans import places

RACES = list(schemas.RACE_COLUMNS)
SHARES = list(schemas.RACE_COLUMNS.values())

row = st.tuples(
    st.sampled_from(["Alder", "alder", "Birch", "Cedar"]),
    st.sampled_from(["OR", "ME"]),
    st.sampled_from([1000, 1001, 0, 2500]),
    st.sampled_from([None, 10, 20]),
    st.sampled_from([2.0, 2.5, None, 0.0, 3.3]),
    st.sampled_from(RACES),
    st.integers(0, 900),
)


def frame(rows):
    return pd.DataFrame(
        [
            {"city": c, "state": f"State {s}", "median_age": None, "male_population": None,
             "female_population": None, "total_population": t, "number_of_veterans": v, "foreign_born": None,
             "average_household_size": h, "state_code": s, "race": r, "count": n}
            for c, s, t, v, h, r, n in rows
        ]
    )


def spark_frame(spark, rows):
    data = [
        (c, f"State {s}", None, None, None, t, v, None, h, s, r, n) for c, s, t, v, h, r, n in rows
    ]
    return spark.createDataFrame(data, schemas.CITY_DEMOGRAPHICS)


def city_totals(pdf):
    pdf = pdf.assign(city_key=pdf["city"].str.lower())
    order = ["total_population", "female_population", "number_of_veterans", "foreign_born",
             "average_household_size", "state", "city"]
    ranked = pdf.sort_values(order, na_position="first", kind="mergesort")
    # The first row whole (pandas' groupby().first() would mix columns of different rows).
    return ranked.drop_duplicates(["city_key", "state_code"], keep="first")


def expected_states(pdf):
    cities = city_totals(pdf)

    def households(r):
        size = r["average_household_size"]
        if size is None or pd.isna(size) or size == 0:
            return None
        return int(np.rint(r["total_population"] / size))

    cities["households"] = cities.apply(households, axis=1)
    out = {}
    for (code, state), g in cities.groupby(["state_code", "state"]):
        pop = int(g["total_population"].fillna(0).sum())
        hh = int(pd.Series([h for h in g["households"] if h is not None], dtype="float64").sum())
        vets = int(pd.to_numeric(g["number_of_veterans"]).fillna(0).sum())
        rows = pdf[pdf["state_code"] == code]
        means = {r: rows.loc[rows["race"] == race, "count"].mean() for race, r in zip(RACES, SHARES)}
        total = sum(0.0 if pd.isna(m) else m for m in means.values())
        shares = {r: (None if pd.isna(m) or total == 0 else m / total) for r, m in means.items()}
        avg = None if hh == 0 else float(np.rint(pop / hh * 100) / 100)
        out[(code, state)] = (pop, vets, hh, avg, shares)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=20))
def test_state_rollup_matches_pandas(spark, rows):
    pdf = frame(rows)
    df = spark_frame(spark, rows)
    got = {(r.state_code, r.state): r for r in places.stage_states(df).collect()}
    expected = expected_states(pdf)
    assert set(got) == set(expected)
    for key, (pop, vets, hh, avg, shares) in expected.items():
        r = got[key]
        assert (r.population, r.num_veterans, r.num_households) == (pop, vets, hh)
        assert (r.avg_households is None and avg is None) or r.avg_households == pytest.approx(avg)
        for s in SHARES:
            assert (r[s] is None and shares[s] is None) or r[s] == pytest.approx(shares[s])


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=20))
def test_city_shares_match_pandas(spark, rows):
    pdf = frame(rows)
    df = spark_frame(spark, rows)
    ports = spark.createDataFrame(
        [("P1", "ALDER", "OR"), ("P2", "ALDER", "ME"), ("P3", "BIRCH", "OR"), ("P4", "DOGWOOD", "OR")],
        schemas.STAGE_PORTS,
    )
    got = {r.city_code: r for r in places.stage_cities(df, ports).collect()}
    cities = city_totals(pdf).set_index(["city_key", "state_code"])
    expected = {}
    for code, name, st_ in [("P1", "alder", "OR"), ("P2", "alder", "ME"), ("P3", "birch", "OR"), ("P4", "dogwood", "OR")]:
        if (name, st_) not in cities.index:
            continue
        c = cities.loc[(name, st_)]
        rows_ = pdf[(pdf["city"].str.lower() == name) & (pdf["state_code"] == st_)]
        counts = {r: rows_.loc[rows_["race"] == race, "count"].max() for race, r in zip(RACES, SHARES)}
        total = c["total_population"]
        expected[code] = {
            r: (None if total == 0 else (0 if pd.isna(n) else n) / total) for r, n in counts.items()
        }
    assert set(got) == set(expected)
    for code, shares in expected.items():
        for s in SHARES:
            v = got[code][s]
            assert (v is None and shares[s] is None) or (v is not None and math.isclose(v, shares[s]))
