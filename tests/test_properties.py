"""Properties: results do not depend on row order, partitioning or repeated records."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arrivals_warehouse import schemas
from arrivals_warehouse.plans import places, records, star
from arrivals_warehouse.plans.codes import stage_travel_modes, stage_visa_categories
from arrivals_warehouse.sources import read_table

from compare import as_bag

PORTS = [("AAA", "ALDER", "OR"), ("AAB", "ALDER", "ME"), ("BBB", "BIRCH", "TX")]
AIRPORTS = [("K1", "AAA", "alder", "OR"), ("K2", "AAA", "alder", "OR"), ("K1", "AAB", "alder", "ME"), ("K3", "BBB", "birch", "TX")]

record = st.tuples(
    st.integers(1, 12),                                    # cicid
    st.sampled_from(["AAA", "AAB", "BBB", "ZZZ"]),         # port
    st.sampled_from(["OR", "ME", "TX", None, "or"]),       # state
    st.sampled_from([1.0, 2.0, 3.0, 9.0, None]),           # mode
    st.sampled_from([20545.0, 20546.0, 0.0, None, -1.0]),  # arrival day
    st.sampled_from(["20160401", "20160501", None, "bad"]),
    st.sampled_from([20550.0, None, 20540.0]),             # departure day
)


def frame(spark, rows, partitions):
    names = schemas.ARRIVAL_RECORDS.fieldNames()
    out = []
    for cicid, port, state, mode, arr, filed, dep in rows:
        r = dict.fromkeys(names)
        r.update(cicid=float(cicid), i94port=port, i94addr=state, i94mode=mode, arrdate=arr, dtadfile=filed,
                 depdate=dep, i94yr=2016.0, i94mon=4.0, i94cit=901.0, i94visa=2.0, count=1.0, visatype="B2")
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, schemas.ARRIVAL_RECORDS).repartition(partitions)


def bag(df):
    return as_bag([tuple(r) for r in df.collect()])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(record, min_size=1, max_size=25), data=st.data())
def test_order_partitioning_and_repeats_do_not_matter(spark, rows, data):
    airports = spark.createDataFrame(
        [(a, c, city, s, "large_airport", "X International", None, None, None, None, 1.0, 2.0) for a, c, city, s in AIRPORTS],
        schemas.STAGE_AIRPORTS,
    )
    countries = spark.createDataFrame([(901, "Examplia")], schemas.STAGE_COUNTRIES)
    modes, visas = stage_travel_modes(spark), stage_visa_categories(spark)
    shuffled = data.draw(st.permutations(rows))
    repeated = rows + data.draw(st.lists(st.sampled_from(rows), max_size=10))
    a = frame(spark, rows, 1)
    b = frame(spark, shuffled, data.draw(st.integers(2, 5)))
    c = frame(spark, repeated, 3)

    def results(df):
        arrivals = star.stage_arrivals(df)
        return (
            bag(star.fact_immigrations(arrivals, airports)),
            bag(star.dim_immigrants(arrivals, modes, visas, countries)),
            bag(star.dim_time(arrivals)),
        )

    assert results(a) == results(b) == results(c)
    assert bag(records.dedupe_arrival_records(a)) == bag(records.dedupe_arrival_records(b))
    assert bag(records.dedupe_arrival_records(a)) == bag(records.dedupe_arrival_records(c))


def test_state_shares_add_to_one(spark, data_root):
    demo = read_table(spark, f"{data_root}/odd", "city_demographics")
    for row in places.stage_states(demo).collect():
        shares = [row[r] for r in schemas.RACE_COLUMNS.values() if row[r] is not None]
        if shares:
            assert sum(shares) == pytest.approx(1.0)
