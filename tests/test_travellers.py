"""Monthly loads, visitors by day and the traveller cube on small made-up tables, with answers from plain loops."""

import datetime as dt
import itertools
import random

import pytest

from arrivals_warehouse import schemas
from arrivals_warehouse.plans import loads, travellers
from arrivals_warehouse.plans.model import Warehouse
from arrivals_warehouse.plans.records import port_month_over_month, weekday_arrival_profile

EPOCH = dt.date(1960, 1, 1)


def records(spark, rows):
    """Arrival records from dictionaries; columns that a row doesn't name are null."""
    names = schemas.ARRIVAL_RECORDS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.ARRIVAL_RECORDS)


def day_number(date):
    return float((date - EPOCH).days)


def test_visitors_are_counted_day_by_day(spark):
    pick, rows = random.Random(2), []
    for k in range(150):
        arrival = dt.date(2016, 1, 20) + dt.timedelta(pick.randint(0, 40))
        departure = pick.choice([None, arrival + dt.timedelta(pick.randint(-2, 30))])
        rows.append({"cicid": float(k), "arrdate": day_number(arrival), "depdate": departure and day_number(departure), "i94addr": pick.choice(["CA", "NY", "xx", None])})
    rows += [{"cicid": 900.0, "i94addr": "CA"}, {"cicid": 901.0, "arrdate": 0.0, "i94addr": "CA"}, {"cicid": 902.0, "arrdate": day_number(dt.date(2020, 1, 1)), "i94addr": "TX"}, rows[0]]
    codes = spark.createDataFrame([(c, c) for c in ("CA", "NY", "TX", "99")], schemas.STAGE_STATE_CODES)
    found = travellers.visitors_present_by_day(records(spark, rows), codes, "2016-02-01", "2016-02-20")
    want = {}
    for state in ("CA", "NY", "99", "TX"):
        for n in range(20):
            day = dt.date(2016, 2, 1) + dt.timedelta(n)
            stays = []
            for r in rows[:150] + rows[152:153]:
                own = r["i94addr"] if r["i94addr"] in ("CA", "NY", "TX") else "99"
                start = EPOCH + dt.timedelta(r["arrdate"])
                end = None if r.get("depdate") is None else EPOCH + dt.timedelta(r["depdate"])
                if own == state and (end is None or end >= start):
                    stays.append((start, end))
            want[state, day] = (
                sum(a <= day and (b is None or b >= day) for a, b in stays), sum(a == day for a, _ in stays), sum(b == day for _, b in stays)
            )
    assert {(r.state, r.day): (r.present, r.arrived, r.departed) for r in found.collect()} == want
    assert travellers.visitors_present_by_day(records(spark, []), codes).count() == 0


def test_cube_counts_each_traveller_once(spark):
    pick = random.Random(3)
    places = [(pick.randint(0, 30), 2016, pick.randint(1, 3), pick.choice(["CA", "NY"])) for _ in range(60)]
    traits = [(pick.randint(0, 30), pick.choice("AB"), pick.choice(["Business", "Student"]), pick.choice(["air", "sea"])) for _ in range(50)]
    fact = spark.createDataFrame(places, "id long, year int, month int, state_code string")
    immigrants = spark.createDataFrame(traits, "immigrant_id long, country string, visa_category string, mode string")
    want = {}
    for (a, year, month, state), (b, *rest) in itertools.product(places, traits):
        if a == b:
            for used in itertools.product([0, 1], repeat=5):
                key = tuple(v if use else None for v, use in zip([(year, month), state, *rest], used))
                want.setdefault((*(key[0] or (None, None)), *key[1:]), set()).add(a)
    found = travellers.traveller_cube(fact, immigrants).collect()
    assert len(found) == len(want) and {tuple(r)[:6]: r.travellers for r in found} == {k: len(v) for k, v in want.items()}
    assert travellers.traveller_cube(fact.where("false"), immigrants).count() == 0


@pytest.fixture
def warehouse(spark, data_root):
    return Warehouse.from_tables(spark, f"{data_root}/odd")


def rows_of(table):
    return sorted(map(str, table.collect()))


def test_loads_equal_a_full_build_and_repeat_without_effect(spark, warehouse, out_dir):
    report = loads.load_by_month(warehouse, out_dir).collect()
    full = {"immigrations": warehouse.immigrations, "immigrants": warehouse.immigrants, "time": warehouse.time}
    for table, rows in full.items():
        assert rows_of(loads.read_loaded(spark, out_dir, table)) == rows_of(rows)
    again = loads.load_by_month(warehouse, out_dir).collect()
    assert len(again) == len(report) and sum(r.added for r in again) == 0
    assert {r.table: r.rows for r in again} == {table: rows.count() for table, rows in full.items()}


def test_a_load_that_stops_between_two_tables_shows_nothing(spark, warehouse, out_dir, monkeypatch):
    arrivals = warehouse.staged_arrivals
    loads.load_month(warehouse, arrivals, out_dir, 2016, 1)
    before = {table: rows_of(loads.read_loaded(spark, out_dir, table)) for table in loads.LOADED_TABLES}
    write = loads.write_part

    def stopping(rows, root, table, load):
        if table == "time":
            raise InterruptedError("stopped for the test")
        return write(rows, root, table, load)

    monkeypatch.setattr(loads, "write_part", stopping)
    with pytest.raises(InterruptedError):
        loads.load_month(warehouse, arrivals, out_dir, 2016, 2)
    assert {table: rows_of(loads.read_loaded(spark, out_dir, table)) for table in loads.LOADED_TABLES} == before
    monkeypatch.setattr(loads, "write_part", write)
    loads.load_month(warehouse, arrivals, out_dir, 2016, 2)
    two_months = warehouse.immigrations.where("year = 2016 and month in (1, 2)")
    assert rows_of(loads.read_loaded(spark, out_dir, "immigrations")) == rows_of(two_months)


def test_records_without_a_port_have_profiles_of_their_own(spark):
    friday = day_number(dt.date(2016, 4, 1))
    rows = [{"cicid": float(k), "i94yr": 2016.0, "i94mon": 4.0, "i94port": port, "arrdate": friday + k % 2} for k, port in enumerate([None, None, None, "NYC"])]
    arrivals = records(spark, rows)
    assert {tuple(r) for r in weekday_arrival_profile(arrivals).collect()} == {(None, 6, 2, 2 / 3), (None, 7, 1, 1 / 3), ("NYC", 7, 1, 1.0)}
    found = {(r["i94port"], r["month"]): (r["travellers"], r["change"]) for r in port_month_over_month(arrivals).collect()}
    assert len(found) == 24 and found[None, 4] == (3, None) and found[None, 5] == (0, -1.0) and found["NYC", 4] == (1, None)
