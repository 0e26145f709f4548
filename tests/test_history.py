"""Versions, patterns, returning travellers and temperature periods on small made-up tables, with answers from plain loops."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrivals_warehouse import jobs, schemas
from arrivals_warehouse.operators import patterns
from arrivals_warehouse.plans import climate, history, travellers

EPOCH = dt.date(1960, 1, 1)


def records(spark, rows):
    """Arrival records from dictionaries; columns that a row doesn't name are null."""
    names = schemas.ARRIVAL_RECORDS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.ARRIVAL_RECORDS)


def test_each_filing_that_changes_something_is_a_version(spark):
    rows = [
        {"cicid": 1.0, "dtadfile": "20160301", "gender": "F", "i94visa": 2.0},
        {"cicid": 1.0, "dtadfile": "20160105", "gender": None, "i94visa": 2.0},
        {"cicid": 1.0, "dtadfile": "20160201", "gender": None, "i94visa": 2.0},
        {"cicid": 1.0, "dtadfile": "unreadable", "gender": "M", "i94visa": float("nan")},
        {"cicid": 1.0, "dtadfile": "20160301", "gender": "F", "i94visa": 2.0, "depdate": 10.0},
        {"cicid": 1.0, "dtadfile": "20160401", "gender": None, "i94visa": 2.0},
        {"cicid": 2.0, "dtadfile": "20160401"},
        {"cicid": 2.0, "dtadfile": "20160401"},
    ]
    versions = history.traveller_history(records(spark, rows))
    day = dt.date
    found = sorted((r.immigrant_id, r.version, r.valid_from, r.valid_to, r.is_current, r.gender, r.visa_code, r.departure_date) for r in versions.collect())
    assert found == [
        (1, 1, None, day(2016, 1, 5), False, "M", None, None),
        (1, 2, day(2016, 1, 5), day(2016, 3, 1), False, None, 2, None),
        (1, 3, day(2016, 3, 1), day(2016, 4, 1), False, "F", 2, EPOCH + dt.timedelta(10)),
        (1, 4, day(2016, 4, 1), None, True, None, 2, None),
        (2, 1, day(2016, 4, 1), None, True, None, None, None),
    ]
    facts = [(1, 2015, 12), (1, 2016, 1), (1, 2016, 2), (1, 2016, 3), (1, 2016, 3), (1, 2016, 4), (2, 2016, 3), (2, 2016, 4), (None, 2016, 4)]
    fact = spark.createDataFrame([(i, y, m, "A", "CA", "LOS", None) for i, y, m in facts], "id long, year int, month int, airport_id string, state_code string, city_code string, arrival_date date")
    known = Counter((r.id, r.as_of.month, r.version) for r in history.facts_as_known(fact, versions).collect())
    assert known == Counter([(1, 12, 1), (1, 1, 2), (1, 2, 2), (1, 3, 3), (1, 3, 3), (1, 4, 4), (2, 3, None), (2, 4, 1), (None, 4, None)])


def test_patterns_equal_a_count_of_all_combinations(spark):
    pick, rows = random.Random(5), []
    for k in range(237):
        country = pick.choice([1.0, 2.0, 2.0, 3.0, None, float("nan")])
        rows.append({"cicid": float(k), "i94cit": country, "i94res": country, "i94port": pick.choice("AABC"), "gender": pick.choice(["F", "M", None]), "i94visa": pick.choice([1.0, 2.0]), "occup": pick.choice([None, "é & x", ""])})
    counted = Counter()
    for r in rows:
        items = sorted(f"{c}={v:.0f}" if isinstance(v, float) else f"{c}={v}" for c, v in r.items() if c != "cicid" and v is not None and v == v)
        for size in range(1, len(items) + 1):
            counted.update(itertools.combinations(items, size))
    found = {r["items"]: r for r in travellers.profile_patterns(records(spark, [*rows, rows[0]]), 10).collect()}
    want = {s: n for s, n in counted.items() if len(s) > 1 and n * 10 >= len(rows)}
    assert {i: r.travellers for i, r in found.items()} == {" & ".join(s): n for s, n in want.items()} and len(want) > 50
    for s, n in want.items():
        lift = n / len(rows) / math.prod(counted[i,] / len(rows) for i in s)
        assert found[" & ".join(s)].lift == pytest.approx(lift) and found[" & ".join(s)]["size"] == len(s)
    assert travellers.profile_patterns(records(spark, []), 10).count() == 0


def test_patterns_grow_on_one_bit_for_each_row_and_value(spark, monkeypatch):
    """Once packed, 20,000 rows with three values take three bits each, in several blocks that are counted together."""
    monkeypatch.setattr(patterns, "BLOCK_BYTES", 1000)
    rows = spark.range(0, 20_000, 1, 3).select(F.when(F.col("id") % 2 == 0, "x").alias("a"), F.when(F.col("id") % 3 == 0, "y").otherwise("z").alias("b"))
    values = sorted(patterns.frequent_values(rows, 10))
    bits = patterns.value_bits(rows, values)
    sizes = [len(r.bits) for r in bits.collect()]
    assert values == [(0, "x"), (1, "y"), (1, "z")] and len(sizes) >= 3 and sum(sizes) < 20_000 * 3 / 8 * 1.1
    assert patterns.frequent_sets(bits, values, 3_334) == {(0, 1): 3_334, (0, 2): 6_666}
    assert patterns.frequent_sets(bits, values, 3_335) == {(0, 2): 6_666}


def test_returning_travellers_are_estimated_from_stored_sketches(spark, out_dir):
    pick = random.Random(6)
    months = [dt.date(2016, 11, 1), dt.date(2016, 12, 1), dt.date(2017, 1, 1)]
    size = {"NYC": 60_000, "LOS": 50, None: 30}
    visits = [(pick.randrange(n), port, pick.choice(months)) for port, n in size.items() for _ in range(2 * n)]
    visits += [(None, "LOS", months[0]), (1, "ONE", months[0])]
    seen = {}
    for traveller, port, month in visits:
        seen.setdefault((port, month), set()).add(traveller)
    table = spark.createDataFrame(visits, "traveller long, port string, month date")
    found = {(r.i94port, r.first_month, r.second_month): r for r in jobs.returning_travellers_by_port(table, out_dir).collect()}
    assert set(found) == {(port, a, b) for port in size for a, b in itertools.combinations(months, 2)}
    for (port, a, b), r in found.items():
        one, other = seen[port, a] - {None}, seen[port, b] - {None}
        allowed = 0.05 * len(one | other)
        assert abs(r.travellers - len(one | other)) <= allowed and abs(r.returning - len(one & other)) <= allowed


def every_cut(n, least, start=0):
    """All ways to cut n values into periods of at least so many."""
    yield [start]
    for cut in range(start + least, n - least + 1):
        for rest in every_cut(n, least, cut):
            yield [start, *rest]


@pytest.mark.parametrize("seed", range(40))
def test_periods_cost_least_of_all_cuts(seed):
    random_numbers = np.random.default_rng(seed)
    n = int(random_numbers.integers(1, 15))
    values = random_numbers.normal(size=n).round(1) + np.repeat(random_numbers.normal(0, 4, 5), 3)[:n]
    noise = (np.diff(values) ** 2).sum() / (2 * max(n - 1, 1))

    def cost(starts):
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(((p - p.mean()) ** 2).sum() + 2 * math.log(n) * noise for p in parts)

    cuts = list(every_cut(n, 2)) if n >= 4 else [[0]]
    assert climate.best_periods(values, 2) == min(cuts, key=lambda s: (round(cost(s), 7), len(s), s))


def test_level_shifts_of_a_city(spark):
    assert climate.best_periods(np.full(40, 12.3)) == [0]
    years = [y for y in range(1900, 1950) if y != 1910]
    rows = [("A", y, m, (10.0 if y < 1930 else 12.0) + 0.1 * (y % 2)) for y in years for m in range(1, 13)] + [("A", 1950, 1, 40.0), ("B", 2000, 1, 1.0)]
    rows += [("C", 1900, m, 5.0) for m in range(1, 13)]
    found = climate.temperature_break_points(spark.createDataFrame(rows, "city_code string, year int, month int, avg_temp double"))
    periods = {(r.city_code, r.period): (r.first_year, r.last_year, r.years, r.change and round(r.change, 1)) for r in found.collect()}
    assert periods == {("A", 1): (1900, 1929, 29, None), ("A", 2): (1930, 1949, 20, 2.0), ("C", 1): (1900, 1900, 1, None)}
