"""Links between made-up arrivals and their damaged copies, against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from arrivals_warehouse import schemas
from arrivals_warehouse.plans.linkage import COMPARED, link_records

DAMAGE = [{}, {"gender": None, "biryear": 1.0}, {"arrdate": 1.0}, {"arrdate": -1.0}, {"fltno": None, "depdate": None}]


def arrival(pick, number):
    day = pick.randint(20454, 20480)
    return {
        "cicid": float(number), "i94port": pick.choice(["NYC", "LOS", "MIA"]), "airline": pick.choice(["AA", "BB", None]), "fltno": f"{pick.randint(1, 60):05}",
        "arrdate": float(day), "depdate": pick.choice([None, float("nan"), float(day + pick.randint(1, 20))]), "biryear": float(pick.randint(1940, 2000)),
        "gender": pick.choice(["F", "M", None]), "i94cit": float(pick.randint(100, 110)), "i94addr": pick.choice(["NY", "CA", None]), "visatype": pick.choice(["B1", "B2"]),
        "dtadfile": f"2016{pick.randint(1, 12):02}{pick.randint(1, 28):02}",
    }


def test_links_equal_the_best_of_all_pairs(spark):
    pick = random.Random(8)
    records = [arrival(pick, n) for n in range(600)]
    records += [records[5] | {"cicid": 700.0}, {"cicid": 701.0}, {"cicid": 702.0}]
    copies = {}
    for n in range(0, 600, 3):
        damage = pick.choice(DAMAGE)
        copies[-n - 1] = {**records[n], **{c: v and records[n][c] + v for c, v in damage.items()}}
    copies[-801] = dict(copies[-1])
    strangers = {-n: arrival(pick, n) | {"i94port": "SEA"} for n in range(900, 940)}
    names = [n for n in schemas.ARRIVAL_RECORDS.fieldNames() if n not in ("cicid", "admnum")]
    kinds = {f.name: f.dataType.simpleString() for f in schemas.ARRIVAL_RECORDS}
    table = spark.createDataFrame([tuple(r.get(n) for n in schemas.ARRIVAL_RECORDS.fieldNames()) for r in records], schemas.ARRIVAL_RECORDS)
    again = spark.createDataFrame([(i, *(r.get(n) for n in names)) for i, r in (copies | strangers).items()], "copy_id long, " + ", ".join(f"{n} {kinds[n]}" for n in names))

    def likeness(a, b):
        both = [(a.get(c), b.get(c)) for c in COMPARED if None not in (a.get(c), b.get(c))]
        return sum(1 if x == y else -1 for x, y in both if x == x and y == y)

    found = {r.copy_id: r for r in link_records(table, again).collect()}
    want = {i: int(max(records, key=lambda r: (likeness(r, c), -r["cicid"]))["cicid"]) for i, c in copies.items()}
    right = sum(i in found and found[i].immigrant_id == n for i, n in want.items())
    assert right >= 0.97 * len(want) and right >= 0.97 * len(found) and not set(found) & set(strangers)
    assert all(0.5 <= r.probability <= 1 for r in found.values())
    assert link_records(table, again.where("false")).count() == 0 and link_records(table.where("false"), again).count() == 0


def test_pairs_that_agree_alike_are_kept_as_one_row(spark, monkeypatch):
    pick, frame, kept = random.Random(3), type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda table: kept.append(checkpoint(table)) or kept[-1])
    one = arrival(pick, 0) | {"gender": "F", "airline": "AA", "depdate": None}
    names, kinds = list(one), ", ".join(f"{c} {'string' if isinstance(v, str) or c == 'i94addr' else 'double'}" for c, v in one.items())
    table = spark.createDataFrame([tuple((one | {"cicid": float(n), "fltno": f"{n:05}"})[c] for c in names) for n in range(1, 201)], kinds)
    copy = spark.createDataFrame([tuple((one | {"fltno": "other"})[c] for c in names)], kinds).withColumn("copy_id", F.lit(-1)).drop("cicid")
    link_records(table, copy).collect()
    assert [(r.n, r.immigrant_id) for r in kept[0].collect()] == [(200, 1)]
