"""Near-copies against a comparison of every two texts, and the helpers they rest on."""

import random

from texts import random_documents, table, words

from arrivals_warehouse.llm import near_copies as module
from arrivals_warehouse.llm.components import components


def by_every_pair(rows, size, similarity):
    sets = {}
    for number, text in rows:
        own = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[number] = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} or ({tuple(own)} if own else set())
    least = {number: number for number in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[a]] == least[a] for a in sets):
            break
    return {a: (len(sets[a]), least[a], least[a] == a) for a in sets}


def edited_copies(count=40, seed=5):
    """Made-up texts with copies of copies, each with a few words changed."""
    pick = random.Random(seed)
    texts = []
    for _ in range(count):
        own = pick.choice(texts).split() if texts and pick.random() < 0.8 else [str(pick.randint(0, 999)) for _ in range(80)]
        texts.append(" ".join(str(pick.randint(0, 999)) if pick.random() < 0.02 else w for w in own))
    return list(enumerate(texts))


def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = edited_copies() + [(n, text) for n, text in random_documents(20) if n is not None and n >= 1000] + [(2000, "The End"), (2001, "the end")]
    want = by_every_pair(rows, 3, 85)
    assert {r[0]: tuple(r)[1:] for r in module.near_copies(table(spark, rows), 3, 85).collect()} == want


def test_rows_without_id_and_empty_tables(spark):
    found = module.near_copies(table(spark, [(None, "a b c"), (1, "a b c"), (1, "a b c")]))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 1, True), (1, 1, 1, True)]
    assert module.near_copies(found.select("doc_id", found["component_id"].cast("string").alias("text")).where("false")).count() == 0


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_TEXTS", 5)
    rows = edited_copies(30, seed=8)
    assert {r[0]: tuple(r)[1:] for r in module.near_copies(table(spark, rows), 3, 85).collect()} == by_every_pair(rows, 3, 85)


def test_near_copies_that_meet_through_a_stranger_are_found(spark, monkeypatch):
    # Made-up sketches: all six texts share every key; the first is like none, the others form two groups.
    sketches = [bytes([k]) * 42 for k in (1, 2, 3, 2, 3, 3)]
    texts = spark.createDataFrame([(k, [7] * module.COLLECTIONS, s) for k, s in enumerate(sketches)], "id long, tables array<long>, sketch binary")
    for size in (4000, 2):
        monkeypatch.setattr(module, "BLOCK_SKETCHES", size)
        assert {tuple(r) for r in module.families(texts, 0.85).collect()} == {(1, 1), (3, 1), (2, 2), (4, 2), (5, 2)}


def test_components_of_paths_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 200), (300, 301), (301, 302), (302, 300)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 140)} | {301: 300, 302: 300}


def test_sketch_lets_every_member_and_few_others_through(spark):
    members = spark.range(-300, 30000, 30)
    through = {r.id for r in module.likely_in(spark.range(-300, 30000), members).collect()}
    assert {r.id for r in members.collect()} <= through
    assert len(through) < 1100


def test_only_the_sketch_of_fixed_size_is_broadcast(spark, monkeypatch):
    plans, store = [], module.stored

    def planned(frame):
        return frame._jdf.queryExecution().executedPlan().toString()

    def noted(frame, name):
        plans.append(planned(frame))
        return store(frame, name)

    monkeypatch.setattr(module, "stored", noted)
    monkeypatch.setattr("arrivals_warehouse.llm.components.stored", noted)
    plans.append(planned(module.near_copies(table(spark, edited_copies()), 3, 85)))
    assert sum(plan.count("SortMergeJoin") for plan in plans) > 10
    assert sum(plan.count("BroadcastExchange") for plan in plans) == 1
