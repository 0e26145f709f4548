"""Removal of repeated passages against a search with a set of all earlier windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from texts import random_documents, table, words

from arrivals_warehouse.llm import repeats
from arrivals_warehouse.llm.suffix_array import equal_windows, remove_repeated_bytes, shared_prefixes, suffix_array
from arrivals_warehouse.llm.suffix_tree import remove_repeated_passages


def without_repeats(rows, width, split, join):
    seen, out = set(), {}
    for number, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        letters = split(text)
        gone = [False] * len(letters)
        for k in range(len(letters) - width + 1):
            window = tuple(letters[k : k + width])
            if window in seen:
                gone[k : k + width] = [True] * width
            seen.add(window)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[number] = (len(letters), sum(gone), runs, join(x for x, g in zip(letters, gone) if not g))
    return out


@pytest.mark.parametrize(("width", "anchor"), [(4, 2), (4, 4), (7, 3)])
def test_word_passages(spark, width, anchor):
    rows = random_documents()
    found = remove_repeated_passages(table(spark, rows), width, anchor).collect()
    want = without_repeats(rows, width, words, " ".join)
    assert {r[0]: tuple(r)[1:] for r in found} == {k: (n, gone, kept) for k, (n, gone, _, kept) in want.items()}


@pytest.mark.parametrize(("width", "anchor"), [(6, 3), (12, 5), (50, 16)])
def test_byte_passages(spark, width, anchor):
    rows = random_documents()
    found = remove_repeated_bytes(table(spark, rows), width, anchor).collect()
    want = without_repeats(rows, width, lambda text: (text or "").encode(), bytes)
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == want


def test_repeated_rows_are_one_document_and_empty_tables_give_none(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "x a b c d")]
    found = remove_repeated_passages(table(spark, rows), 4, 2).collect()
    assert sorted(tuple(r) for r in found) == [(1, 6, 0, "a b c d e f"), (1, 6, 0, "a b c d e f"), (2, 5, 4, "x")]
    assert remove_repeated_bytes(table(spark, rows).where("false")).count() == 0


def test_rows_without_an_id_and_versions_of_one_id_are_documents_of_their_own(spark):
    pick = random.Random(9)
    shared = [" ".join(pick.choice("abcdefgh") for _ in range(12)) for _ in range(6)]
    rows = [(pick.choice([None, None, 1, 1, 2, 3]), " ".join(pick.sample(shared, 2)) + f" {k}") for k in range(60)]
    rows += [(50 + k, f"own words of text number {k} stay where they are") for k in range(3)]
    version = {r[1]: r[2] for r in spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "xxhash64(text)").collect()}
    repeated = Counter(number for number, _ in rows)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, version[r[1]] if repeated[r[0]] > 1 else 0))
    found = remove_repeated_passages(table(spark, rows), 5, 2).collect()
    want = without_repeats([(place, text) for place, (_, text) in enumerate(ordered)], 5, words, " ".join)
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(str((ordered[k][0], n, gone, kept)) for k, (n, gone, _, kept) in want.items())
    found = remove_repeated_bytes(table(spark, rows), 9, 4).collect()
    want = without_repeats([(place, text) for place, (_, text) in enumerate(ordered)], 9, str.encode, bytes)
    assert sorted(str((*r[:4], bytes(r[4]))) for r in found) == sorted(str((ordered[k][0], *v)) for k, v in want.items())


def test_suffix_array_and_shared_prefixes():
    random = np.random.default_rng(1)
    for _ in range(60):
        text = random.integers(2, 2 + random.integers(1, 4), random.integers(1, 200)).astype(np.uint8)
        text[random.random(len(text)) < 0.05] = 1
        text = np.append(text, [1, 0]).astype(np.uint8)
        data, depth = text.tobytes(), int(random.integers(1, 12))
        order = suffix_array(text, depth)
        assert sorted(order) == list(range(len(text)))
        prefixes = [data[i : i + depth] for i in order]
        assert prefixes == sorted(prefixes)
        common = shared_prefixes(text, order, np.array([0]), 500)
        for a, b in zip(order, order[1:]):
            n = int(common[b])
            assert data[a : a + n] == data[b : b + n] and data[a + n : a + n + 1] != data[b + n : b + n + 1]


def test_only_pieces_that_can_share_a_window_are_searched_and_copies_once():
    pick = random.Random(4)
    own = ["".join(pick.choice("abcdefghij ") for _ in range(600)) for _ in range(41)]
    phrase = "the same short phrase in all"
    texts = [own[0]] * 40 + [t[:300] + phrase + t[300:] for t in own[1:]]
    searched = []

    def find(letters, windows, width):
        searched.append(len(letters.data))
        return equal_windows(letters, windows, width)

    same = repeats.Repeats(repeats.plain_bytes, 100, 16, find)
    packed = []
    for k, text in enumerate(texts):
        batch = pa.RecordBatch.from_pydict({"doc": pa.array([k]), "version": pa.array([0]), "text": [text]})
        packed += repeats.send_pieces(iter([batch]), same, 1)
    found = repeats.search_pieces(pa.Table.from_batches(packed), same).to_pylist()
    gone = {k: set() for k in range(len(texts))}
    for r in found:
        gone[r["doc"]].update(range(r["span"] >> 32, r["span"] & 0xFFFFFFFF))
    assert [len(gone[k]) for k in range(len(texts))] == [0] + [600] * 39 + [0] * 40
    assert sum(searched) < 600
