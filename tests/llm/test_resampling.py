"""Importance resampling against the same rules written with plain loops."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from texts import random_documents, table

from arrivals_warehouse.llm.queries import documents_like_benchmark
from arrivals_warehouse.llm.resampling import resampled, stretches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    own = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(own[k : k + n]) for n in range(1, longest + 1) for k in range(len(own) - n + 1)]
    return len(own), runs


def by_loops(rows, target, longest, buckets, least_words=20):
    own = {number: features(text, longest) for number, text in rows}
    s, t = (Counter(zlib.crc32(f.encode()) % buckets for _, runs in texts for f in runs) for texts in (own.values(), [features(x, longest) for x in target]))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    found = {}
    for number, (n, runs) in own.items():
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{'' if number is None else number}".encode()).hexdigest()[:8], 16)
        found[number] = [n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((d for d, v in found.items() if v[0] >= least_words), key=lambda d: (-found[d][3], d is not None, d))
    for k, d in enumerate(able[: 10 * len(able) // 100]):
        found[d][4] = k + 1
    return {d: tuple(v) for d, v in found.items()}


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (3, 97)])
def test_resampling_matches_plain_loops(spark, longest, buckets):
    rows = random_documents() + [(3000, "ends,with;marks" * 3000), (3001, "É\x00é [x] 1a")]
    target = ["A b the", None, "", "dd dd é"]
    found = resampled(table(spark, rows), spark.createDataFrame([(x,) for x in target], "text string"), longest, buckets).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == by_loops(rows, target, longest, buckets)


def test_resampling_of_repeated_rows_and_empty_tables(spark):
    long = "a b " * 10
    rows = [(7, long)] * 30 + [(None, "c " * 30), (None, None)]
    target = spark.createDataFrame([("a",)], "text string")
    found = resampled(table(spark, rows), target).collect()
    assert len(found) == 32 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert resampled(table(spark, rows), target.where("false")).count() == 32
    assert resampled(table(spark, rows).where("false"), target).count() == 0


def test_query_returns_one_row_for_each_document(spark, tmp_path):
    rows = random_documents()
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("the dd",)], "text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = documents_like_benchmark(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_features", "bigint"), ("weight", "bigint"), ("score", "bigint"), ("rank", "bigint")]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {d: v[1:] for d, v in by_loops(rows, ["the dd"], 1, 10_000).items()}


def test_stretches_never_cut_a_word():
    for text in ("", "abc", "a b c d e f", "x" * 50 + " " + "y" * 50, "a,b;c" * 20):
        parts = list(stretches(text, 7))
        assert "".join(parts) == text and [w for p in parts for w in WORD.findall(p)] == WORD.findall(text)
