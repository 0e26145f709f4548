"""Estimates and samples against exact answers and their allowed errors."""

import math

import pytest
from pyspark.sql import functions as F

from arrivals_warehouse.functions import whole
from arrivals_warehouse.plans import records
from arrivals_warehouse.sources import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def arrivals(spark, data_root, request):
    return read_table(spark, f"{data_root}/{request.param}", "arrival_records")


def test_distinct_travellers_per_port_within_five_percent(arrivals):
    est = {r.i94port: r.travellers for r in records.approx_distinct_travellers_by_port(arrivals).collect()}
    exact = {r.i94port: r.n for r in arrivals.groupBy("i94port").agg(F.count_distinct("cicid").alias("n")).collect()}
    assert set(est) == set(exact)
    for port, n in exact.items():
        assert abs(est[port] - n) <= 0.05 * n, port


def test_age_quantiles_within_one_percent_rank_error(arrivals):
    got = {r.i94visa: r for r in records.approx_age_quantiles_by_visa(arrivals).collect()}
    ages = arrivals.where(F.col("i94bir").isNotNull() & (F.col("i94bir") >= 0)).select(
        whole("i94visa").alias("v"), "i94bir"
    )
    by_visa = {}
    for r in ages.collect():
        by_visa.setdefault(r.v, []).append(r.i94bir)
    assert set(got) == set(by_visa)

    def exact(values, q):
        values = sorted(values)
        return values[max(0, math.ceil(q * len(values)) - 1)]

    for v, values in by_visa.items():
        assert got[v].n == len(values)
        for q, est in [(0.5, got[v].p50), (0.9, got[v].p90)]:
            assert exact(values, max(0.0, q - 0.01)) <= est <= exact(values, min(1.0, q + 0.01))


def test_frequent_countries_bounds(arrivals):
    n = arrivals.count()
    got = {r.code: r.records for r in records.frequent_countries(arrivals).collect()}
    exact = {
        r.code: r.c
        for r in arrivals.select(whole("i94cit").alias("code")).where("code IS NOT NULL").groupBy("code")
        .agg(F.count(F.lit(1)).alias("c")).collect()
    }
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got and abs(got[code] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert code not in got


def test_stratified_sample_sizes_and_repeatability(arrivals):
    sizes = {r.i94visa: r.n for r in arrivals.groupBy("i94visa").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = records.sample_by_visa(arrivals, seed=3)
    got = {r.i94visa: r.n for r in sample.groupBy("i94visa").agg(F.count(F.lit(1)).alias("n")).collect()}
    for visa, n in sizes.items():
        if n <= 1000:
            assert got.get(visa, 0) == n
        else:
            assert abs(got.get(visa, 0) - 1000) <= 130
    again = records.sample_by_visa(arrivals, seed=3)
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    assert sample.exceptAll(arrivals).count() == 0


def test_sample_does_not_depend_on_file_splits(spark, data_root):
    samples = []
    for size in ("128m", "1m", "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        arrivals = read_table(spark, f"{data_root}/sf0.01", "arrival_records")
        samples.append(sorted(map(repr, records.sample_by_visa(arrivals, seed=3).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] == samples[2]
