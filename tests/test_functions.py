"""Column expressions on hand-computed cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from arrivals_warehouse.functions import (
    calendar_parts,
    capitalize,
    compact_date,
    register_sql_functions,
    round_half_even,
    sas_date,
    sas_date_keep_zero,
    signed_latitude,
    signed_longitude,
    split_fields,
    split_first_comma,
    strip,
)


def one(spark, expr, value, ddl):
    df = spark.createDataFrame([(value,)], f"x {ddl}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "days, expected",
    [(20545.0, dt.date(2016, 4, 1)), (-1.0, dt.date(1959, 12, 31)), (20545.9, dt.date(2016, 4, 1)),
     (0.0, None), (float("nan"), None), (None, None)],
)
def test_sas_date(spark, days, expected):
    assert one(spark, sas_date, days, "double") == expected


def test_sas_date_keep_zero(spark):
    assert one(spark, sas_date_keep_zero, 0.0, "double") == dt.date(1960, 1, 1)
    assert one(spark, sas_date_keep_zero, float("nan"), "double") is None


@pytest.mark.parametrize(
    "text, expected",
    [("12.50N", 12.5), ("12.50S", -12.5), ("12.50n", -12.5), ("junk", None), (None, None), ("", None)],
)
def test_signed_latitude(spark, text, expected):
    assert one(spark, signed_latitude, text, "string") == expected


def test_signed_longitude(spark):
    assert one(spark, signed_longitude, "7.25E", "string") == 7.25
    assert one(spark, signed_longitude, "7.25W", "string") == -7.25


def test_split_coordinates(spark):
    df = spark.createDataFrame([("-120.456, 45.123",), ("5",), ("",), ("a, 1, 2",)], "c string")
    first = df.select(*[c.alias(n) for n, c in zip(["lon", "lat"], split_first_comma("c"))]).collect()
    assert [tuple(r) for r in first] == [(-120.456, 45.123), (5.0, None), (None, None), (None, None)]
    fields = df.select(*[c.alias(n) for n, c in zip(["lon", "lat"], split_fields("c"))]).collect()
    assert [tuple(r) for r in fields] == [(-120.456, 45.123), (5.0, None), (None, None), (None, 1.0)]


@pytest.mark.parametrize(
    "text, expected",
    [("20160401", dt.date(2016, 4, 1)), ("20161341", None), ("2016041", None), (None, None), ("abcdefgh", None)],
)
def test_compact_date(spark, text, expected):
    assert one(spark, compact_date, text, "string") == expected


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2016, 4, 3),)], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_parts("d").items()]).collect()
    assert [tuple(r) for r in rows] == [(2016, 1, 1, 53, 6), (2016, 4, 3, 13, 1)]


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (1.015,)], "x double")
    zero = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert zero[:2] == [2.0, 4.0]
    assert df.select(round_half_even("x", 2)).collect()[2][0] == 1.01


def test_capitalize_and_strip(spark):
    assert one(spark, capitalize, "NEW YORK", "string") == "New york"
    assert one(spark, capitalize, "PADLAND ", "string") == "Padland "
    assert one(spark, capitalize, "AB''CD", "string") == "Ab''cd"
    assert one(spark, strip, "\t OR  \t", "string") == "OR"


def test_sql_functions_have_no_python(spark):
    register_sql_functions(spark)
    df = spark.sql(
        "SELECT sas_date(20545.0) AS d, signed_latitude('12.50S') AS lat, signed_longitude('7.25E') AS lon"
    )
    row = df.first()
    assert row["d"] == dt.date(2016, 4, 1) and row["lat"] == -12.5 and row["lon"] == 7.25
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert not math.isnan(row["lat"])
