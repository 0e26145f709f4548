"""Linking records of one arrival that carry different ids, although some details are missing or wrong.

Two records are compared if they tell of the same trip, or of the same person at the same place within a day.
Each detail then speaks for or against a link by how often it agrees between records of one arrival and between
any two records. The second is counted; the first is learned from the compared pairs, without known links.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED = ["i94port", "airline", "fltno", "arrdate", "depdate", "biryear", "gender", "i94cit", "i94addr", "visatype", "dtadfile"]
SAME_TRIP = ["i94port", "airline", "fltno", "arrdate", "i94cit"]
SAME_PERSON = ["i94port", "i94addr", "i94cit", "biryear", "gender"]


def chance_agreement(records: DataFrame) -> dict[str, float]:
    """For each compared detail, how often two records picked at random agree, among those that have it."""
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("detail"), F.col(c).cast("string").alias("value")) for c in COMPARED)))
    counts = records.select(values.alias("x")).select("x.*").where("value is not null").groupBy("detail", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    shares = counts.groupBy("detail").agg((F.sum(F.col("n") ** 2) / F.sum("n") ** 2).alias("share"))
    return {c: 1.0 for c in COMPARED} | {r.detail: r.share for r in shares.collect()}


def true_agreement(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, odds: float, steps: int = 25) -> np.ndarray:
    """How often each detail agrees between records of one arrival, by expectation and maximisation.

    patterns hold 1 for agreement, 0 for disagreement and -1 where a side lacks the detail; odds are those of a link before any comparison.
    """
    agree, differ = patterns == 1, patterns == 0
    true = np.full(patterns.shape[1], 0.9)
    for _ in range(steps):
        weight = agree @ np.log(true / chance) + differ @ np.log((1 - true) / (1 - chance))
        linked = counts / (1 + np.exp(-np.clip(weight + np.log(odds), -500, 500)))
        # One made-up pair that agrees and one that doesn't keep the shares off 0 and 1.
        true = (linked @ agree + 1) / (linked @ (agree | differ) + 2)
    return true


def link_records(records: DataFrame, copies: DataFrame, id_column: str = "cicid", copy_id: str = "copy_id", least: float = 0.5) -> DataFrame:
    """For each copy the record that it most likely repeats, and how likely the link is right.

    Returns copy_id, immigrant_id and probability; copies without a link of at least that probability are left out.
    Records that are equal in all details are compared once, and the smallest id stands for them. Ties go to the smaller id.
    """
    details = [c for c in copies.columns if c in records.columns and c not in (id_column, copy_id)]

    def known(table: DataFrame, key: str, name: str) -> DataFrame:
        doubles = {c for c, kind in table.dtypes if kind == "double"}
        # NaN is a missing number.
        return table.select(F.col(key).cast("long").alias(name), F.struct(*(F.when(~F.isnan(c), F.col(c)).alias(c) if c in doubles else c for c in details)).alias("details"))

    own, asked = known(records, id_column, "immigrant_id"), known(copies, copy_id, "copy_id")
    a = own.groupBy("details").agg(F.min("immigrant_id").alias("immigrant_id")).select("immigrant_id", *(F.col(f"details.{c}").alias(f"a_{c}") for c in COMPARED))
    b = asked.groupBy("details").agg(F.min("copy_id").alias("first_copy")).select("first_copy", *(F.col(f"details.{c}").alias(f"b_{c}") for c in COMPARED))

    def same(names: list[str]) -> Column:
        return reduce(Column.__and__, (F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in names))

    days = F.array_distinct(F.array(*(F.col("b_arrdate") + shift for shift in (-1, 0, 1))))
    near = b.withColumn("day", F.explode(days))
    pairs = a.join(b, same(SAME_TRIP)).unionByName(
        a.join(near, same(SAME_PERSON) & F.col("a_arrdate").eqNullSafe(F.col("day")) & ~same(SAME_TRIP)).drop("day")
    )
    agreement = [F.coalesce((F.col(f"a_{c}") == F.col(f"b_{c}")).cast("int"), F.lit(-1)).alias(c) for c in COMPARED]
    # A copy's pairs grow in number with the records; those with the same pattern of agreement are as likely links and become one row.
    alike = pairs.select("first_copy", "immigrant_id", *agreement).groupBy("first_copy", *COMPARED)
    compared = alike.agg(F.count(F.lit(1)).alias("n"), F.min("immigrant_id").alias("immigrant_id")).checkpoint()

    total = max(own.count(), 1)
    by_chance = chance_agreement(own.select("details.*"))
    chance = np.clip([by_chance[c] for c in COMPARED], 1e-12, 1 - 1e-6)
    # At most 3^11 patterns, however many pairs there are.
    patterns = np.array([tuple(r) for r in compared.groupBy(*COMPARED).agg(F.sum("n")).collect()], float).reshape(-1, len(COMPARED) + 1)
    true = true_agreement(patterns[:, :-1], patterns[:, -1], chance, 1 / total)
    weights = (
        F.when(F.col(c) == 1, float(np.log(t / u))).when(F.col(c) == 0, float(np.log((1 - t) / (1 - u)))).otherwise(0.0)
        for c, t, u in zip(COMPARED, true, chance)
    )
    odds = F.exp(reduce(Column.__add__, weights)) / total
    best = compared.select("first_copy", "immigrant_id", "n", odds.alias("odds")).groupBy("first_copy").agg(
        F.max(F.struct("odds", -F.col("immigrant_id"))).alias("best"), F.sum(F.col("n") * F.col("odds")).alias("all")
    )
    links = best.select("first_copy", (-F.col("best")["col2"]).alias("immigrant_id"), (F.col("best.odds") / (1 + F.col("all"))).alias("probability")).where(F.col("probability") >= least)
    equal = asked.groupBy("details").agg(F.min("copy_id").alias("first_copy")).join(links, "first_copy")
    return asked.join(equal, asked["details"].eqNullSafe(equal["details"])).select("copy_id", "immigrant_id", "probability")
