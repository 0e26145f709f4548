"""Travellers over time and over all combinations of their traits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import sas_date, sas_date_keep_zero, whole
from ..operators import bounded_broadcast, frequent_sets, frequent_values, value_bits
from ..session import new_output_dir
from ..sources import write_parquet
from .records import DEDUPE_ARRIVAL_RECORDS_SQL, UNLISTED_STATE, dedupe_arrival_records
from .star import SAS_DATE_SQL, warehouse_sql

CUBE = schemas._schema("year int, month int, state_code string, country string, visa_category string, mode string, travellers bigint")
MONTHLY_SKETCHES = schemas._schema("port string, month date, sketch binary")
PATTERNS = schemas._schema("items string, size int, travellers bigint, share double, lift double")

#: Traits of a record that can form a pattern: codes, which are stored as doubles, and texts.
CODE_TRAITS = ["i94cit", "i94res", "i94mode", "i94visa"]
TEXT_TRAITS = ["i94port", "i94addr", "gender", "visatype", "occup", "visapost", "airline"]


def visitors_present_by_day(arrivals: DataFrame, state_codes: DataFrame, first_day: str = "2016-01-01", last_day: str = "2016-12-31") -> DataFrame:
    """Visitors in each state on each day, with those who arrived and departed on it.

    A stay is never spread over its days: it adds one on its day of arrival and takes one away after
    its day of departure, and a running sum over a state's days gives those present. Stays that began before the first day
    enter on the day before it. Records without an arrival or with a departure before it are left out.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    listed = bounded_broadcast(state_codes.select(F.col("code").alias("state")))
    stays = (
        dedupe_arrival_records(arrivals)
        .select(F.col("i94addr").alias("state"), sas_date("arrdate").alias("arrival"), sas_date_keep_zero("depdate").alias("departure"))
        .where(F.col("arrival").isNotNull() & (F.col("departure").isNull() | (F.col("departure") >= F.col("arrival"))))
        .join(listed.withColumn("listed", F.lit(True)), "state", "left")
        .withColumn("state", F.when(F.col("listed"), F.col("state")).otherwise(UNLISTED_STATE))
    )
    changes = F.array(*(F.struct(F.col(day).alias("day"), F.lit(a).alias("arrived"), F.lit(1 - a).alias("departed")) for day, a in (("arrival", 1), ("departure", 0))))
    # Every day outside the range counts as the one next to it, so a state with stays outside the range only is kept.
    day = F.least(F.greatest("day", F.date_sub(first, 1)), F.date_add(last, 1)).alias("day")
    daily = stays.select("state", F.inline(changes)).where("day is not null").select("state", day, "arrived", "departed").groupBy("state", "day").agg(F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"))
    # At most one row for each listed state and day from here on.
    days = F.explode(F.sequence(F.date_sub(first, 1), last)).alias("day")
    grid = daily.select("state").distinct().select("state", days).join(daily, ["state", "day"], "left").fillna(0)
    until = Window.partitionBy("state").orderBy("day")
    present = F.sum("arrived").over(until) - F.sum("departed").over(until) + F.col("departed")
    return grid.select("state", "day", present.alias("present"), "arrived", "departed").where(F.col("day") >= first)


def traveller_cube(fact: DataFrame, immigrants: DataFrame) -> DataFrame:
    """Distinct travellers for every combination of file month, state, country, visa category and mode, and of any of them.

    Columns that a row is not broken down by are null. Both tables are reduced to one row per traveller before
    they meet. Nearly all travellers have a single combination of traits, and their counts can simply be added up
    over coarser rows; only those with several carry their id into the 32 subsets of columns.
    """
    places = fact.groupBy(F.col("id")).agg(F.collect_set(F.struct(F.struct("year", "month").alias("file_month"), "state_code")).alias("places"))
    traits = immigrants.groupBy(F.col("immigrant_id").alias("id")).agg(F.collect_set(F.struct("country", "visa_category", "mode")).alias("traits"))
    travellers = places.join(traits, "id").withColumn("who", F.when(F.size("places") * F.size("traits") > 1, F.col("id")))
    combinations = travellers.select("who", F.inline("places"), "traits").select("who", "file_month", "state_code", F.inline("traits"))
    dimensions = ["file_month", "state_code", "country", "visa_category", "mode"]
    reduced = combinations.groupBy("who", *dimensions).agg(F.count(F.lit(1)).alias("n"))
    subsets = reduced.withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1))))
    subsets = subsets.withColumns({d: F.when(F.col("subset").bitwiseAND(1 << k) > 0, F.col(d)) for k, d in enumerate(dimensions)})
    once = subsets.groupBy("subset", *dimensions, "who").agg(F.sum("n").alias("n"))
    counted = once.groupBy("subset", *dimensions).agg(F.sum(F.when(F.col("who").isNull(), F.col("n")).otherwise(1)).alias("travellers"))
    return counted.select("file_month.year", "file_month.month", *dimensions[1:], "travellers")


def monthly_sketches(visits: DataFrame, log_entries: int = 14) -> DataFrame:
    """One theta sketch of the travellers (a traveller, port and month for each visit) for each port and month.

    A sketch keeps the 2^log_entries smallest hashes, which puts the standard error of a union at 1 / sqrt(2^log_entries),
    0.8 per cent by default, whatever the number of visits. New months are added without reading earlier ones again.
    """
    return visits.groupBy("port", "month").agg(F.theta_sketch_agg("traveller", log_entries).alias("sketch"))


def returning_travellers(sketches: DataFrame, log_entries: int = 14) -> DataFrame:
    """For each port and two of its months, the estimated travellers of either month and of both, from sketches alone."""
    first = sketches.select("port", F.col("month").alias("first_month"), F.col("sketch").alias("a"))
    second = sketches.select(F.col("port").alias("other"), F.col("month").alias("second_month"), F.col("sketch").alias("b"))
    pairs = first.join(second, F.col("port").eqNullSafe(F.col("other")) & (F.col("first_month") < F.col("second_month")))
    either, both = F.theta_union("a", "b", log_entries), F.theta_intersection("a", "b")
    return pairs.select(
        F.col("port").alias("i94port"), "first_month", "second_month",
        F.theta_sketch_estimate(either).cast("double").alias("travellers"), F.theta_sketch_estimate(both).cast("double").alias("returning"),
    )


def profile_patterns(arrivals: DataFrame, one_in: int = 100) -> DataFrame:
    """Sets of two or more traits that at least one in so many current records have together, and their lift.

    Found by distributed pattern growth. A record has 2^11 sets of traits at most, so there are never more than
    2^11 * one_in patterns, however many records there are. Lift is the share of a set divided by what it would be if its traits were independent.
    """
    spark = arrivals.sparkSession
    traits = dedupe_arrival_records(arrivals).select(*(whole(c, "bigint").cast("string").alias(c) for c in CODE_TRAITS), *TEXT_TRAITS)

    def kept(table: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(table.schema).parquet(write_parquet(table, new_output_dir(spark, name)))

    traits = kept(traits, "traits")
    total = traits.count()
    enough = max(-(-total // one_in), 1)
    single = frequent_values(traits, enough)
    values = sorted(single)
    bits = kept(value_bits(traits, values), "trait-bits")
    rows = []
    for places, n in frequent_sets(bits, values, enough).items():
        own = [values[k] for k in places]
        expected = math.prod(single[v] / total for v in own)
        items = sorted(f"{traits.columns[k]}={value}" for k, value in own)
        rows.append((" & ".join(items), len(items), n, n / total, n / total / expected))
    return spark.createDataFrame(rows, PATTERNS)


# --- the same in DuckDB SQL over views named after the input tables ---

VISITORS_PRESENT_BY_DAY_SQL = warehouse_sql(f"""
, current AS ({DEDUPE_ARRIVAL_RECORDS_SQL}),
stays AS (
    SELECT coalesce(s.code, '99') AS state, {SAS_DATE_SQL.format(x='arrdate')} AS arrival,
           CASE WHEN NOT isnan(depdate) THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure
    FROM current LEFT JOIN state_codes s ON i94addr = s.code),
valid AS (SELECT * FROM stays WHERE arrival IS NOT NULL AND (departure IS NULL OR departure >= arrival)),
days AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT g.state, g.day, count(*) FILTER (arrival <= g.day AND (departure IS NULL OR departure >= g.day)) AS present,
       count(*) FILTER (arrival = g.day) AS arrived, count(*) FILTER (departure = g.day) AS departed
FROM (SELECT DISTINCT state, day FROM valid, days) g JOIN valid v ON v.state = g.state GROUP BY ALL""")

TRAVELLER_CUBE_SQL = warehouse_sql("""
, both_tables AS (SELECT f.year * 100 + f.month AS file_month, f.state_code, i.country, i.visa_category, i.mode, f.id FROM fact f JOIN immigrants i ON f.id = i.immigrant_id)
SELECT CAST(file_month // 100 AS INTEGER) AS year, CAST(file_month % 100 AS INTEGER) AS month, state_code, country, visa_category, mode, count(DISTINCT id) AS travellers
FROM both_tables GROUP BY CUBE (file_month, state_code, country, visa_category, mode) HAVING count(*) > 0""")
