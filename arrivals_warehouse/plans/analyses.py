"""Questions the star schema answers: where travellers enter, where they come from, and when.

The fact table gives one row per record and airport, so a record at a port
with several airports appears more than once. Every traveller count here is
therefore a count of distinct ids, never a row count or a sum of `count`.

Each count is computed on the grouping key and the id together first (Spark's
distinct aggregation shuffles on both), so a port or state that holds a large
share of all records is spread over many tasks rather than landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..operators import bounded_broadcast, rank_within, top_k


def _distinct_ids(df: DataFrame, keys: list[str], id_col: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(id_col).alias(name))


def top_entry_cities(immigrations: DataFrame, ports: DataFrame, k: int = 10) -> DataFrame:
    """The `k` ports of entry with the most distinct travellers, with city and state."""
    counts = _distinct_ids(immigrations, ["city_code", "state_code"], "id", "arrivals")
    names = bounded_broadcast(ports.select(F.col("code").alias("city_code"), "city"))
    named = counts.join(names, "city_code", "left")
    ranked = top_k(named, [F.col("arrivals").desc(), F.col("city_code").asc()], k)
    return ranked.select("rank", "city_code", "city", "state_code", "arrivals")


def top_origin_countries(immigrants: DataFrame, k: int = 10) -> DataFrame:
    """The `k` countries of citizenship with the most distinct travellers."""
    counts = _distinct_ids(immigrants, ["country"], "immigrant_id", "travellers")
    ranked = top_k(counts, [F.col("travellers").desc(), F.col("country").asc()], k)
    return ranked.select("rank", "country", "travellers")


def top_occupations(immigrants: DataFrame, k: int = 10) -> DataFrame:
    """The `k` declared occupations with the most distinct travellers."""
    declared = immigrants.where(F.col("occupation").isNotNull())
    counts = _distinct_ids(declared, ["occupation"], "immigrant_id", "travellers")
    ranked = top_k(counts, [F.col("travellers").desc(), F.col("occupation").asc()], k)
    return ranked.select("rank", "occupation", "travellers")


def arrivals_vs_temperature(immigrations: DataFrame, temperature: DataFrame) -> DataFrame:
    """Monthly distinct travellers per port city beside its mean temperature in that calendar month.

    Temperatures end years before the arrivals, so they are matched by calendar
    month over all years. Both sides are aggregated before the join.
    """
    arrivals = _distinct_ids(immigrations, ["city_code", "month"], "id", "arrivals")
    usual = temperature.groupBy("city_code", "month").agg(F.avg("avg_temp").alias("avg_temp"))
    return arrivals.join(usual, ["city_code", "month"], "left").select(
        "city_code", "month", "arrivals", "avg_temp"
    )


def monthly_arrivals_by_state(immigrations: DataFrame) -> DataFrame:
    """Distinct travellers and fact rows per year, month and state (the fact's partition grain)."""
    return immigrations.groupBy("year", "month", "state_code").agg(
        F.count_distinct("id").alias("travellers"), F.count(F.lit(1)).alias("fact_rows")
    )


def arrivals_by_visa_and_mode(immigrants: DataFrame) -> DataFrame:
    """Distinct travellers per visa category and mode, and their share of all travellers."""
    counts = _distinct_ids(immigrants, ["visa_category", "mode"], "immigrant_id", "travellers")
    everyone = immigrants.select(F.count_distinct("immigrant_id")).scalar()
    return counts.select(
        "visa_category", "mode", "travellers",
        F.try_divide(F.col("travellers").cast("double"), everyone.cast("double")).alias("share"),
    )


def origin_destination_matrix(immigrations: DataFrame, immigrants: DataFrame) -> DataFrame:
    """Distinct travellers from each country of citizenship to each state of entry.

    Both sides are reduced to distinct (id, state) and (id, country) pairs before
    the join on id, so the joined rows are distinct triples and a row count per
    pair is the distinct traveller count.
    """
    states = immigrations.select("id", "state_code").distinct()
    origins = immigrants.select(F.col("immigrant_id").alias("id"), "country").distinct()
    return (
        states.join(origins, "id")
        .groupBy("country", "state_code")
        .agg(F.count(F.lit(1)).alias("travellers"))
    )


def visa_type_mix_by_country(immigrants: DataFrame) -> DataFrame:
    """Share of each country's distinct travellers in each class of admission (null is a class)."""
    counts = _distinct_ids(immigrants, ["country", "visa_type"], "immigrant_id", "travellers")
    totals = _distinct_ids(immigrants, ["country"], "immigrant_id", "country_travellers")
    return counts.join(totals, counts["country"].eqNullSafe(totals["country"])).select(
        counts["country"], "visa_type", "travellers",
        F.try_divide(F.col("travellers").cast("double"), F.col("country_travellers").cast("double")).alias("share"),
    )


def arrivals_per_capita_by_city(immigrations: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct travellers per port city, and per thousand residents of that city."""
    counts = _distinct_ids(immigrations, ["city_code"], "id", "travellers")
    joined = cities.join(counts, "city_code", "left")
    travellers = F.coalesce(F.col("travellers"), F.lit(0)).cast("bigint")
    return joined.select(
        "city_code", "city", "state_code", "total_population",
        travellers.alias("travellers"),
        F.try_divide(travellers * 1000.0, F.col("total_population").cast("double")).alias("per_thousand"),
    )


def arrivals_vs_foreign_born_by_state(immigrations: DataFrame, states: DataFrame) -> DataFrame:
    """Per state: distinct travellers per 100,000 residents beside the foreign-born share."""
    counts = _distinct_ids(immigrations, ["state_code"], "id", "travellers")
    joined = states.join(counts, "state_code", "left")
    travellers = F.coalesce(F.col("travellers"), F.lit(0)).cast("bigint")
    population = F.col("population").cast("double")
    return joined.select(
        "state_code", "state", travellers.alias("travellers"),
        F.try_divide(travellers * 100000.0, population).alias("per_100k"),
        F.try_divide(F.col("foreign_born").cast("double"), population).alias("foreign_born_share"),
    )


def port_airport_fanout(staged_airports: DataFrame, immigrations: DataFrame) -> DataFrame:
    """Per port: its airports, its fact rows, its distinct travellers and the extra rows."""
    airports = _distinct_ids(staged_airports, ["city_code"], "airport_id", "airports")
    facts = immigrations.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("id").alias("travellers")
    )
    joined = airports.join(facts, "city_code", "left")
    rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint")
    travellers = F.coalesce(F.col("travellers"), F.lit(0)).cast("bigint")
    return joined.select(
        "city_code", F.col("airports").cast("bigint").alias("airports"),
        rows.alias("fact_rows"), travellers.alias("travellers"), (rows - travellers).alias("extra_rows"),
    )


def rank_ports_within_state(immigrations: DataFrame) -> DataFrame:
    """Every port ranked by distinct travellers within its state, with its share of the state."""
    ports = _distinct_ids(immigrations, ["state_code", "city_code"], "id", "travellers")
    states = _distinct_ids(immigrations, ["state_code"], "id", "state_travellers")
    ranked = rank_within(
        ports.join(states, "state_code"),
        ["state_code"],
        [F.col("travellers").desc(), F.col("city_code").asc()],
    )
    return ranked.select(
        "state_code", "city_code", "travellers", "rank",
        F.try_divide(F.col("travellers").cast("double"), F.col("state_travellers").cast("double")).alias("share"),
    )


def cumulative_arrivals_by_state(immigrations: DataFrame) -> DataFrame:
    """Distinct travellers per state and month, with the running total within each year."""
    monthly = _distinct_ids(immigrations, ["state_code", "year", "month"], "id", "travellers")
    ytd = Window.partitionBy("state_code", "year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "state_code", "year", "month", "travellers",
        F.sum("travellers").over(ytd).cast("bigint").alias("to_date"),
    )


def daily_arrivals_trend(immigrations: DataFrame, time: DataFrame, days: int = 7) -> DataFrame:
    """Distinct travellers per date of the time dimension with a trailing `days`-day mean.

    Each day's count is sent to the `days` dates whose window contains it and
    summed there, so no window needs all dates in one task.
    """
    daily = _distinct_ids(
        immigrations.where(F.col("arrival_date").isNotNull()), ["arrival_date"], "id", "travellers"
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"), "arrival_date", "travellers"
    ).select(F.date_add("arrival_date", F.col("offset")).alias("arrival_date"), "travellers")
    window_sums = spread.groupBy("arrival_date").agg(F.sum("travellers").alias("window_sum"))
    dates = time.where(F.col("arrival_date").isNotNull()).select("arrival_date").distinct()
    joined = dates.join(daily, "arrival_date", "left").join(window_sums, "arrival_date", "left")
    return joined.select(
        "arrival_date",
        F.coalesce(F.col("travellers"), F.lit(0)).cast("bigint").alias("travellers"),
        (F.coalesce(F.col("window_sum"), F.lit(0)).cast("double") / days).alias("trailing_7d"),
    )


# --- DuckDB SQL for the analyses over the warehouse's common table expressions,
# used as test oracles ---

def _oracle(select: str) -> str:
    from .star import warehouse_sql

    return warehouse_sql(select)


TOP_ENTRY_CITIES_SQL = _oracle("""
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, city_code) AS INTEGER) AS rank,
       city_code, city, state_code, arrivals
FROM (
  SELECT f.city_code, p.city, f.state_code, count(DISTINCT f.id) AS arrivals
  FROM fact f LEFT JOIN ports p ON f.city_code = p.code
  GROUP BY f.city_code, p.city, f.state_code
) ORDER BY arrivals DESC, city_code LIMIT 10
""")

TOP_ORIGIN_COUNTRIES_SQL = _oracle("""
SELECT CAST(row_number() OVER (ORDER BY travellers DESC, country) AS INTEGER) AS rank, country, travellers
FROM (SELECT country, count(DISTINCT immigrant_id) AS travellers FROM immigrants GROUP BY country)
ORDER BY travellers DESC, country LIMIT 10
""")

TOP_OCCUPATIONS_SQL = _oracle("""
SELECT CAST(row_number() OVER (ORDER BY travellers DESC, occupation) AS INTEGER) AS rank, occupation, travellers
FROM (SELECT occupation, count(DISTINCT immigrant_id) AS travellers FROM immigrants
      WHERE occupation IS NOT NULL GROUP BY occupation)
ORDER BY travellers DESC, occupation LIMIT 10
""")

ARRIVALS_VS_TEMPERATURE_SQL = _oracle("""
SELECT a.city_code, a.month, a.arrivals, t.avg_temp
FROM (SELECT city_code, month, count(DISTINCT id) AS arrivals FROM fact GROUP BY city_code, month) a
LEFT JOIN (SELECT city_code, month, avg(avg_temp) AS avg_temp FROM dim_temperature GROUP BY city_code, month) t
  ON a.city_code = t.city_code AND a.month = t.month
""")

MONTHLY_ARRIVALS_BY_STATE_SQL = _oracle("""
SELECT year, month, state_code, count(DISTINCT id) AS travellers, count(*) AS fact_rows
FROM fact GROUP BY year, month, state_code
""")

ARRIVALS_BY_VISA_AND_MODE_SQL = _oracle("""
SELECT visa_category, mode, count(DISTINCT immigrant_id) AS travellers,
       count(DISTINCT immigrant_id) / (SELECT count(DISTINCT immigrant_id) FROM immigrants) AS share
FROM immigrants GROUP BY visa_category, mode
""")

ORIGIN_DESTINATION_MATRIX_SQL = _oracle("""
SELECT i.country, f.state_code, count(DISTINCT f.id) AS travellers
FROM fact f JOIN immigrants i ON f.id = i.immigrant_id
GROUP BY i.country, f.state_code
""")

VISA_TYPE_MIX_BY_COUNTRY_SQL = _oracle("""
SELECT g.country, g.visa_type, g.travellers, g.travellers / c.total AS share
FROM (SELECT country, visa_type, count(DISTINCT immigrant_id) AS travellers FROM immigrants GROUP BY country, visa_type) g
JOIN (SELECT country, count(DISTINCT immigrant_id) AS total FROM immigrants GROUP BY country) c
  ON g.country IS NOT DISTINCT FROM c.country
""")

ARRIVALS_PER_CAPITA_BY_CITY_SQL = _oracle("""
SELECT c.city_code, c.city, c.state_code, c.total_population, coalesce(t.travellers, 0) AS travellers,
       coalesce(t.travellers, 0) * 1000.0 / nullif(c.total_population, 0) AS per_thousand
FROM dim_cities c LEFT JOIN (SELECT city_code, count(DISTINCT id) AS travellers FROM fact GROUP BY city_code) t
  ON c.city_code = t.city_code
""")

ARRIVALS_VS_FOREIGN_BORN_BY_STATE_SQL = _oracle("""
SELECT s.state_code, s.state, coalesce(t.travellers, 0) AS travellers,
       coalesce(t.travellers, 0) * 100000.0 / nullif(s.population, 0) AS per_100k,
       s.foreign_born / nullif(s.population, 0) AS foreign_born_share
FROM dim_states s LEFT JOIN (SELECT state_code, count(DISTINCT id) AS travellers FROM fact GROUP BY state_code) t
  ON s.state_code = t.state_code
""")

PORT_AIRPORT_FANOUT_SQL = _oracle("""
SELECT a.city_code, a.airports, coalesce(f.fact_rows, 0) AS fact_rows, coalesce(f.travellers, 0) AS travellers,
       coalesce(f.fact_rows, 0) - coalesce(f.travellers, 0) AS extra_rows
FROM (SELECT city_code, count(DISTINCT airport_id) AS airports FROM staged_airports GROUP BY city_code) a
LEFT JOIN (SELECT city_code, count(*) AS fact_rows, count(DISTINCT id) AS travellers FROM fact GROUP BY city_code) f
  ON a.city_code = f.city_code
""")

RANK_PORTS_WITHIN_STATE_SQL = _oracle("""
SELECT p.state_code, p.city_code, p.travellers,
       CAST(row_number() OVER (PARTITION BY p.state_code ORDER BY p.travellers DESC, p.city_code) AS INTEGER) AS rank,
       p.travellers / s.total AS share
FROM (SELECT state_code, city_code, count(DISTINCT id) AS travellers FROM fact GROUP BY state_code, city_code) p
JOIN (SELECT state_code, count(DISTINCT id) AS total FROM fact GROUP BY state_code) s ON p.state_code = s.state_code
""")

CUMULATIVE_ARRIVALS_BY_STATE_SQL = _oracle("""
SELECT state_code, year, month, travellers,
       CAST(sum(travellers) OVER (PARTITION BY state_code, year ORDER BY month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS to_date
FROM (SELECT state_code, year, month, count(DISTINCT id) AS travellers FROM fact GROUP BY state_code, year, month)
""")

DAILY_ARRIVALS_TREND_SQL = _oracle("""
SELECT d.arrival_date, coalesce(t.travellers, 0) AS travellers,
       (SELECT coalesce(sum(t2.travellers), 0) FROM
          (SELECT arrival_date, count(DISTINCT id) AS travellers FROM fact
           WHERE arrival_date IS NOT NULL GROUP BY arrival_date) t2
        WHERE t2.arrival_date BETWEEN d.arrival_date - INTERVAL 6 DAY AND d.arrival_date) / 7.0 AS trailing_7d
FROM (SELECT DISTINCT arrival_date FROM dim_time WHERE arrival_date IS NOT NULL) d
LEFT JOIN (SELECT arrival_date, count(DISTINCT id) AS travellers FROM fact GROUP BY arrival_date) t
  ON d.arrival_date = t.arrival_date
""")
