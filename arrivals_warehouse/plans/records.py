"""Jobs on the raw arrival records: dates, lags, code checks, duplicates, samples and estimates.

These read the monthly files directly. Grouping keys such as the port can be
heavily skewed (one port holds about a tenth of all records); every aggregate
here is combined map-side before its shuffle, and distinct counts shuffle on
the key and the counted value together.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions import compact_date, sas_date, sas_date_keep_zero, whole
from ..operators import bounded_broadcast, count_distinct_null_as_value, pick_row, split_repeated, tasks_for
from ..schemas import ARRIVAL_RECORDS

VALID_MODES = [1.0, 2.0, 3.0, 9.0]
UNLISTED_STATE = "99"


def sas_arrival_dates(arrivals: DataFrame) -> DataFrame:
    """Each record's cicid and SAS arrival day with its calendar date."""
    return arrivals.select("cicid", "arrdate", sas_date("arrdate").alias("arrival_date"))


def stay_length_by_visa_type(arrivals: DataFrame) -> DataFrame:
    """Per class of admission: records, departed records, mean and longest stay, negative stays.

    Day 0 is 1960-01-01 here; null and NaN are missing dates.
    """
    stay = F.datediff(sas_date_keep_zero("depdate"), sas_date_keep_zero("arrdate"))
    with_stay = arrivals.select("visatype", stay.alias("stay_days"))
    return with_stay.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("stay_days").alias("departed"),
        F.avg("stay_days").alias("mean_stay"),
        F.max("stay_days").cast("int").alias("max_stay"),
        F.count_if(F.col("stay_days") < 0).alias("negative"),
    )


def filing_lag_histogram(arrivals: DataFrame) -> DataFrame:
    """Records per file month and number of days between arrival and filing."""
    lag = F.datediff(compact_date("dtadfile"), sas_date("arrdate"))
    return (
        arrivals.select(whole("i94yr").alias("i94yr"), whole("i94mon").alias("i94mon"), lag.alias("lag_days"))
        .where(F.col("lag_days").isNotNull())
        .groupBy("i94yr", "i94mon", "lag_days")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def normalize_state_codes(arrivals: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Records per listed state code, with every unlisted or missing code counted as `99`."""
    listed = bounded_broadcast(state_codes.select(F.col("code").alias("listed")))
    mapped = arrivals.join(listed, arrivals["i94addr"] == listed["listed"], "left").select(
        F.coalesce(F.col("listed"), F.lit(UNLISTED_STATE)).alias("state"), "i94addr"
    )
    return mapped.groupBy("state").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("i94addr").alias("distinct_raw")
    )


def distinct_codes_per_month(arrivals: DataFrame) -> DataFrame:
    """Per file month: records and distinct ports, countries and states (null is one value)."""
    return (
        arrivals.select(whole("i94yr").alias("i94yr"), whole("i94mon").alias("i94mon"), "i94port", "i94cit", "i94addr")
        .groupBy("i94yr", "i94mon")
        .agg(
            F.count(F.lit(1)).alias("records"),
            count_distinct_null_as_value("i94port").alias("ports"),
            count_distinct_null_as_value("i94cit").alias("countries"),
            count_distinct_null_as_value("i94addr").alias("states"),
        )
    )


def visa_types_by_category(arrivals: DataFrame) -> DataFrame:
    """Per visa category: its classes of admission, sorted and distinct, and its record count."""
    return (
        arrivals.select(whole("i94visa").alias("i94visa"), "visatype")
        .groupBy("i94visa")
        .agg(
            F.array_sort(F.collect_set("visatype")).alias("visa_types"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def weekday_arrival_profile(arrivals: DataFrame) -> DataFrame:
    """Distinct travellers per port and weekday of arrival (Sunday = 1), with the port's share."""
    dated = arrivals.select(
        "i94port", "cicid", F.dayofweek(sas_date("arrdate")).alias("weekday")
    ).where(F.col("weekday").isNotNull())
    counts = dated.groupBy("i94port", "weekday").agg(F.count_distinct("cicid").alias("travellers"))
    totals = dated.groupBy("i94port").agg(F.count_distinct("cicid").alias("port_travellers"))
    totals = totals.withColumnRenamed("i94port", "port")
    return counts.join(totals, F.col("i94port").eqNullSafe(F.col("port"))).select(
        "i94port", F.col("weekday").cast("int").alias("weekday"), "travellers",
        F.try_divide(F.col("travellers").cast("double"), F.col("port_travellers").cast("double")).alias("share"),
    )


def late_filed_records(arrivals: DataFrame) -> DataFrame:
    """Per file month: all records, those that arrived before the month began, and the earliest."""
    arrived = sas_date("arrdate")
    file_month = whole("i94yr") * 12 + whole("i94mon")
    late = (F.year(arrived) * 12 + F.month(arrived)) < file_month
    marked = arrivals.select(
        whole("i94yr").alias("i94yr"), whole("i94mon").alias("i94mon"), arrived.alias("arrival_date"),
        late.alias("late"),
    )
    return marked.groupBy("i94yr", "i94mon").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("late").alias("late"),
        F.min(F.when(F.col("late"), F.col("arrival_date"))).alias("earliest"),
    )


FILED_DAYS = "__filed_days"


def current_record_order() -> list:
    """Order that puts a record's current version first (needs the `__filed_days` column).

    Latest `dtadfile` (null or unreadable counts as earliest), then a filled
    departure date, then the larger departure date. Remaining ties go to the
    first row in ascending order of all columns (see :func:`pick_row`).
    """
    return [
        F.col(FILED_DAYS).isNull(),
        -F.col(FILED_DAYS),
        F.col("depdate").isNull(),
        -F.col("depdate"),
    ]


def dedupe_arrival_records(arrivals: DataFrame) -> DataFrame:
    """One current version per cicid, all 28 columns, the latest filing winning.

    Records filed once stay where they are; only those filed more than once are compared.
    """
    single, rest = split_repeated(arrivals.select(*ARRIVAL_RECORDS.fieldNames()), "cicid")
    return single.union(current_versions(rest, tasks_for(arrivals)))


def current_versions(arrivals: DataFrame, tasks: int = 1) -> DataFrame:
    """The same for records of which many have several versions, with all of them compared.

    ``min`` over (order keys, columns) is combined map-side, so exact copies of a
    record collapse in the task that reads them and no record's copies are
    gathered in one place. The filing date is parsed once per row.
    """
    filed = F.datediff(compact_date("dtadfile"), F.lit(_dt.date(1960, 1, 1)))
    keyed = arrivals.withColumn(FILED_DAYS, filed)
    best = pick_row(keyed, ["cicid"], current_record_order(), ARRIVAL_RECORDS.fieldNames(), tasks)
    return best.select(*ARRIVAL_RECORDS.fieldNames())


def validation_reasons(
    arrivals: DataFrame, ports: DataFrame, countries: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Every record with the sorted list of rules it breaks (empty when clean).

    Codes are looked up in the broadcast code lists with exact comparison; `99`
    counts as an unknown state.
    """
    p = bounded_broadcast(ports.select(F.col("code").alias("_port")))
    c = bounded_broadcast(countries.select(F.col("id").cast("double").alias("_country")))
    s = bounded_broadcast(state_codes.where(F.col("code") != UNLISTED_STATE).select(F.col("code").alias("_state")))
    looked_up = (
        arrivals.join(p, arrivals["i94port"] == p["_port"], "left")
        .join(c, arrivals["i94cit"] == c["_country"], "left")
        .join(s, arrivals["i94addr"] == s["_state"], "left")
    )
    arrived, departed = sas_date("arrdate"), sas_date("depdate")
    rules = [
        ("no_arrival_date", arrived.isNull()),
        ("unknown_port", F.col("_port").isNull()),
        ("unknown_country", F.col("_country").isNull()),
        ("unknown_mode", F.col("i94mode").isNull() | ~F.col("i94mode").isin(VALID_MODES) | F.isnan("i94mode")),
        ("unknown_state", F.col("_state").isNull()),
        (
            "departure_before_arrival",
            arrived.isNotNull() & departed.isNotNull() & (F.col("depdate") < F.col("arrdate")),
        ),
    ]
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    reasons = F.array_sort(F.filter(broken, lambda x: x.isNotNull()))
    return looked_up.select(*ARRIVAL_RECORDS.fieldNames(), reasons.alias("reasons"))


def unmatched_port_codes(arrivals: DataFrame, ports: DataFrame, listed_ports: DataFrame) -> DataFrame:
    """Ports used by records but missing from the staged port list, with record counts."""
    counts = arrivals.groupBy("i94port").agg(F.count(F.lit(1)).alias("records"))
    staged = bounded_broadcast(ports.select(F.col("code").alias("i94port")))
    unmatched = counts.join(staged, "i94port", "left_anti")
    listed = bounded_broadcast(listed_ports.select(F.col("code").alias("i94port"), F.lit(True).alias("listed")))
    return unmatched.join(listed, "i94port", "left").select(
        F.col("i94port").alias("port"), "records", F.coalesce("listed", F.lit(False)).alias("in_label")
    )


def unmatched_country_codes(
    arrivals: DataFrame, countries: DataFrame, listed_countries: DataFrame
) -> DataFrame:
    """Country codes used by records but missing from the staged country list, with record counts."""
    counts = (
        arrivals.select(whole("i94cit").alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    staged = bounded_broadcast(countries.select(F.col("id").alias("code")))
    unmatched = counts.join(staged, "code", "left_anti")
    listed = bounded_broadcast(listed_countries.select("code", F.lit(True).alias("listed")))
    return unmatched.join(listed, "code", "left").select(
        "code", "records", F.coalesce("listed", F.lit(False)).alias("in_label")
    )


def approx_distinct_travellers_by_port(arrivals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cicid per port (relative standard error `rsd`)."""
    return arrivals.groupBy("i94port").agg(
        F.approx_count_distinct("cicid", rsd).cast("double").alias("travellers")
    )


def approx_age_quantiles_by_visa(arrivals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of age per visa category (rank error ~ 1/accuracy)."""
    aged = arrivals.where(
        F.col("i94bir").isNotNull() & ~F.isnan("i94bir") & (F.col("i94bir") >= 0)
    ).select(whole("i94visa").alias("i94visa"), "i94bir")
    q = F.percentile_approx("i94bir", [0.5, 0.9], accuracy)
    return aged.groupBy("i94visa").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "i94visa", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )


def frequent_countries(arrivals: DataFrame, support: float = 0.01) -> DataFrame:
    """Country codes holding at least `support` of all records, with their record counts.

    One pass over the records: counts are combined map-side per task, so memory
    per task is bounded by the number of distinct codes, not by the records. The
    total is the sum of the per-code counts (null code included), taken over the
    code groups, not by scanning the records again.
    """
    counts = arrivals.groupBy(whole("i94cit").alias("code")).agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy())
    return counts.withColumn("total", total).where(
        F.col("code").isNotNull() & (F.col("records") >= F.col("total") * F.lit(support))
    ).select("code", F.col("records").cast("double").alias("records"))


def sample_by_visa(arrivals: DataFrame, per_category: int = 1000, seed: int = 42) -> DataFrame:
    """Stratified sample: each record kept with probability min(1, per_category / n of its category).

    Chance comes from a hash of the seed and a record's place in its file, so the sample
    is the same however the files are split. ``arrivals`` is read from files.
    """
    sizes = arrivals.groupBy("i94visa").agg(F.count(F.lit(1)).alias("_n"))
    sizes = bounded_broadcast(sizes.withColumnRenamed("i94visa", "_visa"))
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    placed = arrivals.withColumn("_chance", F.shiftrightunsigned(place, 11) * F.lit(2.0**-53))
    joined = placed.join(sizes, placed["i94visa"].eqNullSafe(sizes["_visa"]))
    keep = F.col("_chance") < F.least(F.lit(1.0), F.lit(float(per_category)) / F.col("_n"))
    return joined.where(keep).select(*ARRIVAL_RECORDS.fieldNames())


def reconcile_arrivals(
    arrivals: DataFrame, ports: DataFrame, airports: DataFrame, modes: DataFrame, visas: DataFrame, countries: DataFrame
) -> DataFrame:
    """Records and travellers per file month, by what became of them.

    ``outcome`` is `in_fact` or the first reason against it; ``in_immigrants`` tells whether the
    record's mode, visa and country are all listed.
    """
    p = bounded_broadcast(ports.select(F.col("code").alias("i94port"), F.col("state_code").alias("_state")))
    a = bounded_broadcast(airports.select(F.col("city_code").alias("i94port"), F.lit(True).alias("_airport")).distinct())
    joined = arrivals.join(p, "i94port", "left").join(a, "i94port", "left")
    listed = F.lit(True)
    for column, codes in (("i94mode", modes), ("i94visa", visas), ("i94cit", countries)):
        joined = joined.withColumn(f"_{column}", whole(column)).join(
            bounded_broadcast(codes.select(F.col("id").alias(f"_{column}"), F.lit(True).alias(f"_{column}_listed")).distinct()), f"_{column}", "left"
        )
        listed = listed & F.col(f"_{column}_listed").isNotNull()
    outcome = (
        F.when(F.col("i94addr").isNull(), "no_state").when(F.col("_state").isNull(), "unknown_port")
        .when(F.col("_airport").isNull(), "no_airport").when(F.col("i94addr") != F.col("_state"), "other_state").otherwise("in_fact")
    )
    return joined.groupBy(
        whole("i94yr").alias("i94yr"), whole("i94mon").alias("i94mon"), outcome.alias("outcome"), listed.alias("in_immigrants")
    ).agg(F.count(F.lit(1)).alias("records"), F.count_distinct("cicid").alias("travellers"))


def overstays_by_country(arrivals: DataFrame, countries: DataFrame, as_of: str) -> DataFrame:
    """Current records with a readable admitted-until date, per country: those who left late or had not left by ``as_of``."""
    day = F.floor(F.when(~F.isnan("depdate"), F.col("depdate"))).cast("int")
    due = F.when(F.col("dtaddto").rlike("^[0-9]{8}$"), F.try_to_date("dtaddto", "MMddyyyy"))
    stays = dedupe_arrival_records(arrivals).select(
        whole("i94cit").alias("code"), due.alias("due"), F.date_add(F.lit("1960-01-01").cast("date"), day).alias("departure")
    ).where(F.col("due").isNotNull())
    late = F.col("departure") > F.col("due")
    counts = stays.groupBy("code").agg(
        F.count(F.lit(1)).alias("travellers"),
        F.count_if(late).alias("left_late"),
        F.count_if(F.col("departure").isNull() & (F.col("due") < F.lit(as_of).cast("date"))).alias("not_left"),
        F.avg(F.when(late, F.datediff("departure", "due"))).alias("mean_days_late"),
    )
    names = bounded_broadcast(countries.select(F.col("id").alias("code"), "country"))
    share = (F.col("left_late") + F.col("not_left")) / F.col("travellers")
    return counts.join(names, "code", "left").select(
        "code", "country", "travellers", "left_late", "not_left", share.alias("overstay_share"), "mean_days_late"
    )


def port_month_over_month(arrivals: DataFrame, year: int = 2016) -> DataFrame:
    """Distinct travellers per port for each month 1-12 of ``year``, with the change on the month before.

    Every port with a record that year gets all twelve months (0 where it has
    none); the month list is generated per port, not joined, and the lag window
    holds one port's twelve rows.
    """
    yearly = arrivals.where(F.col("i94yr") == float(year))
    counts = (
        yearly.select("i94port", whole("i94mon").alias("month"), "cicid")
        .groupBy("i94port", "month")
        .agg(F.count_distinct("cicid").alias("travellers"))
    )
    grid = yearly.select("i94port").distinct().select(
        "i94port", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )
    counts = counts.withColumnsRenamed({"i94port": "port", "month": "counted"})
    same = F.col("i94port").eqNullSafe(F.col("port")) & (F.col("month") == F.col("counted"))
    filled = grid.join(counts, same, "left").withColumn(
        "travellers", F.coalesce(F.col("travellers"), F.lit(0)).cast("bigint")
    )
    previous = F.lag("travellers").over(Window.partitionBy("i94port").orderBy("month"))
    return filled.withColumn("previous", previous).select(
        "i94port", F.col("month").cast("int").alias("month"), "travellers", "previous",
        F.try_divide((F.col("travellers") - F.col("previous")).cast("double"), F.col("previous").cast("double")).alias("change"),
    )


# --- DuckDB SQL over the `arrival_records` and `label_lines` views, used as test oracles ---

def _sas(x: str) -> str:
    from .star import SAS_DATE_SQL

    return SAS_DATE_SQL.format(x=x)


_SAS_KEEP_ZERO = "CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL ELSE DATE '1960-01-01' + CAST(floor({x}) AS INTEGER) END"
_COMPACT = "CASE WHEN regexp_matches({x}, '^[0-9]{{8}}$') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"


def _with_codes(select: str) -> str:
    from .star import warehouse_sql

    return warehouse_sql(select)


STAY_LENGTH_BY_VISA_TYPE_SQL = f"""
SELECT visatype, count(*) AS records, count(stay_days) AS departed, avg(stay_days) AS mean_stay,
       CAST(max(stay_days) AS INTEGER) AS max_stay, count(*) FILTER (WHERE stay_days < 0) AS negative
FROM (SELECT visatype, datediff('day', {_SAS_KEEP_ZERO.format(x='arrdate')}, {_SAS_KEEP_ZERO.format(x='depdate')}) AS stay_days
      FROM arrival_records)
GROUP BY visatype
"""

FILING_LAG_HISTOGRAM_SQL = f"""
SELECT CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon,
       CAST(datediff('day', {_sas('arrdate')}, {_COMPACT.format(x='dtadfile')}) AS INTEGER) AS lag_days, count(*) AS records
FROM arrival_records
WHERE {_sas('arrdate')} IS NOT NULL AND {_COMPACT.format(x='dtadfile')} IS NOT NULL
GROUP BY 1, 2, 3
"""

NORMALIZE_STATE_CODES_SQL = _with_codes("""
SELECT coalesce(s.code, '99') AS state, count(*) AS records, count(DISTINCT a.i94addr) AS distinct_raw
FROM arrival_records a LEFT JOIN state_codes s ON a.i94addr = s.code
GROUP BY 1
""")

DISTINCT_CODES_PER_MONTH_SQL = """
SELECT CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon, count(*) AS records,
       count(DISTINCT i94port) + max(CASE WHEN i94port IS NULL THEN 1 ELSE 0 END) AS ports,
       count(DISTINCT i94cit) + max(CASE WHEN i94cit IS NULL THEN 1 ELSE 0 END) AS countries,
       count(DISTINCT i94addr) + max(CASE WHEN i94addr IS NULL THEN 1 ELSE 0 END) AS states
FROM arrival_records GROUP BY 1, 2
"""

VISA_TYPES_BY_CATEGORY_SQL = """
SELECT CAST(trunc(i94visa) AS INTEGER) AS i94visa,
       list_sort(list_distinct(list(visatype) FILTER (WHERE visatype IS NOT NULL))) AS visa_types,
       count(*) AS records
FROM arrival_records GROUP BY 1
"""

WEEKDAY_ARRIVAL_PROFILE_SQL = f"""
WITH dated AS (
  SELECT i94port, cicid, CAST(dayofweek({_sas('arrdate')}) + 1 AS INTEGER) AS weekday
  FROM arrival_records WHERE {_sas('arrdate')} IS NOT NULL)
SELECT g.i94port, g.weekday, g.travellers, g.travellers / p.total AS share
FROM (SELECT i94port, weekday, count(DISTINCT cicid) AS travellers FROM dated GROUP BY 1, 2) g
JOIN (SELECT i94port, count(DISTINCT cicid) AS total FROM dated GROUP BY 1) p ON g.i94port = p.i94port
"""

LATE_FILED_RECORDS_SQL = f"""
SELECT i94yr, i94mon, count(*) AS records, count(*) FILTER (WHERE late) AS late,
       min(arrival_date) FILTER (WHERE late) AS earliest
FROM (SELECT CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon,
             {_sas('arrdate')} AS arrival_date,
             {_sas('arrdate')} < make_date(CAST(trunc(i94yr) AS INTEGER), CAST(trunc(i94mon) AS INTEGER), 1) AS late
      FROM arrival_records)
GROUP BY 1, 2
"""

DEDUPE_ARRIVAL_RECORDS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cicid
    ORDER BY {_COMPACT.format(x='dtadfile')} DESC NULLS LAST, depdate IS NULL, depdate DESC,
             i94yr NULLS FIRST, i94mon NULLS FIRST, i94cit NULLS FIRST, i94res NULLS FIRST, i94port NULLS FIRST,
             arrdate NULLS FIRST, i94mode NULLS FIRST, i94addr NULLS FIRST, depdate NULLS FIRST, i94bir NULLS FIRST,
             i94visa NULLS FIRST, count NULLS FIRST, dtadfile NULLS FIRST, visapost NULLS FIRST, occup NULLS FIRST,
             entdepa NULLS FIRST, entdepd NULLS FIRST, entdepu NULLS FIRST, matflag NULLS FIRST, biryear NULLS FIRST,
             dtaddto NULLS FIRST, gender NULLS FIRST, insnum NULLS FIRST, airline NULLS FIRST, admnum NULLS FIRST,
             fltno NULLS FIRST, visatype NULLS FIRST) AS rn
  FROM arrival_records
) WHERE rn = 1
"""

VALIDATE_ARRIVAL_RECORDS_SQL = _with_codes(f"""
SELECT cicid, i94yr, i94mon, reasons FROM (
  SELECT a.cicid, a.i94yr, a.i94mon,
         list_sort(list_filter([
           CASE WHEN {_sas('a.arrdate')} IS NULL THEN 'no_arrival_date' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM ports p WHERE p.code = a.i94port) THEN 'unknown_port' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM countries c WHERE CAST(c.id AS DOUBLE) = a.i94cit) THEN 'unknown_country' END,
           CASE WHEN a.i94mode IS NULL OR isnan(a.i94mode) OR a.i94mode NOT IN (1, 2, 3, 9) THEN 'unknown_mode' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM state_codes s WHERE s.code = a.i94addr AND s.code <> '99') THEN 'unknown_state' END,
           CASE WHEN {_sas('a.arrdate')} IS NOT NULL AND {_sas('a.depdate')} IS NOT NULL AND a.depdate < a.arrdate
                THEN 'departure_before_arrival' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM arrival_records a
) WHERE len(reasons) > 0
""")

def _unmatched_sql() -> tuple[str, str]:
    from .codes import LISTED_COUNTRY_CODES_SQL, LISTED_PORT_CODES_SQL

    ports = _with_codes(f"""
SELECT a.i94port AS port, count(*) AS records,
       coalesce(max(l.code IS NOT NULL), false) AS in_label
FROM arrival_records a LEFT JOIN ({LISTED_PORT_CODES_SQL}) l ON a.i94port = l.code
WHERE a.i94port NOT IN (SELECT code FROM ports)
GROUP BY a.i94port
""")
    countries = _with_codes(f"""
SELECT CAST(trunc(a.i94cit) AS INTEGER) AS code, count(*) AS records,
       coalesce(max(l.code IS NOT NULL), false) AS in_label
FROM arrival_records a LEFT JOIN ({LISTED_COUNTRY_CODES_SQL}) l ON CAST(trunc(a.i94cit) AS INTEGER) = l.code
WHERE a.i94cit IS NOT NULL AND CAST(trunc(a.i94cit) AS INTEGER) NOT IN (SELECT id FROM countries)
GROUP BY 1
""")
    return ports, countries


UNMATCHED_PORT_CODES_SQL, UNMATCHED_COUNTRY_CODES_SQL = _unmatched_sql()

PORT_MONTH_OVER_MONTH_SQL = """
WITH yearly AS (SELECT * FROM arrival_records WHERE i94yr = 2016),
counts AS (SELECT i94port, CAST(trunc(i94mon) AS INTEGER) AS month, count(DISTINCT cicid) AS travellers
           FROM yearly GROUP BY 1, 2),
grid AS (SELECT p.i94port, CAST(m.month AS INTEGER) AS month
         FROM (SELECT DISTINCT i94port FROM yearly) p, range(1, 13) m(month)),
filled AS (SELECT g.i94port, g.month, coalesce(c.travellers, 0) AS travellers
           FROM grid g LEFT JOIN counts c ON g.i94port = c.i94port AND g.month = c.month)
SELECT i94port, month, travellers, previous,
       (travellers - previous) / nullif(previous, 0) AS change
FROM (SELECT *, lag(travellers) OVER (PARTITION BY i94port ORDER BY month) AS previous FROM filled)
"""


def _fact_and_outcome_sql() -> tuple[str, str, str]:
    from .star import ONE_AIRPORT_PER_PORT_SQL, warehouse_sql

    one_airport = ONE_AIRPORT_PER_PORT_SQL.replace("FROM arrival_records a", f"FROM ({DEDUPE_ARRIVAL_RECORDS_SQL}) a")
    reconcile = """
SELECT CAST(i94yr AS INTEGER) AS i94yr, CAST(i94mon AS INTEGER) AS i94mon,
       CASE WHEN i94addr IS NULL THEN 'no_state' WHEN p.code IS NULL THEN 'unknown_port'
            WHEN i94port NOT IN (SELECT city_code FROM staged_airports) THEN 'no_airport'
            WHEN i94addr <> p.state_code THEN 'other_state' ELSE 'in_fact' END AS outcome,
       coalesce(i94mode IN (SELECT id FROM travel_modes) AND i94visa IN (SELECT id FROM visa_categories)
                AND i94cit IN (SELECT id FROM countries), false) AS in_immigrants,
       count(*) AS records, count(DISTINCT cicid) AS travellers
FROM arrival_records LEFT JOIN ports p ON i94port = p.code GROUP BY ALL
"""
    overstays = f"""
WITH stays AS (
  SELECT CAST(trunc(i94cit) AS INTEGER) AS code, CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS due,
         {_SAS_KEEP_ZERO.format(x='depdate')} AS departure
  FROM ({DEDUPE_ARRIVAL_RECORDS_SQL}) WHERE regexp_full_match(dtaddto, '[0-9]{{8}}')
), counts AS (
  SELECT code, count(*) AS travellers, count(*) FILTER (departure > due) AS left_late,
         count(*) FILTER (departure IS NULL AND due < DATE '2016-12-31') AS not_left,
         avg(departure - due) FILTER (departure > due) AS mean_days_late
  FROM stays WHERE due IS NOT NULL GROUP BY code
)
SELECT counts.code, c.country, travellers, left_late, not_left, (left_late + not_left) / travellers AS overstay_share, mean_days_late
FROM counts LEFT JOIN countries c ON c.id = counts.code
"""
    return warehouse_sql(one_airport), warehouse_sql(reconcile), warehouse_sql("SELECT * FROM (" + overstays + ")")


ONE_AIRPORT_PER_PORT_ORACLE, RECONCILE_ARRIVALS_SQL, OVERSTAYS_BY_COUNTRY_SQL = _fact_and_outcome_sql()
