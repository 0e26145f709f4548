"""Every filed version of a traveller record, and facts as they were known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import compact_date, sas_date_keep_zero, whole
from ..operators import pick_row, split_repeated
from .records import _COMPACT, _SAS_KEEP_ZERO, DEDUPE_ARRIVAL_RECORDS_SQL, FILED_DAYS, current_record_order
from .star import warehouse_sql

HISTORY = schemas._schema(
    "immigrant_id bigint, version int, valid_from date, valid_to date, is_current boolean, gender string, visa_type string, "
    "occupation string, mode_code int, visa_code int, country_code int, state_code string, departure_date date"
)
ATTRIBUTES = HISTORY.fieldNames()[5:]


def traveller_history(arrivals: DataFrame) -> DataFrame:
    """The versions of each record in order of filing, each with the period in which it was the valid one.

    Of several rows filed on one day the one that would be the current record counts. A filing that changes no
    attribute starts no version. A missing or unreadable filing date counts as the earliest. Records filed once have one
    version and stay where they are. The others are first reduced to one row for each
    record and day of filing, so a window never holds more rows than there are such days.
    """
    once, rest = split_repeated(arrivals.withColumn("filed", compact_date("dtadfile")), "cicid")
    described = [
        "cicid", "filed", "gender", F.col("visatype").alias("visa_type"), F.col("occup").alias("occupation"),
        whole("i94mode").alias("mode_code"), whole("i94visa").alias("visa_code"), whole("i94cit").alias("country_code"),
        F.col("i94addr").alias("state_code"), sas_date_keep_zero("depdate").alias("departure_date"),
    ]
    dated = rest.withColumn(FILED_DAYS, F.unix_date("filed"))
    filings = pick_row(dated, ["cicid", "filed"], current_record_order(), schemas.ARRIVAL_RECORDS.fieldNames()).select(*described)
    in_order = Window.partitionBy("cicid").orderBy("filed")
    attributes = F.struct(*ATTRIBUTES)
    changes = filings.withColumn("same", attributes.eqNullSafe(F.lag(attributes).over(in_order))).where(~F.col("same"))
    following = F.lead(F.struct("filed")).over(in_order)
    immigrant, valid_from = whole("cicid", "bigint").alias("immigrant_id"), F.col("filed").alias("valid_from")
    several = changes.select(
        immigrant, F.row_number().over(in_order).alias("version"), valid_from,
        following["filed"].alias("valid_to"), following.isNull().alias("is_current"), *ATTRIBUTES,
    )
    only = once.select(*described).select(
        immigrant, F.lit(1).alias("version"), valid_from, F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"), *ATTRIBUTES
    )
    return only.union(several)


def facts_as_known(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with the traveller version that was valid on the last day of its month.

    Later filings change nothing in it. Version and attributes are null where the record was first filed after that day.
    """
    as_of = F.last_day(F.make_date("year", "month", F.lit(1)))
    facts = fact.select("id", "airport_id", "state_code", "city_code", "arrival_date", as_of.alias("as_of"))
    versions = history.select("immigrant_id", "version", "valid_from", "valid_to", "visa_type", "departure_date")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("as_of"))
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("as_of"))
    known = facts.join(versions, (F.col("id") == F.col("immigrant_id")) & begun & lasting, "left")
    return known.select(*facts.columns, "version", "visa_type", "departure_date")


# --- the same in DuckDB SQL over views named after the input tables ---

_FILED = _COMPACT.format(x="dtadfile")
_VERSIONS = f"""
filings AS ({DEDUPE_ARRIVAL_RECORDS_SQL.replace("PARTITION BY cicid", f"PARTITION BY cicid, {_FILED}")}),
attributes AS (
    SELECT cicid, {_FILED} AS filed, gender, visatype AS visa_type, occup AS occupation,
           {", ".join(f"CAST(trunc(CASE WHEN NOT isnan({c}) THEN {c} END) AS INTEGER) AS {name}" for c, name in (("i94mode", "mode_code"), ("i94visa", "visa_code"), ("i94cit", "country_code")))},
           i94addr AS state_code, {_SAS_KEEP_ZERO.format(x="depdate")} AS departure_date
    FROM filings),
changes AS (
    SELECT * FROM (SELECT *, row({", ".join(ATTRIBUTES)})::VARCHAR AS now, lag(now) OVER (PARTITION BY cicid ORDER BY filed NULLS FIRST) AS before FROM attributes)
    WHERE before IS DISTINCT FROM now),
history AS (
    SELECT CAST(cicid AS BIGINT) AS immigrant_id, CAST(row_number() OVER w AS INTEGER) AS version, filed AS valid_from,
           lead(filed) OVER w AS valid_to, lead(filed) OVER w IS NULL AS is_current, {", ".join(ATTRIBUTES)}
    FROM changes WINDOW w AS (PARTITION BY cicid ORDER BY filed NULLS FIRST))"""

TRAVELLER_HISTORY_SQL = f"WITH {_VERSIONS} SELECT * FROM history"

FACTS_AS_KNOWN_SQL = warehouse_sql(f""", {_VERSIONS},
dated AS (SELECT *, last_day(make_date(year, month, 1)) AS as_of FROM fact)
SELECT f.id, f.airport_id, f.state_code, f.city_code, f.arrival_date, f.as_of, h.version, h.visa_type, h.departure_date
FROM dated f LEFT JOIN history h ON f.id = h.immigrant_id AND coalesce(h.valid_from <= f.as_of, true) AND coalesce(h.valid_to > f.as_of, true)""")
