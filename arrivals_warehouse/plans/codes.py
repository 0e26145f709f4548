"""Code lists parsed from the code-label file: countries, ports and states.

The label file is a SAS format script. Each block lists `code = 'label'` lines
between fixed line numbers, which are parameters here (1-based, inclusive). A
lookup can never hold more rows than its line range, so it is broadcast into
the joins that use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import capitalize, strip
from ..operators import pick_row

# Line ranges of the three blocks the warehouse reads.
COUNTRY_LINES = (10, 245)
PORT_LINES = (303, 893)
STATE_LINES = (982, 1036)
# Wider ranges that also cover retired and invalid codes listed after each block.
ALL_COUNTRY_LINES = (10, 298)
ALL_PORT_LINES = (303, 962)

# `   123 =  'NAME'`: a whole-number code and a name between the first and last quote.
COUNTRY_PATTERN = r"^\s*([+-]?[0-9]+)\s*=\s*'(.*)'\s*$"
# `   'ABC'<tab>=<tab>'CITY, ST'`
PORT_PATTERN = r"^\s*'([^']*)'\s*=\s*'(.*)'\s*$"
# `<tab>'ST'='NAME'`, optionally followed by `;`
STATE_PATTERN = r"^\s*'([^']*)'\s*=\s*'(.*)'\s*;?\s*$"

# State parts of port labels that stand for the state in their first two characters.
SUFFIXED_STATES = [
    "AR (BPS)", "CA (BPS)", "LA (BPS)", "ME (BPS)", "MT (BPS)", "NM (BPS)", "TX (BPS)", "WA (BPS)",
    "CO #ARPT", "FL #ARPT", "SC #ARPT", "VA #ARPT",
    "VT (I-91)", "VT (RT. 5)", "VT (BP - SECTOR HQ)",
    "WASHINGTON #INTL",
]

# Visa categories of the arrival records (i94visa).
VISA_CATEGORIES = [(1, "Business"), (2, "Pleasure"), (3, "Student")]
# Travel modes of the arrival records (i94mode); mode 3 is spelled `land`.
TRAVEL_MODES = [(1, "Air"), (2, "Sea"), (3, "land"), (9, "Not reported")]


def _in_range(lines: DataFrame, line_range: tuple[int, int]) -> DataFrame:
    lo, hi = line_range
    return lines.where(F.col("line_no").between(lo, hi))


def stage_countries(label_lines: DataFrame, line_range: tuple[int, int] = COUNTRY_LINES) -> DataFrame:
    """`(id, country)` from the country block; names capitalized, first line per code wins.

    Lines that are not `code = 'name'` (blank, comment, missing closing quote) are skipped.
    """
    lines = _in_range(label_lines, line_range).where(F.col("line").rlike(COUNTRY_PATTERN))
    parsed = lines.select(
        "line_no",
        F.regexp_extract("line", COUNTRY_PATTERN, 1).try_cast("int").alias("id"),
        capitalize(F.regexp_extract("line", COUNTRY_PATTERN, 2)).alias("country"),
    ).where(F.col("id").isNotNull())
    return pick_row(parsed, ["id"], [F.col("line_no")], ["country"]).select("id", "country")


def stage_ports(label_lines: DataFrame, line_range: tuple[int, int] = PORT_LINES) -> DataFrame:
    """`(code, city, state_code)` of US ports from the port block.

    The label splits at its last comma: the city keeps its text as written, the
    state part is trimmed. A listed suffixed spelling gives its first two
    characters; otherwise the part must be two characters and not `MX`. Labels
    without a comma are dropped. The first kept line of a code wins.
    """
    lines = _in_range(label_lines, line_range).where(F.col("line").rlike(PORT_PATTERN))
    labelled = lines.select(
        "line_no",
        F.regexp_extract("line", PORT_PATTERN, 1).alias("code"),
        F.regexp_extract("line", PORT_PATTERN, 2).alias("label"),
    ).where(F.col("label").contains(","))
    split = labelled.select(
        "line_no",
        "code",
        F.regexp_extract("label", r"^(.*),(.*)$", 1).alias("city"),
        strip(F.regexp_extract("label", r"^(.*),(.*)$", 2)).alias("state_part"),
    )
    state_code = (
        F.when(F.col("state_part").isin(SUFFIXED_STATES), F.substring("state_part", 1, 2))
        .when((F.length("state_part") == 2) & (F.col("state_part") != "MX"), F.col("state_part"))
    )
    kept = split.select("line_no", "code", "city", state_code.alias("state_code")).where(
        F.col("state_code").isNotNull()
    )
    return pick_row(kept, ["code"], [F.col("line_no")], ["city", "state_code"]).select(
        "code", "city", "state_code"
    )


def stage_state_codes(label_lines: DataFrame, line_range: tuple[int, int] = STATE_LINES) -> DataFrame:
    """`(code, name)` from the state block, text unchanged, `99` included."""
    lines = _in_range(label_lines, line_range).where(F.col("line").rlike(STATE_PATTERN))
    parsed = lines.select(
        "line_no",
        F.regexp_extract("line", STATE_PATTERN, 1).alias("code"),
        F.regexp_extract("line", STATE_PATTERN, 2).alias("name"),
    )
    return pick_row(parsed, ["code"], [F.col("line_no")], ["name"]).select("code", "name")


def listed_port_codes(label_lines: DataFrame, line_range: tuple[int, int] = ALL_PORT_LINES) -> DataFrame:
    """Every quoted code at the start of a line of the port block, retired ones included."""
    lines = _in_range(label_lines, line_range).where(F.col("line").rlike(r"^\s*'[^']*'"))
    return lines.select(F.regexp_extract("line", r"^\s*'([^']*)'", 1).alias("code")).distinct()


def listed_country_codes(
    label_lines: DataFrame, line_range: tuple[int, int] = ALL_COUNTRY_LINES
) -> DataFrame:
    """Every leading whole number of a line of the country block, malformed lines included."""
    lines = _in_range(label_lines, line_range).where(F.col("line").rlike(r"^\s*[+-]?[0-9]+"))
    return (
        lines.select(F.regexp_extract("line", r"^\s*([+-]?[0-9]+)", 1).try_cast("int").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )


def _literal_table(spark: SparkSession, rows: list[tuple[int, str]], names: tuple[str, str]) -> DataFrame:
    """A small constant table built on the JVM side (no Python rows are shipped)."""
    structs = [F.struct(F.lit(k).cast("int").alias(names[0]), F.lit(v).alias(names[1])) for k, v in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def stage_visa_categories(spark: SparkSession) -> DataFrame:
    """`(id, category)`: the three visa categories."""
    return _literal_table(spark, VISA_CATEGORIES, ("id", "category"))


def stage_travel_modes(spark: SparkSession) -> DataFrame:
    """`(id, mode)`: the four travel modes."""
    return _literal_table(spark, TRAVEL_MODES, ("id", "mode"))


# --- the same lists in DuckDB SQL over a `label_lines` view, used as test oracles ---

COUNTRIES_SQL = r"""
SELECT id, country FROM (
  SELECT TRY_CAST(regexp_extract(line, '^\s*([+-]?[0-9]+)\s*=\s*''(.*)''\s*$', 1) AS INTEGER) AS id,
         upper(substr(regexp_extract(line, '^\s*([+-]?[0-9]+)\s*=\s*''(.*)''\s*$', 2), 1, 1)) ||
         lower(substr(regexp_extract(line, '^\s*([+-]?[0-9]+)\s*=\s*''(.*)''\s*$', 2), 2)) AS country,
         row_number() OVER (PARTITION BY TRY_CAST(regexp_extract(line, '^\s*([+-]?[0-9]+)\s*=\s*''(.*)''\s*$', 1) AS INTEGER) ORDER BY line_no) AS rn
  FROM label_lines
  WHERE line_no BETWEEN 10 AND 245 AND regexp_matches(line, '^\s*([+-]?[0-9]+)\s*=\s*''(.*)''\s*$')
) WHERE rn = 1 AND id IS NOT NULL
"""

PORTS_SQL = r"""
SELECT code, city, state_code FROM (
  SELECT code, city, state_code, row_number() OVER (PARTITION BY code ORDER BY line_no) AS rn
  FROM (
    SELECT line_no, code, city,
           CASE WHEN state_part IN ('AR (BPS)', 'CA (BPS)', 'LA (BPS)', 'ME (BPS)', 'MT (BPS)',
                                    'NM (BPS)', 'TX (BPS)', 'WA (BPS)', 'CO #ARPT', 'FL #ARPT',
                                    'SC #ARPT', 'VA #ARPT', 'VT (I-91)', 'VT (RT. 5)',
                                    'VT (BP - SECTOR HQ)', 'WASHINGTON #INTL')
                THEN substr(state_part, 1, 2)
                WHEN length(state_part) = 2 AND state_part <> 'MX' THEN state_part END AS state_code
    FROM (
      SELECT line_no, code,
             regexp_extract(label, '^(.*),(.*)$', 1) AS city,
             regexp_replace(regexp_extract(label, '^(.*),(.*)$', 2), '^\s+|\s+$', '', 'g') AS state_part
      FROM (
        SELECT line_no,
               regexp_extract(line, '^\s*''([^'']*)''\s*=\s*''(.*)''\s*$', 1) AS code,
               regexp_extract(line, '^\s*''([^'']*)''\s*=\s*''(.*)''\s*$', 2) AS label
        FROM label_lines
        WHERE line_no BETWEEN 303 AND 893
          AND regexp_matches(line, '^\s*''([^'']*)''\s*=\s*''(.*)''\s*$')
      ) WHERE contains(label, ',')
    )
  ) WHERE state_code IS NOT NULL
) WHERE rn = 1
"""

STATE_CODES_SQL = r"""
SELECT code, name FROM (
  SELECT regexp_extract(line, '^\s*''([^'']*)''\s*=\s*''(.*)''\s*;?\s*$', 1) AS code,
         regexp_extract(line, '^\s*''([^'']*)''\s*=\s*''(.*)''\s*;?\s*$', 2) AS name,
         row_number() OVER (PARTITION BY regexp_extract(line, '^\s*''([^'']*)''\s*=\s*''(.*)''\s*;?\s*$', 1) ORDER BY line_no) AS rn
  FROM label_lines
  WHERE line_no BETWEEN 982 AND 1036 AND regexp_matches(line, '^\s*''([^'']*)''\s*=\s*''(.*)''\s*;?\s*$')
) WHERE rn = 1
"""

VISA_CATEGORIES_SQL = "SELECT * FROM (VALUES (1, 'Business'), (2, 'Pleasure'), (3, 'Student')) AS v(id, category)"
TRAVEL_MODES_SQL = "SELECT * FROM (VALUES (1, 'Air'), (2, 'Sea'), (3, 'land'), (9, 'Not reported')) AS m(id, mode)"

LISTED_PORT_CODES_SQL = r"""
SELECT DISTINCT regexp_extract(line, '^\s*''([^'']*)''', 1) AS code
FROM label_lines WHERE line_no BETWEEN 303 AND 962 AND regexp_matches(line, '^\s*''[^'']*''')
"""

LISTED_COUNTRY_CODES_SQL = r"""
SELECT DISTINCT TRY_CAST(regexp_extract(line, '^\s*([+-]?[0-9]+)', 1) AS INTEGER) AS code
FROM label_lines WHERE line_no BETWEEN 10 AND 298 AND regexp_matches(line, '^\s*[+-]?[0-9]+')
"""
