"""Declared schemas of the raw inputs, the staged tables and the published star schema.

Every reader applies one of these schemas instead of inferring types, and every
writer restores the column order given here after a partitioned read-back (Spark
moves partition columns to the end).
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "binary": T.BinaryType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    """`"name type, name type"` with flat types, all columns nullable."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw monthly arrival records: all 28 columns in file order.
ARRIVAL_RECORDS = _schema(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
    "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
    "i94bir double, i94visa double, count double, dtadfile string, visapost string, "
    "occup string, entdepa string, entdepd string, entdepu string, matflag string, "
    "biryear double, dtaddto string, gender string, insnum string, airline string, "
    "admnum double, fltno string, visatype string"
)

# The code-label file as numbered text lines.
LABEL_LINES = _schema("line_no int, line string")

AIRPORT_CODES = _schema(
    "ident string, type string, name string, elevation_ft double, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string"
)

CITY_DEMOGRAPHICS = _schema(
    "city string, state string, median_age double, male_population bigint, "
    "female_population bigint, total_population bigint, number_of_veterans bigint, "
    "foreign_born bigint, average_household_size double, state_code string, "
    "race string, count bigint"
)

CITY_TEMPERATURES = _schema(
    "dt string, average_temperature double, average_temperature_uncertainty double, "
    "city string, country string, latitude string, longitude string"
)

RAW_TABLES = {
    "arrival_records": ARRIVAL_RECORDS,
    "label_lines": LABEL_LINES,
    "airport_codes": AIRPORT_CODES,
    "city_demographics": CITY_DEMOGRAPHICS,
    "city_temperatures": CITY_TEMPERATURES,
}

# Header names of the delimited source files, mapped to the column names above.
DEMOGRAPHICS_CSV_HEADERS = {
    "City": "city",
    "State": "state",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Number of Veterans": "number_of_veterans",
    "Foreign-born": "foreign_born",
    "Average Household Size": "average_household_size",
    "State Code": "state_code",
    "Race": "race",
    "Count": "count",
}

TEMPERATURE_CSV_HEADERS = {
    "dt": "dt",
    "AverageTemperature": "average_temperature",
    "AverageTemperatureUncertainty": "average_temperature_uncertainty",
    "City": "city",
    "Country": "country",
    "Latitude": "latitude",
    "Longitude": "longitude",
}

# --- staged tables -----------------------------------------------------------

STAGE_COUNTRIES = _schema("id int, country string")
STAGE_PORTS = _schema("code string, city string, state_code string")
STAGE_STATE_CODES = _schema("code string, name string")
STAGE_VISA_CATEGORIES = _schema("id int, category string")
STAGE_TRAVEL_MODES = _schema("id int, mode string")

STAGE_ARRIVALS = _schema(
    "cicid double, i94yr double, i94mon double, i94cit double, i94port string, "
    "arrdate double, i94mode double, i94addr string, i94bir double, i94visa double, "
    "count double, occup string, gender string, visatype string"
)

STAGE_AIRPORTS = _schema(
    "airport_id string, city_code string, city string, state_code string, type string, "
    "name string, elevation_ft double, gps_code string, iata_code string, "
    "local_code string, latitude double, longitude double"
)

RACE_SHARES = "native double, asian double, black double, hispanic double, white double"

STAGE_STATES = _schema(
    "state_code string, state string, population bigint, female_population bigint, "
    "num_veterans bigint, foreign_born bigint, num_households bigint, "
    "avg_households double, " + RACE_SHARES
)

STAGE_CITIES = _schema(
    "city_code string, city string, state_code string, state string, "
    "total_population bigint, female_population bigint, num_veterans bigint, "
    "foreign_born bigint, avg_households double, " + RACE_SHARES
)

STAGE_TEMPERATURE = _schema(
    "city_code string, dt date, avg_temp double, avg_temp_uncertainty double, "
    "latitude string, longitude string"
)

# --- published star schema ---------------------------------------------------

IMMIGRATIONS = _schema(
    "id bigint, year int, month int, country_code int, airport_id string, "
    "state_code string, count double, city_code string, arrival_date date, "
    "immigrant_id bigint"
)

IMMIGRANTS = _schema(
    "immigrant_id bigint, gender string, visa_type string, occupation string, "
    "mode string, visa_category string, country string"
)

STATES = _schema(
    "state_code string, state string, population bigint, female_population bigint, "
    "num_veterans bigint, foreign_born bigint, avg_households double, " + RACE_SHARES
)

CITIES = STAGE_CITIES

TEMPERATURE = _schema(
    "city_code string, date date, year int, month int, avg_temp double, "
    "avg_temp_uncertainty double, latitude double, longitude double"
)

AIRPORTS = STAGE_AIRPORTS

TIME = _schema("arrival_date date, year int, month int, day int, week int, weekday int")

# Published table name -> (schema, partition columns).
PUBLISHED = {
    "immigrations": (IMMIGRATIONS, ("year", "month", "state_code")),
    "immigrants": (IMMIGRANTS, ()),
    "states": (STATES, ()),
    "cities": (CITIES, ("state_code",)),
    "temperature": (TEMPERATURE, ("year", "month")),
    "airports": (AIRPORTS, ()),
    "time": (TIME, ("year", "month")),
}

# Staged table name -> schema, in build order.
STAGED = {
    "countries": STAGE_COUNTRIES,
    "ports": STAGE_PORTS,
    "state_codes": STAGE_STATE_CODES,
    "visa_categories": STAGE_VISA_CATEGORIES,
    "travel_modes": STAGE_TRAVEL_MODES,
    "airports": STAGE_AIRPORTS,
    "states": STAGE_STATES,
    "cities": STAGE_CITIES,
    "temperature": STAGE_TEMPERATURE,
}

# Race labels of the demographics file and the share column each one feeds.
RACE_COLUMNS = {
    "American Indian and Alaska Native": "native",
    "Asian": "asian",
    "Black or African-American": "black",
    "Hispanic or Latino": "hispanic",
    "White": "white",
}

CHECK_RESULT = _schema(
    "table string, check string, observed bigint, expected bigint, passed boolean"
)

