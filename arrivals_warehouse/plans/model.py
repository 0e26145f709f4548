"""The warehouse as lazy DataFrames: raw inputs, staged tables and published tables.

Building a :class:`Warehouse` reads nothing; each table is a plan that Spark
runs when an action asks for it. Staged lookups are shared, so one port list
feeds airports, cities, temperatures and the fact.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..sources import read_csv_typed, read_parquet, read_table, read_text_lines
from . import codes, places, star


class Warehouse:
    """Raw inputs of one build and every table derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        arrival_records: DataFrame,
        label_lines: DataFrame,
        airport_codes: DataFrame,
        city_demographics: DataFrame,
        city_temperatures: DataFrame,
    ) -> None:
        self.spark = spark
        self.arrival_records = arrival_records
        self.label_lines = label_lines
        self.airport_codes = airport_codes
        self.city_demographics = city_demographics
        self.city_temperatures = city_temperatures

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> Warehouse:
        """Inputs read from `<tables_dir>/<name>.parquet` with declared schemas."""
        return cls(
            spark,
            read_table(spark, tables_dir, "arrival_records"),
            read_table(spark, tables_dir, "label_lines"),
            read_table(spark, tables_dir, "airport_codes"),
            read_table(spark, tables_dir, "city_demographics"),
            read_table(spark, tables_dir, "city_temperatures"),
        )

    @classmethod
    def from_raw_files(
        cls,
        spark: SparkSession,
        arrivals: str,
        label_file: str,
        airports_csv: str,
        demographics_csv: str,
        temperatures_csv: str,
        null_tokens: tuple[str, ...] = (),
        label_encoding: str = "UTF-8",
    ) -> Warehouse:
        """Inputs in the formats they are delivered in.

        Arrivals are Parquet; the label file is SAS format text, numbered by line;
        airports and temperatures are comma CSV and demographics semicolon CSV,
        each with a header, read by column name with declared types.
        """
        lines = read_text_lines(spark, label_file, label_encoding).select("line_no", "line")
        return cls(
            spark,
            read_parquet(spark, arrivals, schemas.ARRIVAL_RECORDS),
            lines,
            read_csv_typed(spark, airports_csv, schemas.AIRPORT_CODES, null_tokens=null_tokens),
            read_csv_typed(
                spark, demographics_csv, schemas.CITY_DEMOGRAPHICS, schemas.DEMOGRAPHICS_CSV_HEADERS,
                sep=";", null_tokens=null_tokens,
            ),
            read_csv_typed(
                spark, temperatures_csv, schemas.CITY_TEMPERATURES, schemas.TEMPERATURE_CSV_HEADERS,
                null_tokens=null_tokens,
            ),
        )

    # --- staged lookups -------------------------------------------------------

    @cached_property
    def countries(self) -> DataFrame:
        return codes.stage_countries(self.label_lines)

    @cached_property
    def ports(self) -> DataFrame:
        return codes.stage_ports(self.label_lines)

    @cached_property
    def state_codes(self) -> DataFrame:
        return codes.stage_state_codes(self.label_lines)

    @cached_property
    def visa_categories(self) -> DataFrame:
        return codes.stage_visa_categories(self.spark)

    @cached_property
    def travel_modes(self) -> DataFrame:
        return codes.stage_travel_modes(self.spark)

    # --- staged places and arrivals ---------------------------------------------

    @cached_property
    def staged_airports(self) -> DataFrame:
        return places.stage_airports(self.airport_codes, self.ports)

    @cached_property
    def staged_states(self) -> DataFrame:
        return places.stage_states(self.city_demographics)

    @cached_property
    def staged_cities(self) -> DataFrame:
        return places.stage_cities(self.city_demographics, self.ports)

    @cached_property
    def staged_temperature(self) -> DataFrame:
        return places.stage_temperature(self.city_temperatures, self.ports)

    @cached_property
    def staged_arrivals(self) -> DataFrame:
        return star.stage_arrivals(self.arrival_records)

    def staged(self) -> dict[str, DataFrame]:
        """The nine small staged tables by name."""
        return {
            "countries": self.countries,
            "ports": self.ports,
            "state_codes": self.state_codes,
            "visa_categories": self.visa_categories,
            "travel_modes": self.travel_modes,
            "airports": self.staged_airports,
            "states": self.staged_states,
            "cities": self.staged_cities,
            "temperature": self.staged_temperature,
        }

    # --- published tables ---------------------------------------------------------

    @cached_property
    def immigrations(self) -> DataFrame:
        return star.fact_immigrations(self.staged_arrivals, self.staged_airports)

    @cached_property
    def immigrants(self) -> DataFrame:
        return star.dim_immigrants(
            self.staged_arrivals, self.travel_modes, self.visa_categories, self.countries
        )

    @cached_property
    def states(self) -> DataFrame:
        return star.dim_states(self.staged_states)

    @cached_property
    def cities(self) -> DataFrame:
        return star.dim_cities(self.staged_cities)

    @cached_property
    def temperature(self) -> DataFrame:
        return star.dim_temperature(self.staged_temperature)

    @cached_property
    def airports(self) -> DataFrame:
        return star.dim_airports(self.staged_airports)

    @cached_property
    def time(self) -> DataFrame:
        return star.dim_time(self.staged_arrivals)

    def published(self) -> dict[str, DataFrame]:
        """The seven published tables by name."""
        return {
            "immigrations": self.immigrations,
            "immigrants": self.immigrants,
            "states": self.states,
            "cities": self.cities,
            "temperature": self.temperature,
            "airports": self.airports,
            "time": self.time,
        }
