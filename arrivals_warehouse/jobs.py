"""Runnable jobs: each takes a session and the folder holding the five input tables.

Every job reads `<tables_dir>/<name>.parquet` (arrival_records, label_lines,
airport_codes, city_demographics, city_temperatures), builds its result as a
lazy DataFrame and returns it. Jobs that publish data write into ``output_dir``
or, when none is given, into a fresh folder under the session's shared
checkpoint folder, and return what they wrote as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .operators import tasks_for
from .plans import analyses, climate, codes, drift, history, loads, quality, records, star, travellers, warehouse
from .plans.model import Warehouse
from .session import new_output_dir, shared_root
from .sources import read_parquet, write_parquet, write_partitioned


def _w(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.from_tables(spark, tables_dir)


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or new_output_dir(spark, name)


def _write_back(df: DataFrame, path: str, schema, partition_by=(), mode: str = "overwrite") -> DataFrame:
    spark = df.sparkSession
    df = df.select(*schema.fieldNames())
    if partition_by:
        write_partitioned(df, path, list(partition_by), mode=mode)
    else:
        write_parquet(df, path, mode=mode)
    return read_parquet(spark, path, schema)


# --- code lists -------------------------------------------------------------------


def stage_countries(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Country codes and capitalized names from the label file, written as staging."""
    df = _w(spark, tables_dir).countries
    return _write_back(df, _out(spark, output_dir, "stage-countries"), schemas.STAGE_COUNTRIES)


def stage_ports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """US ports of entry (code, city, state) from the label file, written as staging."""
    df = _w(spark, tables_dir).ports
    return _write_back(df, _out(spark, output_dir, "stage-ports"), schemas.STAGE_PORTS)


def stage_state_codes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """State codes and names from the label file, written as staging."""
    df = _w(spark, tables_dir).state_codes
    return _write_back(df, _out(spark, output_dir, "stage-state-codes"), schemas.STAGE_STATE_CODES)


# --- staged places ------------------------------------------------------------------


def stage_airports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """International US airports paired with the ports of their city, written as staging."""
    df = _w(spark, tables_dir).staged_airports
    return _write_back(df, _out(spark, output_dir, "stage-airports"), schemas.STAGE_AIRPORTS)


def stage_states(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """State totals and race shares rolled up from the city demographics, written as staging."""
    df = _w(spark, tables_dir).staged_states
    return _write_back(df, _out(spark, output_dir, "stage-states"), schemas.STAGE_STATES)


def stage_cities(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Port cities with their demographics, written as staging."""
    df = _w(spark, tables_dir).staged_cities
    return _write_back(df, _out(spark, output_dir, "stage-cities"), schemas.STAGE_CITIES)


def stage_temperature(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """US temperature readings from 1900 on, keyed by port code, written as staging."""
    df = _w(spark, tables_dir).staged_temperature
    return _write_back(df, _out(spark, output_dir, "stage-temperature"), schemas.STAGE_TEMPERATURE)


def stage_arrivals(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The 14 warehouse columns of every arrival record, landed as staging Parquet."""
    df = _w(spark, tables_dir).staged_arrivals
    path = _out(spark, output_dir, "stage-arrivals")
    warehouse.write_staged_arrivals(df, path)
    return read_parquet(spark, path, schemas.STAGE_ARRIVALS)


# --- published tables ---------------------------------------------------------------


def _publish(spark: SparkSession, df: DataFrame, table: str, output_dir: str | None, mode: str) -> DataFrame:
    root = _out(spark, output_dir, "warehouse")
    warehouse.write_published(df, root, table, mode=mode)
    return warehouse.read_published(spark, root, table)


def fact_immigrations(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """The immigrations fact, published partitioned by year, month and state."""
    return _publish(spark, _w(spark, tables_dir).immigrations, "immigrations", output_dir, mode)


def one_airport_per_port_fact(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """The fact with one airport per port, published after its ids are checked to be unique."""
    w = _w(spark, tables_dir)
    # Checked where no reader looks for the table, then published from there.
    trial = _write_back(warehouse.one_airport_fact(w, w.staged_airports), new_output_dir(spark, "unchecked-fact"), schemas.IMMIGRATIONS)
    check = quality.check_id_unique(trial).first()
    if not check["passed"]:
        raise warehouse.CheckFailed(
            f"immigrations.id_unique: {check['observed']} distinct ids for {check['expected']} rows"
        )
    return _publish(spark, trial, "immigrations", output_dir, mode)


def dim_immigrants(spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The traveller dimension, published unpartitioned."""
    return _publish(spark, _w(spark, tables_dir).immigrants, "immigrants", output_dir, mode)


def dim_states(spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The state dimension, published unpartitioned."""
    return _publish(spark, _w(spark, tables_dir).states, "states", output_dir, mode)


def dim_cities(spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The city dimension, published partitioned by state."""
    return _publish(spark, _w(spark, tables_dir).cities, "cities", output_dir, mode)


def dim_temperature(spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The temperature dimension, published partitioned by year and month."""
    return _publish(spark, _w(spark, tables_dir).temperature, "temperature", output_dir, mode)


def dim_airports(spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The airport dimension, published unpartitioned."""
    return _publish(spark, _w(spark, tables_dir).airports, "airports", output_dir, mode)


def dim_time(spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The time dimension, published partitioned by year and month."""
    return _publish(spark, _w(spark, tables_dir).time, "time", output_dir, mode)


# --- whole runs -------------------------------------------------------------------------


def build_warehouse(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """The whole batch run; returns rows per published table."""
    counts, _ = warehouse.build_warehouse(_w(spark, tables_dir), _out(spark, output_dir, "warehouse"), mode=mode)
    return counts


def resume_warehouse_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reruns a build over whatever a stopped run left, replacing every output."""
    counts, _ = warehouse.build_warehouse(
        _w(spark, tables_dir), _out(spark, output_dir, "warehouse"), mode="overwrite"
    )
    return counts


def upsert_fact_month(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, year: int = 2016, month: int = 7
) -> DataFrame:
    """Replaces one month of a published fact; publishes the fact first when ``output_dir`` has none."""
    w = _w(spark, tables_dir)
    root = output_dir
    if root is None:
        root = new_output_dir(spark, "warehouse")
        warehouse.write_published(w.immigrations, root, "immigrations")
    return warehouse.upsert_fact_month(w, root, year, month)


def load_warehouse_by_month(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Loads each monthly arrival file into the fact, traveller and time tables; returns what every load added."""
    return loads.load_by_month(_w(spark, tables_dir), _out(spark, output_dir, "monthly-loads"))


def publish_traveller_cube(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Distinct travellers over every combination of month, state, country, visa category and mode, as a table for readers."""
    w = _w(spark, tables_dir)
    cube = travellers.traveller_cube(w.immigrations, w.immigrants)
    return _write_back(cube, f"{_out(spark, output_dir, 'warehouse')}/traveller_cube", travellers.CUBE, mode=mode)


def visitors_present_by_day(
    spark: SparkSession, tables_dir: str, first_day: str = "2016-01-01", last_day: str = "2016-12-31"
) -> DataFrame:
    """Visitors present in each state on each day, from arrival and departure dates."""
    w = _w(spark, tables_dir)
    return travellers.visitors_present_by_day(w.arrival_records, w.state_codes, first_day, last_day)


def traveller_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Every filed version of each traveller record with its period of validity, as a table."""
    versions = history.traveller_history(_w(spark, tables_dir).arrival_records)
    return _write_back(versions, f"{_out(spark, output_dir, 'warehouse')}/traveller_history", history.HISTORY, mode=mode)


def facts_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row with the traveller version valid at the end of its month."""
    w = _w(spark, tables_dir)
    tasks = tasks_for(w.arrival_records)
    versions = history.traveller_history(w.arrival_records).repartition(tasks, "immigrant_id")
    return history.facts_as_known(star.fact_by_record(w.staged_arrivals, w.staged_airports, tasks), versions)


def returning_travellers_by_port(visits: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Travellers who came to a port in both of two months, for all pairs of months, from one stored sketch per port and month."""
    path = f"{_out(visits.sparkSession, output_dir, 'returning')}/monthly_sketches"
    sketches = _write_back(travellers.monthly_sketches(visits), path, travellers.MONTHLY_SKETCHES)
    return travellers.returning_travellers(sketches)


def link_travellers(arrivals: DataFrame, copies: DataFrame) -> DataFrame:
    """For arrivals recorded again under another copy_id, the current record that each repeats."""
    from .plans import linkage

    shared_root(arrivals.sparkSession)
    return linkage.link_records(records.dedupe_arrival_records(arrivals), copies)


def traveller_profile_patterns(spark: SparkSession, tables_dir: str, one_in: int = 100) -> DataFrame:
    """Combinations of traits that many travellers share, with how unexpected each is."""
    shared_root(spark)
    return travellers.profile_patterns(_w(spark, tables_dir).arrival_records, one_in)


def incremental_dim_time(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Builds the time dimension by appending each file month's new dates."""
    path = _out(spark, output_dir, "time-incremental")
    return warehouse.incremental_dim_time(_w(spark, tables_dir).staged_arrivals, path)


def export_staging_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the staged tables as CSV folders; returns rows per table as read back."""
    return warehouse.export_staging_csv(_w(spark, tables_dir), _out(spark, output_dir, "staging-csv"))


def publish_warehouse_views(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Registers the published tables as views plus the SQL conversion functions."""
    return warehouse.publish_views(spark, _published_root(spark, tables_dir, output_dir))


def _published_root(spark: SparkSession, tables_dir: str, output_dir: str | None) -> str:
    """The folder of a published warehouse, which is built only if ``output_dir`` holds no table yet."""
    root = _out(spark, output_dir, "warehouse")
    if not any(warehouse.is_published(spark, root, table) for table in schemas.PUBLISHED):
        warehouse.build_warehouse(_w(spark, tables_dir), root)
    return root


def audit_published_warehouse(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Checks the tables of a published warehouse and the links between them; the report stays beside them.

    Without a warehouse in ``output_dir`` one is built first; the audit then reports the checks that its build failed.
    """
    root = _out(spark, output_dir, "warehouse")
    try:
        _published_root(spark, tables_dir, root)
    except warehouse.CheckFailed:  # raised after all tables are published
        pass
    return warehouse.audit_published(spark, root)


def build_from_files(
    spark: SparkSession, arrivals: str, labels: str, airports: str, demographics: str, temperatures: str,
    output_dir: str | None = None, mode: str = "errorifexists",
) -> DataFrame:
    """The whole batch run over inputs as delivered; returns rows per published table.

    ``arrivals`` is Parquet, ``labels`` the code-label text file, ``airports`` and
    ``temperatures`` comma CSV and ``demographics`` semicolon CSV. Columns are found by header.
    """
    w = Warehouse.from_raw_files(spark, arrivals, labels, airports, demographics, temperatures)
    return warehouse.build_warehouse(w, _out(spark, output_dir, "warehouse"), mode=mode)[0]


def reconcile_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every raw arrival record ended up: in the fact and the traveller dimension, or why not."""
    w = _w(spark, tables_dir)
    return records.reconcile_arrivals(w.arrival_records, w.ports, w.staged_airports, w.travel_modes, w.visa_categories, w.countries)


def overstays_by_country(spark: SparkSession, tables_dir: str, as_of: str = "2016-12-31") -> DataFrame:
    """Travellers per country of citizenship who stayed beyond the date until which they were admitted."""
    w = _w(spark, tables_dir)
    return records.overstays_by_country(w.arrival_records, w.countries, as_of)


# --- checks and profiles ----------------------------------------------------------------


def check_time_max_year(spark: SparkSession, tables_dir: str, expected: int = quality.EXPECTED_TIME_MAX_YEAR) -> DataFrame:
    """Whether the latest year in the time dimension is the expected year (2016)."""
    return quality.check_time_max_year(_w(spark, tables_dir).time, expected)


def check_id_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every fact row has an id."""
    return quality.check_id_not_null(_w(spark, tables_dir).immigrations)


def check_id_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the fact's id identifies its rows; fails when a port has several airports."""
    return quality.check_id_unique(_w(spark, tables_dir).immigrations)


def check_temperature_max_year(
    spark: SparkSession, tables_dir: str, expected: int = quality.EXPECTED_TEMPERATURE_MAX_YEAR
) -> DataFrame:
    """Whether the latest year in the temperature dimension is the expected year (2013)."""
    return quality.check_temperature_max_year(_w(spark, tables_dir).temperature, expected)


def check_states_row_count(spark: SparkSession, tables_dir: str, expected: int = quality.EXPECTED_STATE_ROWS) -> DataFrame:
    """Whether the state dimension has the expected number of rows (49)."""
    return quality.check_states_row_count(_w(spark, tables_dir).states, expected)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five warehouse checks, one row each."""
    w = _w(spark, tables_dir)
    return quality.quality_report(w.time, w.immigrations, w.temperature, w.states)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (null or NaN) per column of the raw arrival records."""
    return quality.arrival_null_profile(_w(spark, tables_dir).arrival_records)


def monthly_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each monthly file's values from those of all earlier files, per column."""
    return drift.monthly_drift(_w(spark, tables_dir).arrival_records)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count, non-null and distinct counts per column of the five input tables."""
    w = _w(spark, tables_dir)
    return quality.input_profiles(
        {
            "arrival_records": w.arrival_records,
            "label_lines": w.label_lines,
            "airport_codes": w.airport_codes,
            "city_demographics": w.city_demographics,
            "city_temperatures": w.city_temperatures,
        }
    )


def validate_arrival_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flags records the warehouse cannot place; writes them apart from the clean records.

    Writes `<out>/dataset=quarantine` (with reasons) and `<out>/dataset=clean`, one after the other: a single
    write into both would first sort all records that a task reads.
    """
    w = _w(spark, tables_dir)
    flagged = records.validation_reasons(w.arrival_records, w.ports, w.countries, w.state_codes)
    path = _out(spark, output_dir, "validated-arrivals")
    for dataset, chosen in (("clean", F.size("reasons") == 0), ("quarantine", F.size("reasons") > 0)):
        write_parquet(flagged.where(chosen), f"{path}/dataset={dataset}", mode="overwrite")
    return read_parquet(spark, f"{path}/dataset=quarantine", flagged.schema).select("cicid", "i94yr", "i94mon", "reasons")


def unmatched_port_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports used by records but missing from the staged port list, with record counts."""
    w = _w(spark, tables_dir)
    return records.unmatched_port_codes(w.arrival_records, w.ports, codes.listed_port_codes(w.label_lines))


def unmatched_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes used by records but missing from the staged country list."""
    w = _w(spark, tables_dir)
    return records.unmatched_country_codes(
        w.arrival_records, w.countries, codes.listed_country_codes(w.label_lines)
    )


# --- analyses on the star schema ------------------------------------------------------------


def top_entry_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ports of entry with the most distinct travellers."""
    w = _w(spark, tables_dir)
    return analyses.top_entry_cities(w.immigrations, w.ports)


def top_origin_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries of citizenship with the most distinct travellers."""
    return analyses.top_origin_countries(_w(spark, tables_dir).immigrants)


def top_occupations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten declared occupations with the most distinct travellers."""
    return analyses.top_occupations(_w(spark, tables_dir).immigrants)


def arrivals_vs_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distinct travellers per port city beside its usual temperature that month."""
    w = _w(spark, tables_dir)
    return analyses.arrivals_vs_temperature(w.immigrations, w.temperature)


def monthly_arrivals_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct travellers and fact rows per year, month and state."""
    return analyses.monthly_arrivals_by_state(_w(spark, tables_dir).immigrations)


def arrivals_by_visa_and_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct travellers per visa category and travel mode, with their share."""
    return analyses.arrivals_by_visa_and_mode(_w(spark, tables_dir).immigrants)


def origin_destination_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct travellers from each country of citizenship to each state of entry."""
    w = _w(spark, tables_dir)
    return analyses.origin_destination_matrix(w.immigrations, w.immigrants)


def visa_type_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of travellers per class of admission."""
    return analyses.visa_type_mix_by_country(_w(spark, tables_dir).immigrants)


def arrivals_per_capita_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct travellers per port city and per thousand residents."""
    w = _w(spark, tables_dir)
    return analyses.arrivals_per_capita_by_city(w.immigrations, w.cities)


def arrivals_vs_foreign_born_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travellers per 100,000 residents beside the foreign-born share, per state."""
    w = _w(spark, tables_dir)
    return analyses.arrivals_vs_foreign_born_by_state(w.immigrations, w.states)


def port_airport_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each port's several airports multiply its fact rows."""
    w = _w(spark, tables_dir)
    return analyses.port_airport_fanout(w.staged_airports, w.immigrations)


def rank_ports_within_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports ranked by distinct travellers within their state."""
    return analyses.rank_ports_within_state(_w(spark, tables_dir).immigrations)


def cumulative_arrivals_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date distinct travellers per state, month by month."""
    return analyses.cumulative_arrivals_by_state(_w(spark, tables_dir).immigrations)


def daily_arrivals_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct travellers per arrival day with a trailing seven-day mean."""
    w = _w(spark, tables_dir)
    return analyses.daily_arrivals_trend(w.immigrations, w.time)


# --- arrival records ------------------------------------------------------------------------


def sas_arrival_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's SAS arrival day number with its calendar date."""
    return records.sas_arrival_dates(_w(spark, tables_dir).arrival_records)


def stay_length_by_visa_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay lengths per class of admission from arrival and departure dates."""
    return records.stay_length_by_visa_type(_w(spark, tables_dir).arrival_records)


def filing_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per file month by days between arrival and filing."""
    return records.filing_lag_histogram(_w(spark, tables_dir).arrival_records)


def normalize_state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per listed state code, everything unlisted counted as 99."""
    w = _w(spark, tables_dir)
    return records.normalize_state_codes(w.arrival_records, w.state_codes)


def distinct_codes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ports, countries and states per monthly file."""
    return records.distinct_codes_per_month(_w(spark, tables_dir).arrival_records)


def visa_types_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classes of admission seen under each visa category."""
    return records.visa_types_by_category(_w(spark, tables_dir).arrival_records)


def weekday_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct travellers per port and weekday of arrival."""
    return records.weekday_arrival_profile(_w(spark, tables_dir).arrival_records)


def late_filed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file, the records that arrived before the file's month."""
    return records.late_filed_records(_w(spark, tables_dir).arrival_records)


def dedupe_arrival_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One current version per record, written partitioned by file year and month."""
    df = records.dedupe_arrival_records(_w(spark, tables_dir).arrival_records)
    path = _out(spark, output_dir, "current-arrivals")
    return _write_back(df, path, schemas.ARRIVAL_RECORDS, partition_by=("i94yr", "i94mon"))


def port_month_over_month(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Month-over-month change in distinct travellers per port."""
    return records.port_month_over_month(_w(spark, tables_dir).arrival_records, year)


def approx_distinct_travellers_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct travellers per port (HyperLogLog++)."""
    return records.approx_distinct_travellers_by_port(_w(spark, tables_dir).arrival_records)


def approx_age_quantiles_by_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of age per visa category."""
    return records.approx_age_quantiles_by_visa(_w(spark, tables_dir).arrival_records)


def approx_frequent_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes holding at least one per cent of the records."""
    return records.frequent_countries(_w(spark, tables_dir).arrival_records)


def sample_arrivals_by_visa(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """About a thousand records per visa category, sampled with a fixed seed."""
    return records.sample_by_visa(_w(spark, tables_dir).arrival_records, seed=seed)


# --- climate --------------------------------------------------------------------------------------


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly temperature anomaly per port city against its 1951-1980 mean."""
    return climate.temperature_anomalies(_w(spark, tables_dir).temperature)


def temperature_trend_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming trend per port city in degrees per decade."""
    return climate.temperature_trend_per_city(_w(spark, tables_dir).temperature)


def temperature_break_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between shifts of each port city's yearly temperature level."""
    return climate.temperature_break_points(_w(spark, tables_dir).temperature)


def station_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each temperature station's coordinate text as signed decimal degrees."""
    return climate.station_coordinates(_w(spark, tables_dir).city_temperatures)


def airport_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's coordinate text as numeric longitude and latitude."""
    return climate.airport_coordinates(_w(spark, tables_dir).airport_codes)


def nearest_station_to_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest US temperature station to each staged airport."""
    shared_root(spark)
    w = _w(spark, tables_dir)
    return climate.nearest_station_to_airport(w.staged_airports, climate.us_stations(w.city_temperatures))


# --- streams ----------------------------------------------------------------------------------------


def stream_upsert_arrivals(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Streams the arrival files of ``tables_dir`` into a current-records table and returns it.

    Runs until every available file is processed; run again on the same
    ``output_dir`` to pick up new files from the saved progress.
    """
    from .streaming import arrival_stream, read_merged, upsert_current_records

    root = _out(spark, output_dir, "current-records-stream")
    stream = arrival_stream(spark, tables_dir, "arrival_records*.parquet", files_per_batch)
    upsert_current_records(stream, f"{root}/table", f"{root}/progress").awaitTermination()
    return read_merged(spark, f"{root}/table", schemas.ARRIVAL_RECORDS)


def stream_port_daily_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Streams the arrival files into distinct travellers per port and day, and returns the table."""
    from .streaming import arrival_stream, port_daily_travellers, read_port_daily_counts

    root = _out(spark, output_dir, "port-daily-stream")
    stream = arrival_stream(spark, tables_dir, "arrival_records*.parquet", files_per_batch)
    port_daily_travellers(stream, f"{root}/table", f"{root}/progress").awaitTermination()
    return read_port_daily_counts(spark, f"{root}/table")


# --- forecasts, segments, predictions and name matching ------------------------------------------


def forecast_monthly_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's distinct travellers per port from the trend of all its months."""
    from .plans import models

    return models.forecast_monthly_arrivals(_w(spark, tables_dir).arrival_records)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last month of each port forecast from its earlier months, beside the actual count."""
    from .plans import models

    return models.forecast_backtest(_w(spark, tables_dir).arrival_records)


def cluster_ports_by_origin_mix(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Segments of ports by the mix of their travellers' countries and visa categories."""
    from .plans import models

    shared_root(spark)
    return models.cluster_ports_by_origin_mix(_w(spark, tables_dir).arrival_records, k)


def predict_visa_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visa category predicted for held-out records by a model trained on the rest."""
    from .plans import models

    shared_root(spark)
    return models.predict_visa_category(_w(spark, tables_dir).arrival_records)


def fuzzy_place_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport municipalities and temperature cities matched to port cities despite spelling."""
    from .plans import matching

    w = _w(spark, tables_dir)
    return matching.match_places(matching.place_names(w.airport_codes, w.city_temperatures), w.ports)
