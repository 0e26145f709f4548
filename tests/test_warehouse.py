"""Whole runs: build, rerun, resume after a partial write, monthly upsert, CSV export, SQL views."""

import os

import pytest
from pyspark.sql import functions as F

from arrivals_warehouse import jobs, schemas
from arrivals_warehouse.plans import warehouse
from arrivals_warehouse.plans.model import Warehouse

from compare import as_bag


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def bag(df):
    return as_bag([tuple(r) for r in df.collect()])


def test_build_publishes_layout_and_refuses_to_overwrite(spark, tables, tmp_path):
    root = str(tmp_path / "wh")
    counts = {r.table: r.rows for r in jobs.build_warehouse(spark, tables, root).collect()}
    w = Warehouse.from_tables(spark, tables)
    for table, df in w.published().items():
        assert counts[table] == df.count()
    assert os.path.isdir(f"{root}/immigrations")
    assert any(p.startswith("year=") for p in os.listdir(f"{root}/time"))
    assert any(p.startswith("state_code=") for p in os.listdir(f"{root}/cities"))
    assert os.path.isdir(f"{root}/staging/arrivals")
    back = warehouse.read_published(spark, root, "immigrations")
    assert back.columns == schemas.IMMIGRATIONS.fieldNames()
    assert spark.read.parquet(f"{root}/reports/*").count() == 5
    lone = str(tmp_path / "lone")
    warehouse.write_published(w.states, lone, "states")
    with pytest.raises(FileExistsError, match="states"):
        jobs.build_warehouse(spark, tables, lone)
    assert os.listdir(lone) == ["states"]


def test_resume_replaces_partial_outputs(spark, tables, tmp_path):
    clean = str(tmp_path / "clean")
    jobs.build_warehouse(spark, tables, clean)
    broken = str(tmp_path / "broken")
    w = Warehouse.from_tables(spark, tables)
    # A stopped run: half the fact written, a stale extra partition, no other tables.
    w.immigrations.where(F.col("month") <= 6).write.partitionBy("year", "month", "state_code").parquet(f"{broken}/immigrations")
    spark.createDataFrame([(1, 2099, 1, "ZZ")], "id bigint, year int, month int, state_code string").write.mode(
        "append"
    ).partitionBy("year", "month", "state_code").parquet(f"{broken}/immigrations")
    counts = jobs.resume_warehouse_build(spark, tables, broken)
    assert bag(counts) == bag(jobs.build_warehouse(spark, tables, clean, mode="overwrite"))
    for table in schemas.PUBLISHED:
        assert bag(warehouse.read_published(spark, broken, table)) == bag(warehouse.read_published(spark, clean, table))


def test_failed_check_stops_the_run(spark, tables, tmp_path):
    w = Warehouse.from_tables(spark, tables)
    empty = w.arrival_records.limit(0)
    broken = Warehouse(spark, empty, w.label_lines, w.airport_codes, w.city_demographics, w.city_temperatures)
    with pytest.raises(warehouse.CheckFailed):
        warehouse.build_warehouse(broken, str(tmp_path / "wh"))
    assert spark.read.parquet(str(tmp_path / "wh" / "reports" / "*")).count() == 5


@pytest.mark.parametrize("overwrite", ["static", "dynamic"])
def test_upsert_month_replaces_only_that_month(spark, tables, tmp_path, overwrite):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", overwrite)
    root = str(tmp_path / "wh")
    w = Warehouse.from_tables(spark, tables)
    warehouse.write_published(w.immigrations.where(F.col("month") != 7), root, "immigrations")
    # A stale row in a state folder that the recomputed month no longer fills.
    stale = spark.createDataFrame([(1, 2016, 7, 1, "X", "ZZ", 1.0, "X", None, 1)], schemas.IMMIGRATIONS)
    stale.write.mode("append").partitionBy("year", "month", "state_code").parquet(f"{root}/immigrations")
    first = bag(warehouse.upsert_fact_month(w, root, 2016, 7))
    second = warehouse.upsert_fact_month(w, root, 2016, 7)
    assert first == bag(second) == bag(w.immigrations.where("year = 2016 AND month = 7"))
    assert bag(warehouse.read_published(spark, root, "immigrations")) == bag(w.immigrations)
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_incremental_time_in_any_order_and_repeated(spark, tables, tmp_path):
    w = Warehouse.from_tables(spark, tables)
    path = str(tmp_path / "time")
    arrivals = w.staged_arrivals
    for month in [5, 2, 5, 12, 1, 3, 4, 6, 7, 8, 9, 10, 11, 2]:
        warehouse.extend_dim_time(arrivals.where(F.col("i94mon") == month), path)
    got = warehouse.read_parquet(spark, path, schemas.TIME)
    assert bag(got) == bag(w.time)
    assert got.where("arrival_date IS NULL").count() <= 1


def test_csv_export_round_trips_text(spark, tables, tmp_path):
    w = Warehouse.from_tables(spark, tables)
    counts = {r.table: r.rows for r in jobs.export_staging_csv(spark, tables, str(tmp_path)).collect()}
    for name, df in w.staged().items():
        back = warehouse.read_staged_csv(spark, str(tmp_path / "csv" / name), schemas.STAGED[name])
        assert counts[f"stage_{name}"] == df.count()
        assert bag(back) == bag(df), name


def test_csv_keeps_quotes_commas_and_spaces(spark, tmp_path):
    df = spark.createDataFrame(
        [("A", "O''CEDAR, EAST ", "x"), ("B", 'say "hi"', None), ("C", "", "  ")], "code string, city string, state_code string"
    )
    path = str(tmp_path / "t")
    warehouse.write_csv(df, path)
    assert bag(warehouse.read_staged_csv(spark, path, schemas.STAGE_PORTS)) == bag(df)


def test_views_and_sql_functions(spark, tables, tmp_path):
    out = {r.view: (r.columns, r.rows) for r in jobs.publish_warehouse_views(spark, tables, str(tmp_path)).collect()}
    assert set(out) == set(schemas.PUBLISHED)
    assert out["immigrations"][0] == 10
    n = spark.sql("SELECT count(*) FROM immigrations JOIN time USING (arrival_date)").first()[0]
    assert n > 0
    assert spark.sql("SELECT sas_date(20545.0)").first()[0].isoformat() == "2016-04-01"


def test_one_airport_per_port_build_enforces_unique_ids(spark, tables, tmp_path):
    w = Warehouse.from_tables(spark, tables)
    counts, report = warehouse.build_warehouse(w, str(tmp_path / "wh"), one_airport_per_port=True)
    checks = {(r.table, r.check): r.passed for r in report.collect()}
    assert checks[("immigrations", "id_unique")]
    fact = warehouse.read_published(spark, str(tmp_path / "wh"), "immigrations")
    assert fact.count() == fact.select("id").distinct().count()


def test_audit_and_views_leave_a_published_warehouse_as_it_is(spark, tables, tmp_path):
    root = str(tmp_path / "wh")
    jobs.build_warehouse(spark, tables, root)
    written = {f: os.path.getmtime(os.path.join(d, f)) for t in schemas.PUBLISHED for d, _, files in os.walk(f"{root}/{t}") for f in files}
    first = jobs.audit_published_warehouse(spark, tables, root)
    jobs.publish_warehouse_views(spark, tables, root)
    assert bag(first) == bag(jobs.audit_published_warehouse(spark, tables, root)) and first.count() == 10
    orphans = {r.check: r.observed for r in first.where("check LIKE 'orphan%'").collect()}
    missing = spark.sql("SELECT count(*) FROM immigrations WHERE city_code NOT IN (SELECT city_code FROM cities)").first()[0]
    assert orphans["orphan_city_code"] == missing and orphans["orphan_airport_id"] == 0
    assert written == {f: os.path.getmtime(os.path.join(d, f)) for t in schemas.PUBLISHED for d, _, files in os.walk(f"{root}/{t}") for f in files}


def test_a_missing_header_is_named_before_anything_is_written(spark, tables, tmp_path):
    for name, sep in (("airport_codes", ","), ("city_demographics", ";"), ("city_temperatures", ",")):
        spark.read.parquet(f"{tables}/{name}.parquet").write.csv(str(tmp_path / name), header=True, sep=sep)
    spark.read.parquet(f"{tables}/label_lines.parquet").coalesce(1).select("line").write.text(str(tmp_path / "labels"))
    files = [str(tmp_path / n) for n in ("labels", "airport_codes", "city_demographics", "city_temperatures")]
    with pytest.raises(ValueError, match="no column .*'Total Population'"):
        jobs.build_from_files(spark, f"{tables}/arrival_records.parquet", *files, output_dir=str(tmp_path / "wh"))
    assert not (tmp_path / "wh").exists()


def test_no_records_give_no_failures(spark, tables, tmp_path):
    for name in ("label_lines", "airport_codes", "city_demographics", "city_temperatures"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{tables}/arrival_records.parquet").where("false").write.parquet(f"{tmp_path}/arrival_records.parquet")
    assert jobs.validate_arrival_records(spark, str(tmp_path)).count() == 0


def test_overlapping_writes_of_two_sessions_restore_both_settings(spark):
    from arrivals_warehouse.sources.sinks import COALESCE_SETTING, _uncoalesced

    other = spark.newSession()
    other.conf.set(COALESCE_SETTING, "true")
    before = spark.conf.get(COALESCE_SETTING, None)
    first, second = _uncoalesced(spark), _uncoalesced(other)
    first.__enter__()
    second.__enter__()
    assert spark.conf.get(COALESCE_SETTING) == other.conf.get(COALESCE_SETTING) == "false"
    first.__exit__(None, None, None)
    second.__exit__(None, None, None)
    assert (spark.conf.get(COALESCE_SETTING, None), other.conf.get(COALESCE_SETTING)) == (before, "true")
