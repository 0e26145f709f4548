"""Only records filed more than once are compared with each other, and validated ones are written as they are read."""

from pyspark.sql import functions as F

from arrivals_warehouse import jobs
from arrivals_warehouse.operators import profile
from arrivals_warehouse.operators import rows as row_operators
from arrivals_warehouse.operators import split_repeated
from arrivals_warehouse.plans import models, star
from arrivals_warehouse.plans.history import traveller_history
from arrivals_warehouse.plans.records import dedupe_arrival_records
from arrivals_warehouse.schemas import ARRIVAL_RECORDS, RAW_TABLES


def made_up_arrivals(spark, count, filed_twice):
    """Made-up records, the first few of them filed on two days."""
    rows = spark.range(count).withColumn("day", F.lit("20160401"))
    rows = rows.union(spark.range(filed_twice).withColumn("day", F.lit("20160501")))
    given = {"cicid": F.col("id"), "dtadfile": F.col("day"), "gender": F.substring("day", 6, 1), "i94yr": F.lit(2016), "i94mon": F.lit(4)}
    return rows.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ARRIVAL_RECORDS))


def test_rows_with_a_key_of_their_own_are_set_apart(spark):
    rows = spark.range(2000).union(spark.range(9)).withColumn("key", F.when(F.col("id") > 3, F.col("id")))
    single, rest = (part.select("key").collect() for part in split_repeated(rows, "key"))
    assert len(single) + len(rest) == 2009 and len(rest) < 40
    assert len({r.key for r in single}) == len(single) and None not in {r.key for r in single}
    assert {r.key for r in single}.isdisjoint({r.key for r in rest})


def test_tasks_that_count_keys_hold_no_more_of_them_in_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(row_operators, "ROWS_PER_TASK", 100)
    single, _ = split_repeated(spark.range(2000), "id")
    assert "21), REPARTITION_BY_NUM" in single._jdf.queryExecution().executedPlan().toString()


def test_tasks_that_remove_fact_duplicates_hold_no_more_rows_in_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(row_operators, "ROWS_PER_TASK", 100)
    arrivals = made_up_arrivals(spark, 450, 0).withColumns({"i94port": F.lit("NYC"), "i94addr": F.lit("NY")})
    airports = spark.createDataFrame([("KJFK", "NYC", "NY")], "airport_id string, city_code string, state_code string")
    fact = star.fact_one_airport_per_port(arrivals, airports)
    assert fact.count() == 450 and "5), REPARTITION_BY_NUM" in fact._jdf.queryExecution().executedPlan().toString()


def test_tasks_that_sort_versions_hold_no_more_of_them_in_a_larger_table(spark, monkeypatch):
    arrivals = made_up_arrivals(spark, 450, 200).union(made_up_arrivals(spark, 50, 50).withColumn("cicid", F.lit(None).cast("double")))
    few = dedupe_arrival_records(arrivals)
    monkeypatch.setattr(row_operators, "ROWS_PER_TASK", 100)
    many = dedupe_arrival_records(arrivals)
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect())) and many.count() == 451
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cicid" in plan and "__stretch" in plan and all("REPARTITION_BY_NUM" in line for line in plan.splitlines() if "hashpartitioning(cicid" in line)


def test_tasks_that_split_training_records_hold_no_more_of_them_in_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(row_operators, "ROWS_PER_TASK", 50)
    arrivals = made_up_arrivals(spark, 400, 0).coalesce(1).withColumn("i94visa", F.col("cicid") % 3 + 1)
    predicted = models.predict_visa_category(arrivals, max_iter=1)
    assert predicted.rdd.getNumPartitions() == 9 and 0 < predicted.count() < 200


def test_facts_meet_their_versions_without_another_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(row_operators, "ROWS_PER_TASK", 10)
    made_up_arrivals(spark, 20, 3).write.parquet(f"{tmp_path}/arrival_records.parquet")
    for name in RAW_TABLES.keys() - {"arrival_records"}:
        spark.createDataFrame([], RAW_TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    plan = jobs.facts_as_known(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    own = [line for line in plan.splitlines() if "hashpartitioning(id#" in line or "hashpartitioning(immigrant_id#" in line]
    assert own and all("REPARTITION_BY_NUM" in line for line in own)


def test_tasks_that_count_values_hold_no_more_of_them_in_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(profile, "FEW_VALUES", 50)
    monkeypatch.setattr(profile, "ROWS_PER_TASK", 100)
    table = spark.range(1000).select("id", (F.col("id") % 7).cast("double").alias("weekday"), F.lit(None).cast("string").alias("none"))
    found = profile.table_profile(table, "days")
    assert {(r.column, r.rows, r.non_null, r.distinct) for r in found.collect()} == {("id", 1000, 1000, 1000), ("weekday", 1000, 1000, 7), ("none", 1000, 0, 0)}
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_few_single_rows_are_compared_where_many_keys_are_repeated(spark):
    rows = spark.range(600_000).union(spark.range(300_000))
    _, rest = split_repeated(rows, "id")
    assert 600_000 <= rest.count() < 600_500


def test_current_records_and_versions_with_few_repeats(spark):
    arrivals = made_up_arrivals(spark, 300, 5)
    current = {r.cicid: r.dtadfile for r in dedupe_arrival_records(arrivals).collect()}
    assert current == {float(k): "20160501" if k < 5 else "20160401" for k in range(300)}
    versions = sorted((r.immigrant_id, r.version, r.is_current) for r in traveller_history(arrivals).collect())
    assert versions == sorted([(k, 1, k >= 5) for k in range(300)] + [(k, 2, True) for k in range(5)])


def test_validated_records_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    made_up_arrivals(spark, 20, 0).write.parquet(f"{tmp_path}/in/arrival_records.parquet")
    for name in RAW_TABLES.keys() - {"arrival_records"}:
        spark.createDataFrame([], RAW_TABLES[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
    written, write = {}, jobs.write_parquet

    def noted(frame, path, mode):
        written[path.rsplit("/", 1)[-1]] = frame._jdf.queryExecution().executedPlan().toString()
        return write(frame, path, mode=mode)

    monkeypatch.setattr(jobs, "write_parquet", noted)
    assert jobs.validate_arrival_records(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 20
    assert set(written) == {"dataset=clean", "dataset=quarantine"}
    assert not any("Sort [" in plan for plan in written.values())
