"""Physical plans: no Python evaluation, broadcast lookups, pushed filters, pruned columns."""

from arrivals_warehouse import jobs
from arrivals_warehouse.plans.model import Warehouse


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_broadcast_lookups_without_python(spark, data_root):
    w = Warehouse.from_tables(spark, f"{data_root}/sf0.001")
    p = plan(w.immigrations)
    assert "BroadcastHashJoin" in p
    assert "Python" not in p and "ArrowEval" not in p
    assert "SortMergeJoin" not in p


def test_immigrants_decode_by_broadcast(spark, data_root):
    w = Warehouse.from_tables(spark, f"{data_root}/sf0.001")
    p = plan(w.immigrants)
    assert p.count("BroadcastHashJoin") == 3


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.stay_length_by_visa_type(spark, f"{data_root}/sf0.001")
    p = plan(df)
    assert "ReadSchema: struct<arrdate:double,depdate:double,visatype:string>" in p


def test_temperature_filter_is_pushed_to_the_scan(spark, data_root):
    w = Warehouse.from_tables(spark, f"{data_root}/sf0.001")
    p = plan(w.staged_temperature)
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,United States)" in p


def test_no_python_in_the_analyses(spark, data_root):
    t = f"{data_root}/sf0.001"
    for job in [
        jobs.top_entry_cities,
        jobs.arrivals_vs_temperature,
        jobs.weekday_arrival_profile,
        jobs.late_filed_records,
        jobs.daily_arrivals_trend,
        jobs.rank_ports_within_state,
    ]:
        p = plan(job(spark, t))
        assert "Python" not in p, job.__name__


def shuffle_keys(p):
    import re

    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)


def test_skewed_distinct_counts_shuffle_on_key_and_id(spark, data_root):
    p = plan(jobs.top_entry_cities(spark, f"{data_root}/sf0.001"))
    keys = shuffle_keys(p)
    # The distinct count first shuffles on (port, state, id), so a hot port is spread
    # over many tasks; the fact's own duplicate removal is dropped as redundant.
    assert any("city_code#" in k and "id#" in k for k in keys)
    assert not any("airport_id#" in k for k in keys)


def test_published_fact_reads_prune_partitions(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from arrivals_warehouse.plans import warehouse

    w = Warehouse.from_tables(spark, f"{data_root}/sf0.001")
    warehouse.write_published(w.immigrations, str(tmp_path), "immigrations")
    fact = warehouse.read_published(spark, str(tmp_path), "immigrations")
    p = plan(fact.where((F.col("year") == 2016) & (F.col("month") == 7)).groupBy("state_code").count())
    assert "PartitionFilters: [isnotnull(year" in p and "(month#" in p
