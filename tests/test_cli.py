"""The command line: build a warehouse and save one job's result."""

import os

from arrivals_warehouse.__main__ import main


def test_build_then_run_a_job(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    out = str(tmp_path / "wh")
    assert main(["build", "--tables", tables, "--out", out]) == 0
    assert os.path.isdir(os.path.join(out, "immigrations"))
    assert main(["build", "--tables", tables, "--out", out, "--overwrite"]) == 0
    saved = str(tmp_path / "top")
    assert main(["run", "top_entry_cities", "--tables", tables, "--save", saved]) == 0
    rows = spark.read.parquet(saved).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert main(["upsert-month", "--tables", tables, "--out", out, "--year", "2016", "--month", "7"]) == 0
