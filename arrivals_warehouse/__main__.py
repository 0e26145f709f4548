"""Command line for the warehouse jobs.

    python -m arrivals_warehouse build --tables /data/arrivals --out /warehouse/2016
    python -m arrivals_warehouse run top_entry_cities --tables /data/arrivals --show 10
    python -m arrivals_warehouse upsert-month --tables /data/arrivals --out /warehouse/2016 --year 2016 --month 7

The session is taken from the environment (for a cluster, launch through
spark-submit with the package on the Python path and call ``main()``), so the
master, memory and shared checkpoint folder come from the launcher's settings.
`run` writes a job's result as Parquet with `--save` or prints it with `--show`.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from . import jobs
from .plans import warehouse
from .plans.model import Warehouse


def _job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
        and "tables_dir" in f.__code__.co_varnames
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="arrivals_warehouse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    build = sub.add_parser("build", help="stage, publish and check the warehouse")
    build.add_argument("--tables", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--overwrite", action="store_true", help="replace published tables (also resumes a stopped run)")

    files = sub.add_parser("build-files", help="the same build from the files as delivered")
    for name in ("arrivals", "labels", "airports", "demographics", "temperatures", "out"):
        files.add_argument(f"--{name}", required=True)
    files.add_argument("--overwrite", action="store_true")

    upsert = sub.add_parser("upsert-month", help="replace one month of the published fact")
    upsert.add_argument("--tables", required=True)
    upsert.add_argument("--out", required=True)
    upsert.add_argument("--year", type=int, required=True)
    upsert.add_argument("--month", type=int, required=True)

    run = sub.add_parser("run", help="run one job by name")
    run.add_argument("job", choices=_job_names())
    run.add_argument("--tables", required=True)
    run.add_argument("--save", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="print this many rows when not saving")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"arrivals-warehouse-{args.command}").getOrCreate()
    if args.command == "build":
        w = Warehouse.from_tables(spark, args.tables)
        counts, report = warehouse.build_warehouse(w, args.out, mode="overwrite" if args.overwrite else "errorifexists")
        report.show(truncate=False)
        counts.show(truncate=False)
    elif args.command == "build-files":
        inputs = (args.arrivals, args.labels, args.airports, args.demographics, args.temperatures)
        jobs.build_from_files(spark, *inputs, output_dir=args.out, mode="overwrite" if args.overwrite else "errorifexists").show()
    elif args.command == "upsert-month":
        w = Warehouse.from_tables(spark, args.tables)
        rows = warehouse.upsert_fact_month(w, args.out, args.year, args.month)
        print(f"{rows.count()} fact rows in {args.year}-{args.month:02d}")
    else:
        df = getattr(jobs, args.job)(spark, args.tables)
        if args.save:
            df.write.mode("overwrite").parquet(args.save)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
