"""Run one job from the command line.

    python -m tidemark replica.current_visits /path/to/tables --show 20
    python -m tidemark drift.verify_load /path/to/tables --out /shared/reports/verify --format parquet

JOB is ``<module>.<function>`` of :mod:`tidemark.jobs`; the result is shown, or written with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from tidemark.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a tidemark job over a folder of tables.")
    parser.add_argument("job", help="module.function of tidemark.jobs, e.g. replica.current_visits")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidemark.jobs.{module_name}"), func_name)
    if args.master and args.master.startswith("local[") and args.master.endswith("]"):
        spark = local_session(args.master[len("local["):-1])
    elif args.master:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.master(args.master).appName(f"tidemark {args.job}").getOrCreate()
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
