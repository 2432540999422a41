"""Run one job from the command line and store its result as Parquet.

    python -m jamwatch segment_jobs.segment_warnings /data/landed /data/out/warnings

The job is named as ``<module>.<function>`` inside ``jamwatch.plans``; it reads
the landed tables under the base folder and its result is written to the
output folder.  Cluster settings (master, ``spark.checkpoint.dir``, ...) come
from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named job and write its result."""
    parser = argparse.ArgumentParser(prog="jamwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function> in jamwatch.plans, e.g. segment_jobs.segment_warnings")
    parser.add_argument("base", help="folder holding the landed <table>.parquet tables")
    parser.add_argument("out", help="folder the result is written to (overwritten)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"jamwatch.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"jamwatch {args.job}").getOrCreate()
    job(spark, args.base).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
