"""Run one job from the command line and write its result.

    spark-submit --py-files ledgerloom.zip ledgerloom/__main__.py fact_full_build /data/credit /out/fact --format orc
    python -m ledgerloom latest_decision /data/credit /out/latest_decision

The job is looked up by name in the job modules; its input folder holds the
tables as ``<name>.parquet``.  The result is written to the output path
(Parquet by default).  Settings such as ``spark.checkpoint.dir`` come from the
submitting environment.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from ledgerloom.session import UTC_SETTINGS, build_session, use_utc

JOB_MODULES = ("snapshots", "loads", "quality", "reports", "streams", "landed", "links", "scoring")


def find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"ledgerloom.jobs.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("input_folder")
    parser.add_argument("output_path")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master) if args.master else build_session_from_submit()
    job(spark, args.input_folder).write.mode("errorifexists").format(args.format).save(args.output_path)
    return 0


def build_session_from_submit():
    """The session configured by spark-submit (master and settings come from the launcher)."""
    builder = SparkSession.builder.appName("ledgerloom")
    for k, v in UTC_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


if __name__ == "__main__":
    sys.exit(main())
