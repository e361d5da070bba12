"""Run a standard job over a data folder from the command line.

    python -m powercohort sample_size_report /path/to/tables
    python -m powercohort all_metrics_report /path/to/tables --out /shared/out/all_metrics --format parquet
    python -m powercohort --list

Each job reads ``<folder>/<table>.parquet`` with the defaults documented in
``powercohort.plans.jobs``; results are shown, or written when ``--out`` is given.
On a cluster, ship the package with ``--py-files`` and call ``powercohort.__main__.main``
from the submitted script; set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from powercohort.plans import jobs


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"] and len(params) == 2:
            out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="powercohort", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format for --out (default parquet)")
    parser.add_argument("--rows", type=int, default=50, help="rows to show (default 50)")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = SparkSession.builder.appName(f"powercohort-{args.job}").getOrCreate()
    df = found[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
