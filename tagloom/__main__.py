"""Run one job from the command line.

    python -m tagloom JOB DATA_DIR [--as-of YYYY-MM-DD] [--out PATH] [--show N]
    python -m tagloom --list

With ``--out`` the result is written as Parquet to a new folder PATH (never
over an existing one); otherwise the first N rows are shown.  Session
settings (master, ``spark.checkpoint.dir``, ``tagloom.store.dir``) come from
``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def main(argv: list[str] | None = None) -> int:
    from tagloom.plans.registry import jobs

    parser = argparse.ArgumentParser(prog="python -m tagloom", description="Run one tagloom job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--as-of", dest="as_of", help="as-of date for date-dependent tags")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list:
        for name, fn in known.items():
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {summary[0] if summary else ''}")
        return 0
    if args.job not in known or not args.data_dir:
        parser.error("give a job name from --list and a data folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tagloom-{args.job}").getOrCreate()
    fn = known[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
