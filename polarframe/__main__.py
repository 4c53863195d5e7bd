"""Run one job from the command line and store its result.

    python -m polarframe JOB DATA_DIR OUTPUT [--format parquet|csv] [--master local[8]]
    python -m polarframe --list

DATA_DIR holds the stored tables (``<table>.parquet``); OUTPUT receives the
job's result. Jobs that keep intermediate or streaming state write it under
``spark.checkpoint.dir``, which should name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from polarframe.plans import jobs
from polarframe.session import build_session
from polarframe.streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m polarframe", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_dir or not args.output:
        parser.error("give a known JOB, a DATA_DIR and an OUTPUT (see --list)")
    spark = build_session(args.master)
    result = table[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
