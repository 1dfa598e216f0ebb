"""Run one job over a folder of stored tables and write its result.

    python -m voltscope detect_anomalies /data/telemetry /data/out/anomalies [--format parquet]
    python -m voltscope --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from voltscope.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="voltscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.folder and args.output) or args.job not in JOBS:
        parser.print_usage(sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"voltscope-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.folder).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
