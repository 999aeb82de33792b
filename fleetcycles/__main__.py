"""Command line for the batch job, for use with spark-submit.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        -m fleetcycles etl --deployments 's3a://feeds/deployments_*.csv' \\
        --pickups 's3a://feeds/pickups_*.csv' --rides 's3a://feeds/rides_*.csv' \\
        --out s3a://warehouse/fleet

Reads the delivered daily CSV files of the three feeds, publishes rejects,
cycles and rides as one run under ``--out`` and prints the run folder.  Records
that don't fit their file's header are stored under ``misfits`` there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans.etl import run_cycle_etl
from .sources.feeds import FEEDS
from .sources.intake import fitting, take_in


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="fleetcycles")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="run the batch job over delivered CSV files")
    for feed in ("deployments", "pickups", "rides"):
        etl.add_argument(f"--{feed}", required=True, help=f"file, folder or glob of {feed} CSV files")
    etl.add_argument("--out", required=True, help="output root; each run is published under it")
    etl.add_argument("--sep", default=",", help="value separator of the CSV files")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("fleetcycles-etl").getOrCreate()
    loaded = take_in(spark, {f: getattr(args, f) for f in FEEDS}, f"{args.out.rstrip('/')}/misfits", args.sep)
    raw = {f: fitting(rows) for f, rows in loaded.items()}
    folder = run_cycle_etl(spark, raw, args.out)
    print(folder)
    return folder


if __name__ == "__main__":
    main()
