"""Run a monthly load from the command line (or with spark-submit).

    python -m keyfold load --batches PATH --target PATH --period 2025-01 \\
        [--layout parquet|by-month|csv] [--on-match overwrite|keep] [--load-ts ISO-INSTANT]

``--batches`` is a Parquet dataset of every delivery (with ``batch_month``).  Prints the
load report as one JSON line.  A period with no delivered rows is reported as missing
and leaves the target untouched.
"""

from __future__ import annotations

import argparse
import json
import sys
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from keyfold.plans.loads import load_period, load_period_by_month
from keyfold.plans.targets import CsvTarget, ParquetTarget, PeriodTarget


def _instant(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="keyfold")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("load", help="fold one period's batch into the target")
    load.add_argument("--batches", required=True)
    load.add_argument("--target", required=True)
    load.add_argument("--period", required=True, help="yyyy-MM")
    load.add_argument("--layout", choices=["parquet", "by-month", "csv"], default="parquet")
    load.add_argument("--on-match", choices=["overwrite", "keep"], default="overwrite")
    load.add_argument("--load-ts", type=_instant, default=None, help="ISO instant; default now")
    args = parser.parse_args(argv)

    spark = spark or SparkSession.builder.appName("keyfold-load").getOrCreate()
    batches = spark.read.parquet(args.batches)
    load_ts = args.load_ts or datetime.now(timezone.utc)
    if args.layout == "by-month":
        report = load_period_by_month(batches, args.period, PeriodTarget(args.target), load_ts)
    elif args.layout == "csv":
        report = load_period(
            batches, args.period, CsvTarget(args.target), None, args.on_match, stamp="none", add_key_hash=True
        )
    else:
        report = load_period(batches, args.period, ParquetTarget(args.target), load_ts, args.on_match)
    result = asdict(report)
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
