"""Command line: run the daily job over a landing folder, or any job over a tables folder.

    python -m voltstack daily --landing /lake/landing --warehouse /lake/warehouse
    python -m voltstack job yoy_growth --tables /lake/tables
    python -m voltstack stream-silver --bronze /lake/bronze --warehouse /lake/warehouse

The Spark session comes from the environment (``spark-submit`` or a local
``getOrCreate``); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from pyspark.sql import SparkSession


def _daily(spark: SparkSession, args) -> int:
    from voltstack.plans import audit, daily
    from voltstack.sources import Warehouse, read_landing

    wh = Warehouse(spark, args.warehouse)
    as_of = args.as_of or f"{datetime.now():%Y-%m-%d %H:%M:%S}"
    row = daily.daily_run(wh, read_landing(spark, args.landing), as_of, args.batch_id)
    row.show(truncate=False)
    print(audit.status_message(row).first().message)
    return 0 if row.first().overall_status == "PASS" else 2


def _job(spark: SparkSession, args) -> int:
    from voltstack.plans import jobs

    fn = getattr(jobs, args.name, None)
    if fn is None or args.name.startswith("_") or not callable(fn):
        print(f"unknown job: {args.name}", file=sys.stderr)
        return 1
    fn(spark, args.tables).show(args.rows, truncate=False)
    return 0


def _stream_silver(spark: SparkSession, args) -> int:
    from voltstack.sources import Warehouse
    from voltstack.streaming import silver_stream_upsert

    wh = Warehouse(spark, args.warehouse)
    query = silver_stream_upsert(
        spark, args.bronze, wh, args.checkpoint or f"{wh.root}/_checkpoints/silver_stream",
        available_now=not args.continuous,
    )
    query.awaitTermination()
    return 0


def _stream_refresh(spark: SparkSession, args) -> int:
    from voltstack.sources import Warehouse
    from voltstack.streaming import continuous_refresh, landed_files

    wh = Warehouse(spark, args.warehouse)
    checkpoint = args.checkpoint or f"{wh.root}/_checkpoints/refresh"
    continuous_refresh(landed_files(spark, args.landing), wh, checkpoint, every=args.every).awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="voltstack")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="ingest, refresh, measure, reconcile and summarise")
    d.add_argument("--landing", required=True)
    d.add_argument("--warehouse", required=True)
    d.add_argument("--as-of", default=None, help="time of the run (default: now)")
    d.add_argument("--batch-id", default=None)
    j = sub.add_parser("job", help="run one job over a folder of input tables and show its rows")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--rows", type=int, default=50)
    s = sub.add_parser("stream-silver", help="upsert bronze files into silver as a stream")
    s.add_argument("--bronze", required=True)
    s.add_argument("--warehouse", required=True)
    s.add_argument("--checkpoint", default=None)
    s.add_argument("--continuous", action="store_true", help="keep running on a processing-time trigger")
    r = sub.add_parser("stream-refresh", help="load landed files as a stream and keep all layers current")
    r.add_argument("--landing", required=True)
    r.add_argument("--warehouse", required=True)
    r.add_argument("--checkpoint", default=None)
    r.add_argument("--every", default=None, help='keep running, with a trigger such as "10 minutes"')
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"voltstack-{args.command}").getOrCreate()
    handlers = {"daily": _daily, "job": _job, "stream-silver": _stream_silver, "stream-refresh": _stream_refresh}
    return handlers[args.command](spark, args)


if __name__ == "__main__":
    sys.exit(main())
