"""Command line: run the scheduled jobs, or write any report to a Parquet dataset.

    python -m fleetpulse daily   --lake s3a://lake --warehouse s3a://wh --first 2024-01-15
    python -m fleetpulse monthly --lake s3a://lake --warehouse s3a://wh --first 2024-01
    python -m fleetpulse report daily_scores_range --data /data/telemetry --out /data/out/scores

On a cluster, ship the package with ``spark-submit --py-files`` and run this file.

``--last`` turns a job into a backfill over a run of periods. ``--run-date`` instead derives the
period a scheduled run reports on (the day before, or that day's month).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from fleetpulse import entrypoints
from fleetpulse.functions.periods import as_date, month_start, previous_day, reporting_month
from fleetpulse.plans.jobs import run_daily, run_monthly
from fleetpulse.session import configure
from fleetpulse.sinks.warehouse import Warehouse
from fleetpulse.sources.lake import Lake


def _reports() -> dict:
    out = {}
    for name, fn in vars(entrypoints).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != entrypoints.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    for name in ("score_engine", "score_transmission", "score_brake", "score_adas", "score_electrical", "score_other"):
        out[name] = getattr(entrypoints, name)
    return out


def _period(args, monthly: bool) -> tuple[dt.date, dt.date | None]:
    if args.run_date:
        p = reporting_month(args.run_date) if monthly else previous_day(args.run_date)
        return p, None
    if not args.first:
        raise SystemExit("give --first (and optionally --last) or --run-date")
    conv = month_start if monthly else as_date
    return conv(args.first), conv(args.last) if args.last else None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "monthly"):
        job = sub.add_parser(name, help=f"run the {name} job")
        job.add_argument("--lake", required=True)
        job.add_argument("--layout", default="folders", choices=["folders", "landed"])
        job.add_argument("--warehouse", required=True)
        job.add_argument("--first")
        job.add_argument("--last")
        job.add_argument("--run-date")
        job.add_argument("--validate-sizes", action="store_true")
    rep = sub.add_parser("report", help="write one report to Parquet")
    rep.add_argument("name", choices=sorted(_reports()))
    rep.add_argument("--data", required=True)
    rep.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"fleetpulse-{args.command}").getOrCreate())
    if args.command == "report":
        _reports()[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
        return
    lake = Lake(spark, args.lake, layout=args.layout)
    warehouse = Warehouse(spark, args.warehouse)
    first, last = _period(args, monthly=args.command == "monthly")
    run = run_monthly if args.command == "monthly" else run_daily
    result = run(spark, lake, warehouse, first, last, validate_sizes=args.validate_sizes)
    print(
        f"{args.command} {result.first}..{result.last}: upserted {result.upserted.rows} rows, "
        f"rejected {result.upserted.rejected}, periods {[str(p) for p in result.upserted.partitions]}"
    )


if __name__ == "__main__":
    main()
