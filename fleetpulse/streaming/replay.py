"""Streaming jobs fed from stored tables, to rebuild their results or try them out.

A file stream takes files as they land. Here a table's rows land again in deliveries: each covers a run of
landing times and is filed into the lake's landing-day folders by one parallel Spark job, whereupon the job
under test catches up and stops. So rows arrive in landing order, over as many restarts as deliveries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.periods import ts_literal
from fleetpulse.schemas import DAILY_SCORES, FEATURES, HABITS, LANDED_AT
from fleetpulse.session import shared_scratch
from fleetpulse.sources.lake import Lake, write_landed_folders
from fleetpulse.sources.raw import read_raw
from fleetpulse.streaming import jobs

DELIVERIES = 3
DAILY_TABLES = ["realtime_data", "periodic_data", "engine_status", "sudden_acceleration"]
MONTHLY_TABLES = ["engine_status", "sudden_acceleration", "realtime_data"]
FIRST_DAY, LAST_DAY = dt.date(2024, 1, 1), dt.date(2024, 2, 29)
FIRST_MONTH, LAST_MONTH = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def deliveries(tables: dict[str, DataFrame], lake: Lake, count: int) -> Iterator[None]:
    """File the rows of ``tables`` into ``lake`` in ``count`` steps of equal time, pausing after each."""
    bounds = [t.agg(F.min(LANDED_AT), F.max(LANDED_AT)).first() for t in tables.values()]
    times = [t for b in bounds for t in b if t is not None]
    start = min(times, default=dt.datetime(2024, 1, 1))
    step = (max(times, default=start) - start) / count + dt.timedelta(microseconds=1)
    for k in range(count):
        landed = (F.col(LANDED_AT) >= ts_literal(start + k * step)) & (F.col(LANDED_AT) < ts_literal(start + (k + 1) * step))
        for name, rows in tables.items():
            day = F.to_date(LANDED_AT)
            new = rows.where(landed).withColumn("_day", day).hint("rebalance", "_day").drop("_day")
            write_landed_folders(new, lake.dataset_path(name))
        yield


def replay(spark: SparkSession, data_dir: str, names: list[str], start: Callable[[list[DataFrame], jobs.StreamPaths], object]) -> jobs.StreamPaths:
    """Let the tables ``names`` land again and run the job that ``start`` begins after each delivery."""
    root = shared_scratch(spark, "replay")
    lake, paths = Lake(spark, f"{root}/lake", layout="folders"), jobs.StreamPaths(root)
    for _ in deliveries({n: read_raw(spark, data_dir, n) for n in names}, lake, DELIVERIES):
        started = start([jobs.lake_stream(spark, lake, n) for n in names], paths)
        for query in started if isinstance(started, list) else [started]:
            query.awaitTermination()
    return paths


def stream_sudden_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harsh accelerations per vehicle and local day, kept by a stream."""
    paths = replay(spark, data_dir, ["sudden_acceleration"], lambda s, p: jobs.start_sudden_counts(*s, p))
    return jobs.read_table(spark, paths, "sudden_counts", jobs.SUDDEN_COUNTS)


def stream_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """engine_status rows copied into the warehouse by a stream, partitioned by local date."""
    paths = replay(spark, data_dir, ["engine_status"], lambda s, p: jobs.start_lake_ingest(*s, p))
    return jobs.ingested_engine_status(spark, paths)


def stream_warning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct warning-light events, each emitted once by a stream."""
    paths = replay(spark, data_dir, ["warning_light"], lambda s, p: jobs.start_warning_events(*s, p))
    return jobs.read_table(spark, paths, "warning_events", jobs.WARNING_EVENTS).drop("event_date")


def _daily(spark: SparkSession, data_dir: str) -> jobs.StreamPaths:
    return replay(spark, data_dir, DAILY_TABLES, lambda s, p: jobs.start_daily(*s, p, FIRST_DAY, LAST_DAY))


def stream_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health features, kept by a stream over four tables."""
    return jobs.read_table(spark, _daily(spark, data_dir), "daily_features", FEATURES)


def stream_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table of daily health scores, kept by a stream over four tables."""
    return jobs.read_table(spark, _daily(spark, data_dir), "vehicle_score_daily", DAILY_SCORES)


def stream_monthly_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly driving habits, kept by a stream over three tables."""
    paths = replay(spark, data_dir, MONTHLY_TABLES, lambda s, p: jobs.start_monthly(*s, p, FIRST_MONTH, LAST_MONTH))
    return jobs.read_table(spark, paths, "driving_habit_monthly", HABITS)


def stream_late_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table, vehicle and local day, counted once when the day closes; later rows are dropped."""
    start = lambda s, p: jobs.start_late_watermark(dict(zip(DAILY_TABLES, s)), p)
    return jobs.read_table(spark, replay(spark, data_dir, DAILY_TABLES, start), "late_watermark_counts", jobs.LATE_COUNTS)
