"""Streaming versions of the daily and monthly reports.

The lake is read as unbounded file streams in landing order. Each job keeps its aggregates in
Spark's state store, keyed exactly like the batch plans' first aggregation (the same functions
build both), and after each micro-batch upserts the changed keys into a keyed Parquet table. State
and source offsets live in the checkpoint folder, so a stopped job restarts where it stopped; an
upsert of a micro-batch that is replayed after a failure writes the same values again, so nothing
is counted twice. No row is dropped for lateness in these jobs: a late row updates its own day or
month, however late it lands (state grows with the number of vehicle-days, one row each).

:func:`start_late_watermark` is the one job that does close periods: it counts rows per vehicle
and local day with an event-time watermark and emits each day once, after the allowed lateness;
rows arriving after that are dropped.

Every ``start_*`` function returns the running ``StreamingQuery``. With ``available_now=True`` the
query processes everything that has landed, in micro-batches, and stops; otherwise it runs on a
processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.periods import epoch_micros, local_date, local_time
from fleetpulse.operators import daily, habits, scoring
from fleetpulse.operators.events import warning_events
from fleetpulse.schemas import (
    DAILY_SCORE_KEYS,
    DAILY_SCORES,
    FEATURES,
    HABITS,
    lake_schema,
)
from fleetpulse.sinks.upsert import upsert
from fleetpulse.sinks.versions import read_versioned
from fleetpulse.sources.lake import Lake

FEATURE_KEYS = ["vehicle_id", "analysis_date"]
HABIT_KEYS = ["vehicle_id", "analysis_month"]


def lake_stream(
    spark: SparkSession, lake: Lake, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A lake dataset (folder layout) as a file stream: declared columns and ``landed_at``."""
    if lake.layout != "folders":
        raise ValueError("streams read the folder layout of the lake")
    schema = T.StructType(
        lake_schema(table).fields
        + [T.StructField(c, T.IntegerType(), True) for c in ("year", "month", "day")]
    )
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(lake.dataset_path(table)).select(*lake_schema(table).fieldNames())


@dataclass(frozen=True)
class StreamPaths:
    """Output tables and checkpoints of one streaming job, below ``root``."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


def _start(writer, paths: StreamPaths, name: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", paths.checkpoint(name)).queryName(
        f"{name}_{abs(hash(paths.root)) % 10**8}"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def _upserting(batch_fn):
    """foreachBatch callback that persists the micro-batch while ``batch_fn`` uses it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch_fn(batch.sparkSession, batch)
        finally:
            batch.unpersist()

    return run


# ---------------------------------------------------------------- harsh accelerations per day

SUDDEN_COUNTS = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("local_date", T.DateType(), True),
        T.StructField("suddenacc_count", T.LongType(), True),
    ]
)


def start_sudden_counts(
    sudden: DataFrame, paths: StreamPaths, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Per vehicle and local day, harsh accelerations so far (NULL ids form one group)."""
    counts = (
        sudden.where(F.col("timestamp").isNotNull())
        .withColumn("local_date", local_date())
        .groupBy("vehicle_id", "local_date")
        .agg(F.count(F.lit(1)).alias("suddenacc_count"))
    )
    target = paths.table("sudden_counts")

    def apply(spark, batch):
        upsert(spark, batch, target, ["vehicle_id", "local_date"], "local_date", SUDDEN_COUNTS, keep_null_keys=True)

    writer = counts.writeStream.outputMode("update").foreachBatch(_upserting(apply))
    return _start(writer, paths, "sudden_counts", available_now, interval)


# ---------------------------------------------------------------- warehouse ingest


def start_lake_ingest(
    engine: DataFrame, paths: StreamPaths, available_now: bool = True, interval: str = "1 minute"
) -> list[StreamingQuery]:
    """Copy landing engine_status rows into the warehouse table partitioned by local date.

    The file sink commits each micro-batch's files in its metadata log, so a replayed batch never
    adds rows twice and readers see only committed files. Rows without a timestamp go to a
    quarantine table instead.
    """
    cols = lake_schema("engine_status").fieldNames()
    good = engine.where(F.col("timestamp").isNotNull()).select(*cols, local_date().alias("local_date"))
    bad = engine.where(F.col("timestamp").isNull()).select(*cols)
    w1 = (
        good.writeStream.format("parquet")
        .partitionBy("local_date")
        .option("path", paths.table("engine_status"))
    )
    w2 = bad.writeStream.format("parquet").option("path", paths.table("engine_status_quarantine"))
    return [
        _start(w1, paths, "engine_status", available_now, interval),
        _start(w2, paths, "engine_status_quarantine", available_now, interval),
    ]


def ingested_engine_status(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = T.StructType(
        lake_schema("engine_status").fields + [T.StructField("local_date", T.DateType(), True)]
    )
    return spark.read.schema(schema).parquet(paths.table("engine_status"))


# ---------------------------------------------------------------- warning-light events

WARNING_EVENTS = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("light_type", T.StringType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("first_landed_at", T.TimestampNTZType(), True),
        T.StructField("event_date", T.DateType(), True),
    ]
)


def start_warning_events(
    warning: DataFrame, paths: StreamPaths, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Distinct normalised warning-light events, one row each however often re-reported."""
    events = warning_events(warning).select(
        "vehicle_id",
        "light_type",
        F.col("timestamp").alias("event_time"),
        "first_landed_at",
        F.to_date("timestamp").alias("event_date"),
    )
    target = paths.table("warning_events")
    keys = ["vehicle_id", "light_type", "event_time", "event_date"]

    def apply(spark, batch):
        upsert(spark, batch, target, keys, "event_date", WARNING_EVENTS)

    writer = events.writeStream.outputMode("update").foreachBatch(_upserting(apply))
    return _start(writer, paths, "warning_events", available_now, interval)


# ---------------------------------------------------------------- daily features and scores


def start_daily(
    realtime: DataFrame,
    periodic: DataFrame,
    engine: DataFrame,
    sudden: DataFrame,
    paths: StreamPaths,
    first: dt.date,
    last: dt.date,
    available_now: bool = True,
    interval: str = "1 minute",
    retention: str | None = None,
) -> StreamingQuery:
    """Keep the daily features (NULL-id group included) and the serving table of daily scores
    (NULL ids rejected) current for local days ``first`` to ``last``.

    By default no row is dropped and state holds every vehicle-day. With ``retention`` (for
    example ``"14 days"``) each vehicle-day is a one-day event-time window under a watermark of
    that lateness: its state is evicted once the watermark passes, and rows for it arriving later
    are dropped (a batch reload of the day picks them up).
    """
    if retention is None:
        state = daily.daily_aggregates(realtime, periodic, engine, sudden, first, last)
    else:
        parts = daily.daily_parts(realtime, periodic, engine, sudden, first, last)
        state = _windowed_days(parts, retention, daily.daily_aggregate_columns())
    features_path = paths.table("daily_features")
    scores_path = paths.table("vehicle_score_daily")

    def apply(spark, batch):
        features = daily.features_from_aggregates(batch)
        upsert(spark, features, features_path, FEATURE_KEYS, "analysis_date", FEATURES, keep_null_keys=True)
        scores = scoring.score_vehicles(features)
        upsert(spark, scores, scores_path, DAILY_SCORE_KEYS, "analysis_date", DAILY_SCORES)

    writer = state.writeStream.outputMode("update").foreachBatch(_upserting(apply))
    return _start(writer, paths, "daily", available_now, interval)


def _event_time(ts: str = "timestamp"):
    """Local wall-clock time as a TIMESTAMP (watermarks need one), built from epoch micros so no
    session zone applies."""
    return F.timestamp_micros(epoch_micros(local_time(ts)))


def _window_date(c: str = "window.start"):
    return F.date_from_unix_date(
        F.call_function("div", F.unix_micros(F.col(c)), F.lit(86_400_000_000))
    )


def _windowed_days(parts: DataFrame, retention: str, aggregates) -> DataFrame:
    """Group per-row parts by vehicle and a one-day window of local time under a watermark."""
    timed = parts.withColumn("event_time", _event_time()).withWatermark("event_time", retention)
    grouped = timed.groupBy("vehicle_id", F.window("event_time", "1 day")).agg(*aggregates)
    return grouped.withColumn("local_date", _window_date()).drop("window")


# ---------------------------------------------------------------- monthly habits

HABIT_DAY_KEYS = ["vehicle_id", "local_month", "local_date"]


def start_monthly(
    engine: DataFrame,
    sudden: DataFrame,
    realtime: DataFrame,
    paths: StreamPaths,
    first: dt.date,
    last: dt.date,
    available_now: bool = True,
    interval: str = "1 minute",
    retention: str | None = None,
) -> StreamingQuery:
    """Keep monthly habits current for local months ``first`` to ``last``.

    The streaming state is the day-level habit aggregate. After each micro-batch the changed
    vehicle-days are upserted into a day table, and the months they belong to are recomputed
    from that table and upserted into the habit table. ``retention`` bounds the state as in
    :func:`start_daily`; the day table keeps every day, so months stay complete.
    """
    if retention is None:
        state = habits.habit_days(engine, sudden, realtime, first, last)
    else:
        parts = habits.habit_day_parts(engine, sudden, realtime, first, last)
        state = _windowed_days(parts, retention, habits.habit_day_columns())
        state = state.withColumn("local_month", F.trunc("local_date", "month"))
    days_path = paths.table("habit_days")
    habits_path = paths.table("driving_habit_monthly")

    def apply(spark, batch):
        upsert(spark, batch, days_path, HABIT_DAY_KEYS, "local_month", batch.schema, keep_null_keys=True)
        months = [r[0] for r in batch.select("local_month").distinct().collect()]
        changed = batch.select(
            F.col("vehicle_id").alias("_v"), F.col("local_month").alias("_m")
        ).distinct()
        stored = read_versioned(spark, days_path, batch.schema, "local_month", months)
        cond = stored["vehicle_id"].eqNullSafe(changed["_v"]) & (stored["local_month"] == changed["_m"])
        affected = stored.join(changed, cond, "left_semi")
        upsert(spark, habits.habits_from_days(affected), habits_path, HABIT_KEYS, "analysis_month", HABITS, keep_null_keys=True)

    writer = state.writeStream.outputMode("update").foreachBatch(_upserting(apply))
    return _start(writer, paths, "monthly", available_now, interval)


# ---------------------------------------------------------------- watermarked daily counts

LATE_COUNTS = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("local_date", T.DateType(), True),
        T.StructField("row_count", T.LongType(), True),
    ]
)


def start_late_watermark(
    streams: dict[str, DataFrame],
    paths: StreamPaths,
    allowed_lateness: str = "2 days",
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Per table, vehicle and local day, row counts emitted once per day after the watermark
    (latest local time seen minus ``allowed_lateness``) passes the day's end; rows for days
    already closed are dropped."""
    parts = None
    for name, df in streams.items():
        rows = df.where(F.col("timestamp").isNotNull()).select(
            F.lit(name).alias("table_name"), "vehicle_id", _event_time().alias("local_time")
        )
        parts = rows if parts is None else parts.unionByName(rows)
    counted = (
        parts.withWatermark("local_time", allowed_lateness)
        .groupBy("table_name", "vehicle_id", F.window("local_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            "table_name",
            "vehicle_id",
            _window_date().alias("local_date"),
            "row_count",
        )
    )
    writer = (
        counted.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("local_date")
        .option("path", paths.table("late_watermark_counts"))
    )
    return _start(writer, paths, "late_watermark", available_now, interval)


def read_table(spark: SparkSession, paths: StreamPaths, name: str, schema: T.StructType) -> DataFrame:
    """An output table of a streaming job, columns in ``schema`` order."""
    partitions = {
        "sudden_counts": "local_date",
        "warning_events": "event_date",
        "daily_features": "analysis_date",
        "vehicle_score_daily": "analysis_date",
        "driving_habit_monthly": "analysis_month",
    }
    if name in partitions:
        return read_versioned(spark, paths.table(name), schema, partitions[name])
    return spark.read.schema(schema).parquet(paths.table(name)).select(*schema.fieldNames())
