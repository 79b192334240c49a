"""Event reports: collisions, warning lights and driving sessions.

Collision context needs, for each collision at time t, the harsh accelerations in [t - 600 s, t]
and the last speed reading in [t - 60 s, t]. Neither is computed by pairing collisions with
readings. Collisions enter each vehicle's timeline as probe rows: a running count of harsh
accelerations read at probes placed at t - 600 s (before readings at that instant) and at t
(after them) gives the count in the window, and the last reading carried forward to a probe at t
is the as-of speed, kept when it is at most 60 s old. Both are ordered scans split into time
buckets (:mod:`fleetpulse.operators.sequences`), so even the busiest vehicle spreads over tasks.

Only readings of a collision's vehicle on its UTC day or the day before can fall in those
windows, so the readings are first narrowed to those (vehicle, day) pairs; likewise the daily
scores are needed only for collision vehicle-days. Such key sets are counted first and broadcast
as filters when they fit ``MAX_BROADCAST_EVENTS`` rows, so the large tables are cut down where they
are read; beyond that bound the filters are shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.periods import epoch_micros, local_date, local_month
from fleetpulse.functions.text import light_type
from fleetpulse.operators.sequences import (
    bucket_width,
    carry_last,
    running_count,
    running_sum,
    with_previous,
)

SUDDEN_WINDOW_SECONDS = 600
SPEED_WINDOW_SECONDS = 60
SESSION_GAP_SECONDS = 600
MAX_BROADCAST_EVENTS = 1_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def collision_events(collision: DataFrame) -> DataFrame:
    """Distinct collisions (vehicle, time) with both set, with the worst damage reported."""
    c = collision.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
    return c.groupBy("vehicle_id", "timestamp").agg(F.max("damage").alias("damage"))


def collision_monthly(collision: DataFrame) -> DataFrame:
    ev = collision_events(collision).withColumn("local_month", local_month())
    return ev.groupBy("vehicle_id", "local_month").agg(
        F.count(F.lit(1)).alias("collision_count"), F.max("damage").alias("max_damage")
    )


def warning_events(warning: DataFrame) -> DataFrame:
    """Distinct warning-light events (vehicle, normalised type, time) with the first landing."""
    w = warning.where(
        F.col("vehicle_id").isNotNull() & F.col("type").isNotNull() & F.col("timestamp").isNotNull()
    ).withColumn("light_type", light_type("type"))
    return w.groupBy("vehicle_id", "light_type", "timestamp").agg(
        F.min("landed_at").alias("first_landed_at")
    )


def warning_light_daily(warning: DataFrame) -> DataFrame:
    ev = warning_events(warning).withColumn("local_date", local_date())
    return ev.groupBy("vehicle_id", "local_date", "light_type").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def collision_days(collision: DataFrame) -> DataFrame:
    """Distinct (vehicle_id, local_date) of collisions: the vehicle-days whose scores matter."""
    ev = collision_events(collision)
    return ev.select("vehicle_id", local_date("timestamp").alias("local_date")).distinct()


def restrict_to_days(df: DataFrame, days: DataFrame, small: bool) -> DataFrame:
    """Rows of a raw table on the given (vehicle_id, local_date) pairs."""
    keyed = df.withColumn("_d", local_date())
    keys = days.select("vehicle_id", F.col("local_date").alias("_d"))
    return keyed.join(_maybe_broadcast(keys, small), ["vehicle_id", "_d"], "left_semi").drop("_d")


def event_days(events: DataFrame) -> DataFrame:
    """(vehicle_id, _day) for each event's UTC day and the day before: the days a window of up
    to a day before an event can reach."""
    return events.select(
        "vehicle_id", F.explode(F.array(F.to_date("t"), F.date_sub(F.to_date("t"), 1))).alias("_day")
    ).distinct()


def near_events(rows: DataFrame, days: DataFrame, small: bool) -> DataFrame:
    """Rows on the (vehicle, UTC day) pairs of :func:`event_days`, broadcast when ``small``."""
    keyed = rows.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
    keyed = keyed.withColumn("_day", F.to_date("timestamp"))
    return keyed.join(_maybe_broadcast(days, small), ["vehicle_id", "_day"], "left_semi").drop("_day")


def _event_days_checked(events: DataFrame, near: tuple | None) -> tuple[DataFrame, bool]:
    if near is not None:
        return near
    days = event_days(events)
    return days, fits(days, MAX_BROADCAST_EVENTS)


def accelerations_before(
    events: DataFrame, sudden: DataFrame, seconds: int, near: tuple | None = None
) -> DataFrame:
    """Per event (vehicle_id, t): harsh accelerations of the vehicle with time in [t - seconds, t]
    (``seconds`` at most a day). ``near`` is a precomputed (event_days, fits) pair."""
    acc = near_events(sudden, *_event_days_checked(events, near))
    acc = acc.groupBy("vehicle_id", F.col("timestamp").alias("_ts")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    no_time = F.lit(None).cast("timestamp_ntz")
    # Sort order at equal instants: the lower probe (0), then readings (1), then the upper probe (2).
    acc = acc.select(
        "vehicle_id", "_ts", F.lit(1).alias("_o"), "_n", no_time.alias("t"), F.lit(None).cast("string").alias("_probe")
    )
    zero = F.lit(0).cast("long")
    window_start = F.col("t") - F.make_dt_interval(secs=F.lit(seconds))
    hi = events.select(
        "vehicle_id", F.col("t").alias("_ts"), F.lit(2).alias("_o"), zero.alias("_n"), "t", F.lit("hi").alias("_probe")
    )
    lo = events.select(
        "vehicle_id", window_start.alias("_ts"), F.lit(0).alias("_o"), zero.alias("_n"), "t", F.lit("lo").alias("_probe")
    )
    timeline = acc.unionByName(hi).unionByName(lo)
    counted = running_sum(timeline, ["vehicle_id"], ["_ts", "_o"], "_n", "_cum")
    probes = counted.where(F.col("_probe").isNotNull())
    return probes.groupBy("vehicle_id", "t").agg(
        (
            F.max(F.when(F.col("_probe") == "hi", F.col("_cum")))
            - F.max(F.when(F.col("_probe") == "lo", F.col("_cum")))
        ).alias("sudden_before")
    )


def speed_as_of(
    events: DataFrame, realtime: DataFrame, seconds: int, near: tuple | None = None
) -> DataFrame:
    """Per event (vehicle_id, t): speed of the vehicle's last reading at or before t, if that
    reading is at most ``seconds`` old (at most a day); among readings at that instant the
    largest speed."""
    reading_type = "struct<ts:timestamp_ntz,speed:double>"
    r = near_events(realtime, *_event_days_checked(events, near))
    r = r.groupBy("vehicle_id", F.col("timestamp").alias("_ts")).agg(
        F.max("vehicle_speed").alias("_speed")
    )
    r = r.select(
        "vehicle_id",
        "_ts",
        F.lit(0).alias("_o"),
        F.struct(F.col("_ts").alias("ts"), F.col("_speed").alias("speed")).alias("_val"),
        F.lit(None).cast("timestamp_ntz").alias("t"),
    )
    # Probes sort after readings at the same instant, so a reading at t itself counts.
    probes = events.select(
        "vehicle_id",
        F.col("t").alias("_ts"),
        F.lit(1).alias("_o"),
        F.lit(None).cast(reading_type).alias("_val"),
        "t",
    )
    carried = carry_last(r.unionByName(probes), ["vehicle_id"], ["_ts", "_o"], "_val", "_last")
    at_probes = carried.where(F.col("t").isNotNull())
    fresh = F.col("_last.ts") >= F.col("t") - F.make_dt_interval(secs=F.lit(seconds))
    return at_probes.groupBy("vehicle_id", "t").agg(
        F.max(F.when(fresh, F.col("_last.speed"))).alias("last_speed")
    )


def collision_context(
    collision: DataFrame,
    sudden: DataFrame,
    realtime: DataFrame,
    scores: DataFrame,
    max_broadcast_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Per collision: harsh accelerations in the 10 minutes before, the last speed in the minute
    before, and the vehicle's final health score on the collision's local day (from ``scores``,
    one row per vehicle and analysis_date)."""
    ev = collision_events(collision).select("vehicle_id", F.col("timestamp").alias("t"))
    near_days = event_days(ev)
    near = (near_days, fits(near_days, max_broadcast_events))
    sudden_n = accelerations_before(ev, sudden, SUDDEN_WINDOW_SECONDS, near)
    last = speed_as_of(ev, realtime, SPEED_WINDOW_SECONDS, near)
    base = ev.withColumn("_d", local_date("t"))
    days = base.select("vehicle_id", "_d").distinct()
    small = fits(days, max_broadcast_events)
    day_scores = scores.where(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id", F.col("analysis_date").alias("_d"), "final_score"
    )
    day_scores = day_scores.join(_maybe_broadcast(days, small), ["vehicle_id", "_d"], "left_semi")
    out = (
        base.join(sudden_n, ["vehicle_id", "t"], "left")
        .join(last, ["vehicle_id", "t"], "left")
        .join(day_scores, ["vehicle_id", "_d"], "left")
    )
    return out.select(
        "vehicle_id",
        F.col("t").alias("collision_time"),
        F.coalesce(F.col("sudden_before"), F.lit(0).cast("long")).alias("sudden_before"),
        "last_speed",
        "final_score",
    )


def drive_sessions(realtime: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Ignition-on realtime samples split into sessions at gaps longer than ``gap_seconds``."""
    rows = realtime.where(
        F.col("vehicle_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("engine_status_ignition") == F.lit("ON"))
    )
    per_ts = rows.groupBy("vehicle_id", "timestamp").agg(
        F.count(F.lit(1)).alias("samples"), F.max("vehicle_speed").alias("max_speed")
    )
    width = bucket_width(rows, ["vehicle_id"], "timestamp")
    seq = with_previous(per_ts, ["vehicle_id"], "timestamp", ["timestamp"], bucket_seconds=width)
    gap_us = epoch_micros("timestamp") - epoch_micros("prev_timestamp")
    starts = seq.withColumn(
        "_start", F.col("prev_timestamp").isNull() | (gap_us > F.lit(gap_seconds * 1_000_000))
    )
    numbered = running_count(
        starts, ["vehicle_id"], "timestamp", "_start", "session_no", bucket_seconds=width
    )
    return numbered.groupBy("vehicle_id", "session_no").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.sum("samples").cast("long").alias("samples"),
        F.max("max_speed").alias("max_speed"),
    ).drop("session_no")
