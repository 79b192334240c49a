"""Monthly driving habits per vehicle and local month.

Six metrics describe a vehicle's month:

* ``acceleration_events``: harsh accelerations in the month;
* ``lane_departure_events``: growth of the lane-warning counter over ignition-on rows, at least 0;
* ``night_drive_ratio``: share of ignition-on engine rows at local night, 3 decimals;
* ``avg_drive_duration_minutes``: mean trip length, from whole-second trips, 1 decimal;
* ``avg_speed``: mean speed of moving ignition-on realtime samples, 2 decimals;
* ``avg_distance``: odometer growth over ignition-on rows divided by the number of trips.

A *trip* is a local calendar day with ignition-on engine rows, from its first to its last such row.

Plan: ignition-on engine rows, harsh accelerations and moving samples union into one aggregation
per (vehicle, month, local day), which holds each day's trip; a second aggregation per (vehicle,
month) finishes the metrics. That is two shuffles, both behind map-side partial aggregation, and
no join: joining every trip to every engine row of its vehicle, the naive formulation, grows with
rows times trips. The day-level state is also what the streaming version keeps up to date.

Only vehicles with ignition-on engine rows appear. Other inputs match on equal non-NULL ids, so
the NULL-id group keeps its own lane and night values and takes 0 for the four others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import (
    exact_mean,
    exact_quotient_half_up,
    exact_sum,
    int_div,
    mean_of,
    round_half_up,
    total_of_sums,
)
from fleetpulse.functions.periods import (
    in_local_months,
    is_night,
    local_date,
    local_month,
    month_start,
    seconds_crossed,
)
from fleetpulse.operators.daily import ignition_on


def _months(df: DataFrame, first: dt.date, last: dt.date | None) -> DataFrame:
    first = month_start(first)
    last = month_start(last or first)
    return df.where(in_local_months(first, last)).withColumn("local_month", local_month())


def on_rows(engine: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Engine rows of the months whose ignition is exactly ``'ON'``."""
    return _months(engine, first, last).where(ignition_on())


def is_moving() -> Column:
    """Moving sample: speed above 1 with ignition on, in any gear."""
    return (F.col("vehicle_speed") > 1) & ignition_on()


def acceleration_events(sudden: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    rows = _months(sudden, first, last)
    return rows.groupBy("vehicle_id", "local_month").agg(F.count(F.lit(1)).alias("acceleration_events"))


def lane_departures(engine: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    rows = on_rows(engine, first, last)
    c = F.col("line_departure_warning_cont")
    return rows.groupBy("vehicle_id", "local_month").agg(
        F.greatest(F.lit(0).cast("long"), F.coalesce(F.max(c) - F.min(c), F.lit(0).cast("long"))).alias(
            "lane_departure_events"
        )
    )


def night_ratio(engine: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    rows = on_rows(engine, first, last)
    return rows.groupBy("vehicle_id", "local_month").agg(
        round_half_up(F.count_if(is_night()) / F.count(F.lit(1)), 3).alias("night_drive_ratio")
    )


def trips(engine: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """One trip per vehicle and local day with ignition-on rows, numbered by start time."""
    rows = on_rows(engine, first, last).withColumn("trip_date", local_date())
    days = rows.groupBy("vehicle_id", "local_month", "trip_date").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time")
    )
    w = Window.partitionBy("vehicle_id", "local_month").orderBy("start_time")
    return days.withColumn("trip_id", F.row_number().over(w).cast("long"))


def trip_duration(engine: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    t = trips(engine, first, last).withColumn("secs", seconds_crossed("start_time", "end_time"))
    mean_secs = int_div(F.sum("secs"), F.count(F.lit(1)))
    return t.groupBy("vehicle_id", "local_month").agg(
        exact_quotient_half_up(mean_secs, 60, 1).alias("avg_drive_duration_minutes")
    )


def mean_speed(realtime: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    rows = _months(realtime, first, last).where(is_moving())
    return rows.groupBy("vehicle_id", "local_month").agg(
        round_half_up(exact_mean("vehicle_speed"), 2).alias("avg_speed")
    )


def trip_distance(engine: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    rows = on_rows(engine, first, last).withColumn("trip_date", local_date())
    d = F.col("total_distance")
    n = F.count_distinct("trip_date")
    return rows.groupBy("vehicle_id", "local_month").agg(
        n.alias("n_trips"),
        F.coalesce(int_div(F.max(d) - F.min(d), n).cast("double"), F.lit(0.0)).alias("avg_distance"),
    )


def habit_day_parts(
    engine: DataFrame,
    sudden: DataFrame,
    realtime: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
) -> DataFrame:
    """Per-row contributions to the day aggregates, keyed by vehicle_id, local_month, local_date
    and carrying the reading's ``timestamp``."""
    one = F.lit(1).cast("long")
    key = ["vehicle_id", "local_month", F.col("local_date"), "timestamp"]
    on = on_rows(engine, first, last).withColumn("local_date", local_date()).select(
        *key,
        one.alias("on_rows"),
        F.when(is_night(), one).otherwise(F.lit(0).cast("long")).alias("night_rows"),
        F.col("timestamp").alias("ts"),
        F.col("line_departure_warning_cont").alias("lane"),
        F.col("total_distance").alias("dist"),
    )
    accel = _months(sudden, first, last).where(F.col("vehicle_id").isNotNull())
    accel = accel.withColumn("local_date", local_date()).select(*key, one.alias("accel_rows"))
    moving = _months(realtime, first, last).where(is_moving() & F.col("vehicle_id").isNotNull())
    moving = moving.withColumn("local_date", local_date()).select(
        *key, F.col("vehicle_speed").alias("speed")
    )
    return on.unionByName(accel, allowMissingColumns=True).unionByName(
        moving, allowMissingColumns=True
    )


def habit_day_columns() -> list[Column]:
    """The aggregate expressions of :func:`habit_days`."""
    return [
        F.sum("on_rows").alias("on_rows"),
        F.sum("night_rows").alias("night_rows"),
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        F.max("lane").alias("lane_max"),
        F.min("lane").alias("lane_min"),
        F.max("dist").alias("dist_max"),
        F.min("dist").alias("dist_min"),
        F.sum("accel_rows").alias("accel_rows"),
        exact_sum("speed").alias("speed_sum"),
        F.count("speed").alias("speed_n"),
    ]


def habit_days(
    engine: DataFrame,
    sudden: DataFrame,
    realtime: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
) -> DataFrame:
    """Per (vehicle_id, local_month, local_date): the day's trip and habit aggregates.

    Ignition-on engine rows give the trip (first and last time), row and night counts and the
    counter extremes; harsh accelerations and moving samples with a vehicle id add their counts
    and speed sums. This is the mergeable state :func:`habits_from_days` finishes; it works on
    batch and streaming inputs alike.
    """
    parts = habit_day_parts(engine, sudden, realtime, first, last)
    return parts.groupBy("vehicle_id", "local_month", "local_date").agg(*habit_day_columns())


def habits_from_days(days: DataFrame) -> DataFrame:
    """The 8-column habit rows of the vehicle-months with ignition-on rows, from day state."""
    zero_l = F.lit(0).cast("long")
    is_trip = F.col("on_rows") > 0
    trip_secs = F.when(is_trip, seconds_crossed("start_time", "end_time"))
    agg = days.groupBy("vehicle_id", "local_month").agg(
        F.count_if(is_trip).alias("trips"),
        F.sum("on_rows").alias("on_rows"),
        F.sum("night_rows").alias("night_rows"),
        F.max("lane_max").alias("lane_max"),
        F.min("lane_min").alias("lane_min"),
        F.max("dist_max").alias("dist_max"),
        F.min("dist_min").alias("dist_min"),
        F.sum(trip_secs).alias("trip_secs"),
        F.sum("accel_rows").alias("accel_rows"),
        total_of_sums("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
    )
    matched = F.col("vehicle_id").isNotNull()
    duration = exact_quotient_half_up(int_div("trip_secs", "trips"), 60, 1)
    distance = int_div(F.col("dist_max") - F.col("dist_min"), F.col("trips")).cast("double")
    speed = F.when(F.col("speed_n") > 0, mean_of("speed_sum", "speed_n"))
    return agg.where(F.col("trips") > 0).select(
        F.col("vehicle_id"),
        F.col("local_month").alias("analysis_month"),
        F.coalesce(F.col("accel_rows"), zero_l).alias("acceleration_events"),
        F.greatest(zero_l, F.coalesce(F.col("lane_max") - F.col("lane_min"), zero_l)).alias(
            "lane_departure_events"
        ),
        round_half_up(F.col("night_rows") / F.col("on_rows"), 3).alias("night_drive_ratio"),
        F.when(matched, duration).otherwise(F.lit(0.0)).alias("avg_drive_duration_minutes"),
        F.coalesce(round_half_up(speed, 2), F.lit(0.0)).alias("avg_speed"),
        F.when(matched, F.coalesce(distance, F.lit(0.0))).otherwise(F.lit(0.0)).alias("avg_distance"),
    )


def monthly_habits(
    engine: DataFrame,
    sudden: DataFrame,
    realtime: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
) -> DataFrame:
    """The 8-column habit table for local months ``first`` through ``last``."""
    return habits_from_days(habit_days(engine, sudden, realtime, first, last))
