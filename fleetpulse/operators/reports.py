"""Reports over the daily score and monthly habit tables.

These read one row per vehicle and period, so per-vehicle windows are bounded by the number of
periods. Fleet-wide rankings are not: a window over all vehicles of a day sorts the whole fleet in
one task, so :func:`top_k` ranks in two phases, first within hash buckets of the vehicle id and then
among the few survivors of each bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.periods import local_date
from fleetpulse.schemas import SUBSYSTEM_SCORES

TOP_K_BUCKETS = 64


def top_k(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    spread_by: str = "vehicle_id",
    buckets: int = TOP_K_BUCKETS,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), numbered 1..k.

    Phase one keeps each bucket's first ``k`` rows; the global first ``k`` are among them.
    """
    salt = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    local = df.withColumn("_b", salt).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*groups, "_b").orderBy(*order))
    )
    survivors = local.where(F.col("_r") <= k).drop("_r", "_b")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(w2))
    return ranked.where(F.col(rank_col) <= k)


def scored_vehicles(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("vehicle_id").isNotNull())


def score_change(scores: DataFrame) -> DataFrame:
    """Final score per vehicle and day with the previous scored day's score and the change."""
    s = scored_vehicles(scores).select("vehicle_id", "analysis_date", "final_score")
    w = Window.partitionBy("vehicle_id").orderBy("analysis_date")
    out = s.withColumn("prev_date", F.lag("analysis_date").over(w)).withColumn(
        "prev_final_score", F.lag("final_score").over(w)
    )
    return out.withColumn("change", F.col("final_score") - F.col("prev_final_score"))


def monthly_score_summary(scores: DataFrame) -> DataFrame:
    s = scored_vehicles(scores).withColumn("analysis_month", F.trunc("analysis_date", "month"))
    return s.groupBy("vehicle_id", "analysis_month").agg(
        F.count(F.lit(1)).alias("days_scored"),
        F.avg("final_score").alias("avg_final_score"),
        F.min("final_score").alias("min_final_score"),
        F.max("final_score").alias("max_final_score"),
    )


def fleet_daily_summary(scores: DataFrame) -> DataFrame:
    s = scored_vehicles(scores)
    return s.groupBy("analysis_date").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg("final_score").alias("avg_final_score"),
        *[F.avg(c).alias(f"avg_{c}") for c in SUBSYSTEM_SCORES],
    )


def fleet_monthly_habits(habits: DataFrame) -> DataFrame:
    h = habits.where(F.col("vehicle_id").isNotNull())
    return h.groupBy("analysis_month").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("acceleration_events").cast("long").alias("total_acceleration_events"),
        F.sum("lane_departure_events").cast("long").alias("total_lane_departure_events"),
        F.avg("night_drive_ratio").alias("avg_night_drive_ratio"),
        F.avg("avg_drive_duration_minutes").alias("avg_drive_duration_minutes"),
        F.avg("avg_speed").alias("avg_speed"),
        F.avg("avg_distance").alias("avg_distance"),
    )


def top_night_drivers(habits: DataFrame, k: int = 10) -> DataFrame:
    h = habits.where(F.col("vehicle_id").isNotNull())
    order = [F.col("night_drive_ratio").desc(), F.col("vehicle_id").asc()]
    ranked = top_k(h, ["analysis_month"], order, k)
    return ranked.select(
        "analysis_month", F.col("rank").cast("int").alias("rank"), "vehicle_id", "night_drive_ratio"
    )


def worst_vehicles_daily(scores: DataFrame, k: int = 5) -> DataFrame:
    s = scored_vehicles(scores)
    order = [F.col("final_score").asc(), F.col("vehicle_id").asc()]
    ranked = top_k(s, ["analysis_date"], order, k)
    return ranked.select(
        "analysis_date", F.col("rank").cast("int").alias("rank"), "vehicle_id", "final_score"
    )


def vehicle_monthly_report(habits: DataFrame, scores: DataFrame) -> DataFrame:
    """Habits and the month's score summary side by side, for pairs present in either."""
    h = habits.where(F.col("vehicle_id").isNotNull())
    summary = monthly_score_summary(scores).select(
        "vehicle_id", "analysis_month", "days_scored", "avg_final_score"
    )
    joined = h.join(summary, ["vehicle_id", "analysis_month"], "full_outer")
    return joined.select(
        "vehicle_id",
        "analysis_month",
        "acceleration_events",
        "lane_departure_events",
        "night_drive_ratio",
        "avg_drive_duration_minutes",
        "avg_speed",
        "avg_distance",
        "days_scored",
        "avg_final_score",
    )


def score_trend(scores: DataFrame, min_days: int = 5) -> DataFrame:
    """Per vehicle, the least-squares slope of the final score over its scored days (points per
    day), for vehicles with at least ``min_days`` scored days.

    The slope comes from five sums per vehicle (n, sum x, sum y, sum xy, sum x squared). x counts
    days from the vehicle's first scored day (a window per vehicle, bounded by its number of
    days), which keeps the sums small; the aggregation then reuses that window's partitioning.
    """
    s = scored_vehicles(scores).select("vehicle_id", "analysis_date", "final_score")
    first = F.min("analysis_date").over(Window.partitionBy("vehicle_id"))
    pts = s.select(
        "vehicle_id",
        F.datediff("analysis_date", first).cast("double").alias("x"),
        F.col("final_score").alias("y"),
    )
    agg = pts.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("days_scored"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.min("y").alias("min_final_score"),
        F.max("y").alias("max_final_score"),
    )
    n = F.col("days_scored")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom
    return agg.where(n >= min_days).select(
        "vehicle_id",
        "days_scored",
        F.when(denom != 0, slope).alias("score_slope_per_day"),
        (F.col("sy") / n).alias("avg_final_score"),
        "min_final_score",
        "max_final_score",
    )


def fleet_score_drift(scores: DataFrame, days: int = 28) -> DataFrame:
    """Per day, the fleet's mean subsystem scores next to the mean of the daily means over the days with
    scores among the ``days`` before it. A jump on one day points at the data or the scoring, not at the
    vehicles. The window runs over one row per day."""
    daily = scores.where("vehicle_id is not null").groupBy("analysis_date").agg(*[F.avg(c).alias(f"avg_{c}") for c in SUBSYSTEM_SCORES])
    before = Window.orderBy(F.unix_date("analysis_date")).rangeBetween(-days, -1)
    pairs = [x for c in SUBSYSTEM_SCORES for x in (F.col(f"avg_{c}"), F.avg(f"avg_{c}").over(before).alias(f"trailing_{c}"))]
    return daily.select("analysis_date", F.count("*").over(before).alias("trailing_days"), *pairs)


def _followed_by(events: DataFrame, days: int, name: str) -> DataFrame:
    """The vehicle-days with one of ``events`` on any of the ``days`` after them, marked in column ``name``."""
    day = local_date()
    happened = events.where("vehicle_id is not null and timestamp is not null").select("vehicle_id", day.alias("day")).distinct()
    before = F.explode(F.sequence(F.date_sub("day", days), F.date_sub("day", 1)))
    return happened.select("vehicle_id", before.alias("analysis_date")).distinct().withColumn(name, F.lit(1))


def score_validation(scores: DataFrame, warning: DataFrame, collision: DataFrame, last: dt.date, days: int = 7) -> DataFrame:
    """Per band of ten points of the final score, the share of vehicle-days that a warning light or a collision
    follows within ``days``. Days whose following week is not over by ``last``, the latest stored day, are left
    out."""
    keys = ["vehicle_id", "analysis_date"]
    known = scores.where("vehicle_id is not null").where(F.date_add("analysis_date", days) < F.lit(last))
    rows = known.join(_followed_by(warning, days, "warned"), keys, "left").join(_followed_by(collision, days, "collided"), keys, "left")
    bands = rows.groupBy((F.floor(F.col("final_score") / 10) * 10).cast("int").alias("score_band")).agg(
        F.count("*").alias("vehicle_days"), F.count("warned").alias("warning_days"), F.count("collided").alias("collision_days")
    )
    rates = [(F.col(f"{e}_days") / F.col("vehicle_days")).alias(f"{e}_rate") for e in ("warning", "collision")]
    return bands.select("*", *rates)
