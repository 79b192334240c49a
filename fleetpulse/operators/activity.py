"""Numbers of different active vehicles over any period, from one stored summary a day.

Counts of different vehicles cannot be added up over days, but sketches of them can be merged. A sketch has a
few kilobytes, however many vehicles it stands for, so the raw rows are read once, when their day is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.periods import local_date

SKETCH_BITS = 14
"""Two to this power is the size of a sketch; estimates are within about 1%."""


def store_daily_vehicles(realtime: DataFrame, folder: str) -> None:
    """Add the sketches of all local days of ``realtime`` to the Parquet table below ``folder``. Days may be stored
    in several parts, as more of their rows arrive."""
    rows = realtime.where("vehicle_id is not null and timestamp is not null")
    sketches = rows.groupBy(local_date().alias("local_date")).agg(F.hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles"))
    sketches.write.mode("append").parquet(folder)


def rolling_active_vehicles(spark: SparkSession, folder: str, first: dt.date, last: dt.date, lengths: list[int]) -> DataFrame:
    """For each day from ``first`` to ``last``, how many vehicles were active on it or in the days before it:
    ``local_date`` and ``active_N_days`` for each of ``lengths``. Only stored sketches are read."""
    day = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("local_date")
    days = spark.range(1).select(day)
    stored = spark.read.parquet(folder).withColumnRenamed("local_date", "active_on")
    before = F.sequence(F.col("active_on"), F.date_add("active_on", max(lengths) - 1))
    reach = stored.select("active_on", "vehicles", F.explode(before).alias("local_date"))
    recent = lambda n: F.when(F.datediff("local_date", "active_on") < n, F.col("vehicles"))
    counts = reach.groupBy("local_date").agg(*[F.hll_sketch_estimate(F.hll_union_agg(recent(n))).alias(f"active_{n}_days") for n in lengths])
    found = days.join(counts, "local_date", "left")
    return found.select("local_date", *[F.coalesce(f"active_{n}_days", F.lit(0).cast("long")).alias(f"active_{n}_days") for n in lengths])
