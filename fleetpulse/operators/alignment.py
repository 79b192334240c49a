"""Telemetry of several tables on one timeline per vehicle.

Driving samples, slow sensor readings and counters arrive at different moments. Instead of pairing rows of
three tables, all of them enter one timeline per vehicle, in which samples take the latest readings with
them. The timeline is cut into time buckets (:mod:`fleetpulse.operators.sequences`), so an id
shared by many devices spreads over tasks, and the work grows with the number of rows alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.sequences import bucket_width, carry_each
from fleetpulse.schemas import ENGINE_COUNTERS

SAMPLE_COLUMNS = ["vehicle_speed", "engine_rpm", "brake_pressure", "gear_position_mode", "engine_status_ignition"]
SENSORS = ["engine_coolant_temp", "transmission_oil_temp", "battery_voltage", "alternator_output", "temperature_ambient"]
_KEYS = ["vehicle_id", "timestamp"]


def _latest(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """One reading for each vehicle and time, with the largest value of each column, as struct ``name``."""
    largest = rows.groupBy(*_KEYS).agg(*[F.max(c).alias(c) for c in columns])
    return largest.select(*_KEYS, F.struct(F.col("timestamp").alias("at"), *columns).alias(name))


def aligned_telemetry(realtime: DataFrame, periodic: DataFrame, engine: DataFrame) -> DataFrame:
    """Every driving sample with the vehicle's latest sensor readings and counters at that moment.

    ``periodic_at`` and ``engine_at`` tell when these were taken, at the sample's own time at the latest; values
    missing from that reading stay missing. Where several readings share a time, each column has its largest
    value. Samples without vehicle or time are left out; repeated samples are kept.
    """
    samples, periodic, engine = (t.where("vehicle_id is not null and timestamp is not null") for t in (realtime, periodic, engine))
    width = bucket_width(reduce(DataFrame.union, [t.select(*_KEYS) for t in (samples, periodic, engine)]), ["vehicle_id"], "timestamp")
    # At equal times readings come before samples, each kind at a place of its own.
    parts = [
        _latest(periodic, SENSORS, "sensors").withColumn("place", F.lit(0)),
        _latest(engine, ENGINE_COUNTERS, "counters").withColumn("place", F.lit(1)),
        samples.select(*_KEYS, F.struct(*SAMPLE_COLUMNS).alias("sample"), F.lit(2).alias("place")),
    ]
    timeline = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    latest = {"sensors": "periodic", "counters": "engine"}
    found = carry_each(timeline, ["vehicle_id"], ["timestamp", "place"], latest, bucket_seconds=width)
    return found.where("place = 2").select(
        *_KEYS,
        "sample.*",
        F.col("periodic.at").alias("periodic_at"),
        *[f"periodic.{c}" for c in SENSORS],
        F.col("engine.at").alias("engine_at"),
        *[f"engine.{c}" for c in ENGINE_COUNTERS],
    )


ALIGNED_TELEMETRY_SQL = f"""
WITH sensors AS (
    SELECT vehicle_id, timestamp AS periodic_at, {", ".join(f"max({c}) AS {c}" for c in SENSORS)}
    FROM periodic_data WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), counters AS (
    SELECT vehicle_id, timestamp AS engine_at, {", ".join(f"max({c}) AS {c}" for c in ENGINE_COUNTERS)}
    FROM engine_status WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
)
SELECT r.vehicle_id, r.timestamp, {", ".join(f"r.{c}" for c in SAMPLE_COLUMNS)},
    s.periodic_at, {", ".join(f"s.{c}" for c in SENSORS)}, c.engine_at, {", ".join(f"c.{c}" for c in ENGINE_COUNTERS)}
FROM realtime_data r
ASOF LEFT JOIN sensors s ON r.vehicle_id = s.vehicle_id AND r.timestamp >= s.periodic_at
ASOF LEFT JOIN counters c ON r.vehicle_id = c.vehicle_id AND r.timestamp >= c.engine_at
WHERE r.vehicle_id IS NOT NULL AND r.timestamp IS NOT NULL
"""
