"""Unusual periodic sensor readings, against a learned robust model of normal behaviour.

Normal behaviour is learned per sensor and operating mode (engine running, told by a live
alternator, or parked) as the fleet's median and median absolute deviation (MAD), both from
mergeable quantile sketches, so learning is two aggregations however large the fleet. A reading
is flagged when its robust z-score ``(value - median) / (1.4826 * MAD)`` exceeds ``threshold`` in
the direction that matters for the sensor: hot for temperatures, low for the battery and tyre
pressures.

Tyre pressure is also compared across a vehicle's own four tyres: a tyre well below the mean of
the other three at the same reading is a slow leak even when the pressure is still in the fleet's
normal range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sensor -> direction of concern (+1 high readings, -1 low readings).
SENSORS: dict[str, int] = {
    "engine_coolant_temp": 1,
    "transmission_oil_temp": 1,
    "battery_voltage": -1,
    "tpms_front_left": -1,
    "tpms_front_right": -1,
    "tpms_rear_left": -1,
    "tpms_rear_right": -1,
}
TYRES = ["tpms_front_left", "tpms_front_right", "tpms_rear_left", "tpms_rear_right"]
MAD_TO_SIGMA = 1.4826
QUANTILE_ACCURACY = 1_000


def _readings(periodic: DataFrame) -> DataFrame:
    """One row per reading with all sensors, NaN as NULL, and the operating mode."""
    sensors = [F.nullif(F.col(s).cast("double"), F.lit(float("nan"))).alias(s) for s in SENSORS]
    running = F.coalesce(F.col("alternator_output") > 0, F.lit(False)).alias("running")
    return periodic.where(F.col("timestamp").isNotNull()).select("vehicle_id", "timestamp", running, *sensors)


def normal_model(readings: DataFrame) -> DataFrame:
    """Per mode a row with each sensor's median and MAD, as ``<sensor>_median`` and ``<sensor>_mad``."""

    def medians(rows: DataFrame, of, name: str) -> DataFrame:
        middle = [F.percentile_approx(of(s), 0.5, QUANTILE_ACCURACY).alias(f"{s}_{name}") for s in SENSORS]
        return rows.groupBy("running").agg(*middle)

    # The model has two rows, so it is broadcast.
    centre = medians(readings, F.col, "median")
    spread = medians(readings.join(F.broadcast(centre), "running"), lambda s: F.abs(F.col(s) - F.col(f"{s}_median")), "mad")
    return centre.join(spread, "running")


def sensor_anomalies(periodic: DataFrame, threshold: float = 5.0, leak_psi: float = 4.0) -> DataFrame:
    """Flagged readings: vehicle_id, timestamp, sensor, value, reason; the fleet's median, mad and robust_z
    for readings outside its normal range; other_tyres, the mean of the other three, for leaks."""
    readings = _readings(periodic)
    rows = readings.join(F.broadcast(normal_model(readings)), "running")
    none = F.lit(None).cast("double")

    def flag(when, sensor, reason, median=none, mad=none, z=none, others=none):
        names = ("median", median), ("mad", mad), ("robust_z", z), ("other_tyres", others)
        values = [F.lit(sensor).alias("sensor"), F.col(sensor).alias("value"), F.lit(reason).alias("reason")]
        return F.when(when, F.struct(*values, *[c.alias(n) for n, c in names]))

    flags = []
    for sensor, direction in SENSORS.items():
        median, mad = F.col(f"{sensor}_median"), F.col(f"{sensor}_mad")
        z = (F.col(sensor) - median) / F.greatest(mad * MAD_TO_SIGMA, F.lit(1e-9))
        flags.append(flag(z * direction > threshold, sensor, "high" if direction > 0 else "low", median, mad, z))
    for tyre in TYRES:
        others = sum(F.col(o) for o in TYRES if o != tyre) / 3.0
        flags.append(flag(others - F.col(tyre) > leak_psi, tyre, "below other tyres", others=others))
    found = F.filter(F.array(*flags), lambda f: f.isNotNull())
    return rows.select("vehicle_id", "timestamp", F.inline(found))
