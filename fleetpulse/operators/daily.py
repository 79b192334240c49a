"""Daily health features per vehicle and local day.

The feature table draws on four inputs. Each input reduces to a handful of sums, counts, maxima
and minima per (vehicle, local day); the feature row is a projection of those. Rather than four
aggregations chained by three left joins, :func:`daily_features` projects each input to one wide
row shape, unions them and aggregates once. Catalyst turns that into a single partial
aggregation per scan, one shuffle on (vehicle_id, local_date) and a final aggregation, and the
map-side partial aggregation absorbs hot ids (the shared placeholder id of unprovisioned units)
before anything crosses the network.

Presence follows engine_status: a vehicle-day has a feature row only when it has engine rows.
Rows of the other inputs join on equal non-NULL ids, so their NULL-id rows never contribute, while
the NULL-id engine group keeps its engine values and takes defaults elsewhere.

Every function takes the raw tables (declared columns, ``landed_at`` optional) and an inclusive
range of local days; a single report day is the range ``(day, day)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import exact_mean, exact_sum, int_div, int_mean, mean_of
from fleetpulse.functions.periods import in_local_days, local_date

# Feature defaults where an input has no value for the vehicle-day.
FEATURE_DEFAULTS: dict[str, float] = {
    "battery_voltage_avg": 13.5,
    "temperature_ambient_avg": 20.0,
    "brake_pressure": 30.0,
}

# Feature name -> the engine_status counter it is the daily growth of.
COUNTER_FEATURES: dict[str, str] = {
    "dtc_count": "dct_count",
    "gear_change_count": "transmission_gear_change_count",
    "abs_activation_count": "abs_activation_count",
    "suspension_shock_count": "suspension_shock_count",
    "adas_sensor_fault_count": "adas_sensor_fault_count",
    "aeb_activation_count": "aeb_activation_count",
}

# Feature name -> periodic_data reading it is the daily mean of.
SENSOR_FEATURES: dict[str, str] = {
    "engine_coolant_temp_avg": "engine_coolant_temp",
    "transmission_oil_temp_avg": "transmission_oil_temp",
    "battery_voltage_avg": "battery_voltage",
    "alternator_output_avg": "alternator_output",
    "temperature_ambient_avg": "temperature_ambient",
}

IGNITION_ON = "ON"
DRIVE_GEAR = "D"


def ignition_on(c: str = "engine_status_ignition") -> Column:
    """Exactly ``'ON'``; other spellings and NULL do not count."""
    return F.col(c) == F.lit(IGNITION_ON)


def is_driving() -> Column:
    """Realtime driving sample: gear exactly ``'D'``, speed above 1, ignition on."""
    return (F.col("gear_position_mode") == F.lit(DRIVE_GEAR)) & (F.col("vehicle_speed") > 1) & ignition_on()


def _days(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return df.where(in_local_days(first, last)).withColumn("local_date", local_date())


def driving_means(realtime: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Integer mean RPM and mean brake pressure over driving samples, per vehicle and day."""
    rows = _days(realtime, first, last or first).where(is_driving())
    return rows.groupBy("vehicle_id", "local_date").agg(
        int_mean("engine_rpm").alias("engine_rpm_avg"),
        exact_mean("brake_pressure").alias("brake_pressure"),
    )


def sensor_means(periodic: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Means of five periodic readings over all of a day's rows, per vehicle and day."""
    rows = _days(periodic, first, last or first)
    return rows.groupBy("vehicle_id", "local_date").agg(
        *[exact_mean(src).alias(name) for name, src in SENSOR_FEATURES.items()]
    )


def counter_deltas(engine: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Maximum minus minimum of six cumulative counters over all engine rows of the day."""
    rows = _days(engine, first, last or first)
    return rows.groupBy("vehicle_id", "local_date").agg(
        *[(F.max(src) - F.min(src)).alias(name) for name, src in COUNTER_FEATURES.items()]
    )


def engine_starts(engine: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Rows with ignition exactly ``'ON'`` per vehicle and day (rows, not switch-ons)."""
    rows = _days(engine, first, last or first)
    return rows.groupBy("vehicle_id", "local_date").agg(
        F.count_if(ignition_on()).alias("engine_start_count")
    )


def sudden_counts(sudden: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Harsh accelerations per vehicle and day, repeats counted."""
    rows = _days(sudden, first, last or first)
    return rows.groupBy("vehicle_id", "local_date").agg(F.count(F.lit(1)).alias("suddenacc_count"))


def _daily_parts(
    realtime: DataFrame,
    periodic: DataFrame,
    engine: DataFrame,
    sudden: DataFrame,
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """One wide row per input row holding its contribution to the day's aggregates."""
    key = [F.col("vehicle_id"), F.col("local_date"), F.col("timestamp")]
    one = F.lit(1).cast("long")
    drive = _days(realtime, first, last).where(is_driving() & F.col("vehicle_id").isNotNull())
    drive = drive.select(
        *key,
        F.col("engine_rpm").alias("rpm"),
        F.col("brake_pressure").alias("bp"),
    )
    sensors = _days(periodic, first, last).where(F.col("vehicle_id").isNotNull())
    sensors = sensors.select(*key, *[F.col(src).alias(f"s_{name}") for name, src in SENSOR_FEATURES.items()])
    eng = _days(engine, first, last).select(
        *key,
        one.alias("engine_rows"),
        F.when(ignition_on(), one).otherwise(F.lit(0).cast("long")).alias("on_rows"),
        *[F.col(src).alias(f"c_{name}") for name, src in COUNTER_FEATURES.items()],
    )
    acc = _days(sudden, first, last).where(F.col("vehicle_id").isNotNull())
    acc = acc.select(*key, one.alias("sudden_rows"))
    return (
        drive.unionByName(sensors, allowMissingColumns=True)
        .unionByName(eng, allowMissingColumns=True)
        .unionByName(acc, allowMissingColumns=True)
    )


def daily_aggregates(
    realtime: DataFrame,
    periodic: DataFrame,
    engine: DataFrame,
    sudden: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
) -> DataFrame:
    """Sums, counts, maxima and minima per (vehicle_id, local_date): the mergeable state the
    features are projected from. Works on batch and streaming inputs alike."""
    last = last or first
    parts = _daily_parts(realtime, periodic, engine, sudden, first, last)
    return parts.groupBy("vehicle_id", "local_date").agg(*daily_aggregate_columns())


def daily_aggregate_columns() -> list[Column]:
    """The aggregate expressions of :func:`daily_aggregates`, for other groupings of the parts."""
    return [
        F.sum("engine_rows").alias("engine_rows"),
        F.sum("rpm").alias("rpm_sum"),
        F.count("rpm").alias("rpm_n"),
        exact_sum("bp").alias("bp_sum"),
        F.count("bp").alias("bp_n"),
        *[exact_sum(f"s_{name}").alias(f"{name}_sum") for name in SENSOR_FEATURES],
        *[F.count(f"s_{name}").alias(f"{name}_n") for name in SENSOR_FEATURES],
        *[(F.max(f"c_{name}") - F.min(f"c_{name}")).alias(name) for name in COUNTER_FEATURES],
        F.sum("on_rows").alias("engine_start_count"),
        F.sum("sudden_rows").alias("suddenacc_count"),
    ]


def daily_parts(
    realtime: DataFrame,
    periodic: DataFrame,
    engine: DataFrame,
    sudden: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
) -> DataFrame:
    """The unioned per-row contributions (with ``vehicle_id``, ``local_date``, ``timestamp``)
    that :func:`daily_aggregates` groups."""
    return _daily_parts(realtime, periodic, engine, sudden, first, last or first)


def features_from_aggregates(agg: DataFrame) -> DataFrame:
    """The 17 feature columns of the vehicle-days that have engine rows, defaults filled."""
    zero_l = F.lit(0).cast("long")

    def dflt(name: str) -> Column:
        return F.lit(FEATURE_DEFAULTS.get(name, 0.0))

    return agg.where(F.col("engine_rows").isNotNull()).select(
        F.col("vehicle_id"),
        F.col("local_date").alias("analysis_date"),
        F.coalesce(int_div("rpm_sum", "rpm_n"), zero_l).alias("engine_rpm_avg"),
        *[
            F.coalesce(mean_of(f"{name}_sum", f"{name}_n"), dflt(name)).alias(name)
            for name in SENSOR_FEATURES
        ],
        *[F.coalesce(F.col(name), zero_l).alias(name) for name in COUNTER_FEATURES],
        F.coalesce(F.col("engine_start_count"), zero_l).alias("engine_start_count"),
        F.coalesce(F.col("suddenacc_count"), zero_l).alias("suddenacc_count"),
        F.coalesce(mean_of("bp_sum", "bp_n"), dflt("brake_pressure")).alias("brake_pressure"),
    )


def daily_features(
    realtime: DataFrame,
    periodic: DataFrame,
    engine: DataFrame,
    sudden: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
) -> DataFrame:
    """The 17-column daily feature table for local days ``first`` through ``last``.

    One row per (vehicle_id, analysis_date) with engine rows that day; the NULL id forms one
    group. Missing values take the defaults: brake pressure 30, battery 13.5, ambient 20, all
    else 0.
    """
    return features_from_aggregates(
        daily_aggregates(realtime, periodic, engine, sudden, first, last)
    )
