"""Declared schemas of the raw telemetry tables and of the results built from them.

Every raw table is a flat, keyless table whose columns are all nullable. The lake copy of
each table carries one extra column, ``landed_at``: the UTC time the row was written to the
lake. Result schemas list columns in the order the serving tables expose them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
TS = T.TimestampNTZType()
DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared columns of the six raw tables, in declared order.
RAW_TABLES: dict[str, T.StructType] = {
    "realtime_data": _struct(
        ("vehicle_id", S),
        ("vehicle_speed", D),
        ("engine_rpm", L),
        ("engine_status_ignition", S),
        ("throttle_position", D),
        ("wheel_speed_front_left", D),
        ("wheel_speed_front_right", D),
        ("wheel_speed_rear_left", D),
        ("wheel_speed_rear_right", D),
        ("gear_position_mode", S),
        ("gear_position_current_gear", L),
        ("engine_temp", D),
        ("coolant_temp", D),
        ("side_brake_status", S),
        ("brake_pressure", D),
        ("timestamp", TS),
    ),
    "periodic_data": _struct(
        ("vehicle_id", S),
        ("location_latitude", D),
        ("location_longitude", D),
        ("location_altitude", D),
        ("temperature_cabin", D),
        ("temperature_ambient", D),
        ("alternator_output", D),
        ("battery_voltage", D),
        ("tpms_front_left", D),
        ("tpms_front_right", D),
        ("tpms_rear_left", D),
        ("tpms_rear_right", D),
        ("accelerometer_x", D),
        ("accelerometer_y", D),
        ("accelerometer_z", D),
        ("fuel_level", D),
        ("engine_coolant_temp", D),
        ("transmission_oil_temp", D),
        ("timestamp", TS),
    ),
    "collision": _struct(
        ("vehicle_id", S),
        ("damage", D),
        ("timestamp", TS),
    ),
    "sudden_acceleration": _struct(
        ("vehicle_id", S),
        ("vehicle_speed", D),
        ("throttle_position", D),
        ("gear_position_mode", S),
        ("timestamp", TS),
    ),
    "engine_status": _struct(
        ("vehicle_id", S),
        ("vehicle_speed", D),
        ("gear_position_mode", S),
        ("inclination_sensor", D),
        ("side_brake_status", S),
        ("engine_status_ignition", S),
        ("timestamp", TS),
        ("dct_count", L),
        ("transmission_gear_change_count", L),
        ("abs_activation_count", L),
        ("suspension_shock_count", L),
        ("adas_sensor_fault_count", L),
        ("aeb_activation_count", L),
        ("total_distance", L),
        ("line_departure_warning_cont", L),
    ),
    "warning_light": _struct(
        ("vehicle_id", S),
        ("type", S),
        ("timestamp", TS),
    ),
}

# The fleet owner's list of vehicles, one row each.
VEHICLE_REGISTER = _struct(
    ("vehicle_id", S),
    ("model", S),
    ("unit_installed_on", DT),
    ("unit_replaced_on", DT),
    ("left_fleet_on", DT),
)

# Lake path prefix of each dataset the jobs load, below ``<lake root>/curated/``.
LAKE_PREFIXES: dict[str, str] = {
    "realtime_data": "realtime",
    "periodic_data": "periodic",
    "engine_status": "event/engine_status",
    "sudden_acceleration": "event/sudden_acceleration",
    "collision": "event/collision",
    "warning_light": "event/warning_light",
}

# Declared maximum string lengths (VARCHAR(n), counted in UTF-8 bytes) of the raw tables.
DECLARED_LENGTHS: dict[str, dict[str, int]] = {
    "realtime_data": {
        "vehicle_id": 128,
        "engine_status_ignition": 16,
        "gear_position_mode": 16,
        "side_brake_status": 8,
    },
    "periodic_data": {"vehicle_id": 128},
    "collision": {"vehicle_id": 128},
    "sudden_acceleration": {"vehicle_id": 128, "gear_position_mode": 16},
    "engine_status": {
        "vehicle_id": 128,
        "gear_position_mode": 16,
        "side_brake_status": 8,
        "engine_status_ignition": 16,
    },
    "warning_light": {"vehicle_id": 128, "type": 32},
}

LANDED_AT = "landed_at"

# The eight cumulative counters of engine_status, named as stored.
ENGINE_COUNTERS: list[str] = [
    "dct_count",
    "transmission_gear_change_count",
    "abs_activation_count",
    "suspension_shock_count",
    "adas_sensor_fault_count",
    "aeb_activation_count",
    "total_distance",
    "line_departure_warning_cont",
]


def lake_schema(table: str) -> T.StructType:
    """Declared columns of a raw table followed by its landing time."""
    return T.StructType(RAW_TABLES[table].fields + [T.StructField(LANDED_AT, TS, True)])


def warehouse_schema(table: str) -> T.StructType:
    """Declared columns of a warehouse copy, partitioned by local month and local date."""
    return T.StructType(
        RAW_TABLES[table].fields
        + [T.StructField("local_month", DT, True), T.StructField("local_date", DT, True)]
    )


FEATURES = _struct(
    ("vehicle_id", S),
    ("analysis_date", DT),
    ("engine_rpm_avg", L),
    ("engine_coolant_temp_avg", D),
    ("transmission_oil_temp_avg", D),
    ("battery_voltage_avg", D),
    ("alternator_output_avg", D),
    ("temperature_ambient_avg", D),
    ("dtc_count", L),
    ("gear_change_count", L),
    ("abs_activation_count", L),
    ("suspension_shock_count", L),
    ("adas_sensor_fault_count", L),
    ("aeb_activation_count", L),
    ("engine_start_count", L),
    ("suddenacc_count", L),
    ("brake_pressure", D),
)

SUBSYSTEM_SCORES: list[str] = [
    "engine_powertrain_score",
    "transmission_drivetrain_score",
    "brake_suspension_score",
    "adas_safety_score",
    "electrical_battery_score",
    "other_score",
]

DAILY_SCORES = T.StructType(
    [f for f in FEATURES.fields if f.name != "brake_pressure"]
    + [T.StructField("final_score", D, True)]
    + [T.StructField(name, D, True) for name in SUBSYSTEM_SCORES]
)

HABITS = _struct(
    ("vehicle_id", S),
    ("analysis_month", DT),
    ("acceleration_events", L),
    ("lane_departure_events", L),
    ("night_drive_ratio", D),
    ("avg_drive_duration_minutes", D),
    ("avg_speed", D),
    ("avg_distance", D),
)

DAILY_SCORE_KEYS = ["vehicle_id", "analysis_date"]
HABIT_KEYS = ["vehicle_id", "analysis_month"]
