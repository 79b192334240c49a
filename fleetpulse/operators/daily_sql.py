"""Reference SQL (DuckDB dialect) for the daily aggregates of single tables.

Tests run the statements over the same Parquet tables, registered as views under their table names.
Constants hold the sample day. Means of readings are exact: readings are summed as DECIMAL(38,9), the sum
is rounded once to DOUBLE and divided by the count, so the result does not depend on summation order.
"""

from __future__ import annotations

_LOCAL_DATE = "CAST(timestamp + INTERVAL 9 HOUR AS DATE)"


def _component(day: str, body: str) -> str:
    return body.replace("{period}", f"{_LOCAL_DATE} = DATE '{day}'")


DAY = "2024-01-15"

DRIVING_MEANS_SQL = _component(
    DAY,
    """
SELECT vehicle_id,
       CAST(sum(engine_rpm) // count(engine_rpm) AS BIGINT) AS engine_rpm_avg,
       CAST(sum(CAST(brake_pressure AS DECIMAL(38,9))) AS DOUBLE) / count(brake_pressure) AS brake_pressure
FROM realtime_data
WHERE {period} AND gear_position_mode = 'D' AND vehicle_speed > 1 AND engine_status_ignition = 'ON'
GROUP BY vehicle_id
""",
)

SENSOR_MEANS_SQL = _component(
    DAY,
    """
SELECT vehicle_id,
       CAST(sum(CAST(engine_coolant_temp AS DECIMAL(38,9))) AS DOUBLE) / count(engine_coolant_temp) AS engine_coolant_temp_avg,
       CAST(sum(CAST(transmission_oil_temp AS DECIMAL(38,9))) AS DOUBLE) / count(transmission_oil_temp) AS transmission_oil_temp_avg,
       CAST(sum(CAST(battery_voltage AS DECIMAL(38,9))) AS DOUBLE) / count(battery_voltage) AS battery_voltage_avg,
       CAST(sum(CAST(alternator_output AS DECIMAL(38,9))) AS DOUBLE) / count(alternator_output) AS alternator_output_avg,
       CAST(sum(CAST(temperature_ambient AS DECIMAL(38,9))) AS DOUBLE) / count(temperature_ambient) AS temperature_ambient_avg
FROM periodic_data
WHERE {period}
GROUP BY vehicle_id
""",
)

COUNTER_DELTAS_SQL = _component(
    DAY,
    """
SELECT vehicle_id,
       max(dct_count) - min(dct_count) AS dtc_count,
       max(transmission_gear_change_count) - min(transmission_gear_change_count) AS gear_change_count,
       max(abs_activation_count) - min(abs_activation_count) AS abs_activation_count,
       max(suspension_shock_count) - min(suspension_shock_count) AS suspension_shock_count,
       max(adas_sensor_fault_count) - min(adas_sensor_fault_count) AS adas_sensor_fault_count,
       max(aeb_activation_count) - min(aeb_activation_count) AS aeb_activation_count
FROM engine_status
WHERE {period}
GROUP BY vehicle_id
""",
)

ENGINE_STARTS_SQL = _component(
    DAY,
    """
SELECT vehicle_id, count(CASE WHEN engine_status_ignition = 'ON' THEN 1 END) AS engine_start_count
FROM engine_status
WHERE {period}
GROUP BY vehicle_id
""",
)

SUDDEN_COUNTS_SQL = _component(
    DAY,
    """
SELECT vehicle_id, count(*) AS suddenacc_count
FROM sudden_acceleration
WHERE {period}
GROUP BY vehicle_id
""",
)
