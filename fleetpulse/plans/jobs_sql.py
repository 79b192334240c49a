"""Reference SQL (DuckDB dialect) for the lake scans and reloads.

A reload returns the table it wrote as read back, so its statement says which source rows it keeps. The
lake folder of a row is the UTC date of ``landed_at``.
"""

from __future__ import annotations

_LD = "CAST(timestamp + INTERVAL 9 HOUR AS DATE)"
_FOLDER = "CAST(landed_at AS DATE)"

ENGINE_COLUMNS = (
    "vehicle_id, vehicle_speed, gear_position_mode, inclination_sensor, side_brake_status, "
    "engine_status_ignition, timestamp, dct_count, transmission_gear_change_count, "
    "abs_activation_count, suspension_shock_count, adas_sensor_fault_count, aeb_activation_count, "
    "total_distance, line_departure_warning_cont"
)
SUDDEN_COLUMNS = "vehicle_id, vehicle_speed, throttle_position, gear_position_mode, timestamp"


def _day_rule(table: str) -> str:
    """Rows a reload of their local day reads: filed on that day or the day before."""
    return f"(SELECT * FROM {table} WHERE {_FOLDER} IN ({_LD}, {_LD} - 1))"


def _month_rule(table: str) -> str:
    """Rows a reload of their local month reads: filed from the day before it to its last day."""
    return (
        f"(SELECT * FROM {table} WHERE {_FOLDER} BETWEEN "
        f"CAST(date_trunc('month', {_LD}) AS DATE) - 1 AND last_day({_LD}))"
    )


SCAN_DAY_SQL = f"SELECT * FROM engine_status WHERE {_FOLDER} = DATE '2024-01-15'"

SCAN_MONTH_SQL = (
    "SELECT * FROM sudden_acceleration "
    "WHERE landed_at >= TIMESTAMP '2024-01-01' AND landed_at < TIMESTAMP '2024-02-01'"
)

RELOAD_DAY_SQL = f"""
SELECT {ENGINE_COLUMNS}, {_LD} AS local_date
FROM {_day_rule('engine_status')}
WHERE {_LD} BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
"""

RELOAD_MONTH_SQL = f"""
SELECT {SUDDEN_COLUMNS}, {_LD} AS local_date
FROM {_month_rule('sudden_acceleration')}
WHERE {_LD} BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
"""
