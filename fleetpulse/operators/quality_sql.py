"""Reference SQL (DuckDB dialect) for the data-quality reports.

Ordered reports use plain ``LAG`` windows over whole keys here, an independent formulation of the
time-bucketed Spark plans.
"""

from __future__ import annotations

from fleetpulse.schemas import DECLARED_LENGTHS, ENGINE_COUNTERS

_LD = "CAST(timestamp + INTERVAL 9 HOUR AS DATE)"
_ALL = [
    "realtime_data",
    "periodic_data",
    "engine_status",
    "sudden_acceleration",
    "collision",
    "warning_light",
]
_DAILY = ["realtime_data", "periodic_data", "engine_status", "sudden_acceleration"]
_RANGE = "BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'"

REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       (SELECT count(*) FROM {t}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM {t})) AS distinct_readings"""
    for t in _ALL
)

DEDUPE_ENGINE_STATUS_SQL = """
SELECT * EXCLUDE (landed_at), min(landed_at) AS landed_at
FROM engine_status GROUP BY ALL
"""

LATE_ROWS_BY_DAY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, ld AS local_date, count(*) AS row_count,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) NOT IN (ld, ld - 1)) AS missed_count
FROM (SELECT *, {_LD} AS ld FROM {t}) WHERE ld {_RANGE} GROUP BY ld"""
    for t in _DAILY
)

_LONG = "\n    UNION ALL\n    ".join(
    f"SELECT vehicle_id, timestamp, '{c}' AS counter_name, {c} AS value FROM engine_status"
    for c in ENGINE_COUNTERS
)

COUNTER_RESETS_SQL = f"""
WITH long AS (
    {_LONG}
), per_ts AS (
    SELECT vehicle_id, counter_name, timestamp, min(value) AS lo, max(value) AS hi
    FROM long
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
), seq AS (
    SELECT *, lag(hi) OVER (PARTITION BY vehicle_id, counter_name ORDER BY timestamp) AS prev_hi
    FROM per_ts
)
SELECT vehicle_id, counter_name, count(*) AS reset_count
FROM seq WHERE lo < prev_hi GROUP BY ALL
"""

_IDS = "\n    UNION ALL ".join(f"SELECT vehicle_id FROM {t}" for t in _ALL)

ID_VARIANTS_SQL = f"""
WITH ids AS (
    {_IDS}
), counted AS (
    SELECT vehicle_id AS raw_id, count(*) AS row_count FROM ids
    WHERE vehicle_id IS NOT NULL GROUP BY 1
), keyed AS (
    SELECT upper(trim(raw_id)) AS canonical_id, raw_id, row_count FROM counted
)
SELECT canonical_id, raw_id, row_count FROM keyed
WHERE canonical_id IN (SELECT canonical_id FROM keyed GROUP BY 1 HAVING count(*) >= 2)
"""

_COVER = "\n    UNION ALL ".join(
    f"SELECT vehicle_id, {_LD} AS d, '{t}' AS src FROM {t}" for t in _DAILY
)

TABLE_COVERAGE_SQL = f"""
WITH u AS (
    {_COVER}
)
SELECT vehicle_id, d AS local_date,
       bool_or(src = 'engine_status') AS has_engine,
       bool_or(src = 'realtime_data') AS has_realtime,
       bool_or(src = 'periodic_data') AS has_periodic,
       bool_or(src = 'sudden_acceleration') AS has_sudden,
       bool_or(src = 'engine_status') AS scored
FROM u WHERE vehicle_id IS NOT NULL AND d {_RANGE}
GROUP BY ALL
"""

IGNITION_CYCLES_SQL = f"""
WITH per_ts AS (
    SELECT vehicle_id, {_LD} AS d, timestamp,
           count(*) FILTER (WHERE engine_status_ignition = 'ON') AS on_rows
    FROM engine_status
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL AND {_LD} {_RANGE}
    GROUP BY ALL
), seq AS (
    SELECT *, lag(on_rows > 0) OVER (PARTITION BY vehicle_id, d ORDER BY timestamp) AS prev_on
    FROM per_ts
)
SELECT vehicle_id, d AS local_date, CAST(sum(on_rows) AS BIGINT) AS on_rows,
       count(*) FILTER (WHERE on_rows > 0 AND (prev_on IS NULL OR NOT prev_on)) AS start_count
FROM seq GROUP BY ALL
"""

QUARANTINE_OVERSIZE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, vehicle_id, timestamp, landed_at, '{c}' AS column_name,
       CAST(strlen({c}) AS INTEGER) AS byte_length
FROM {t} WHERE strlen({c}) > {n}"""
    for t, cols in DECLARED_LENGTHS.items()
    for c, n in cols.items()
)

_LONG_DAYS = "\n    UNION ALL\n    ".join(
    f"SELECT vehicle_id, timestamp, {_LD} AS d, '{c}' AS counter_name, {c} AS value FROM engine_status"
    for c in ENGINE_COUNTERS
)

COUNTER_GROWTH_SQL = f"""
WITH long AS (
    {_LONG_DAYS}
), per_ts AS (
    SELECT vehicle_id, counter_name, d, timestamp, min(value) AS lo, max(value) AS hi
    FROM long
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
), seq AS (
    SELECT *, lag(hi) OVER (PARTITION BY vehicle_id, counter_name, d ORDER BY timestamp) AS prev_hi
    FROM per_ts
)
SELECT vehicle_id, d AS local_date, counter_name,
       max(hi) - min(lo) AS max_minus_min,
       CAST(COALESCE(sum(CASE WHEN hi > prev_hi THEN hi - prev_hi END), 0) AS BIGINT) AS forward_growth,
       count(*) FILTER (WHERE lo < prev_hi) AS resets
FROM seq GROUP BY ALL
"""
