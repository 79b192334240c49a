"""Reference SQL (DuckDB dialect) for the score, habit and event reports.

Reports on scores and habits are stated over two views that hold the library's own results: ``daily_scores``
and ``driving_habits``, for all days and months of the sample range. ``all_daily_scores`` has every stored day.
"""

from __future__ import annotations

_SCORES = "(SELECT * FROM daily_scores WHERE vehicle_id IS NOT NULL)"
_HABITS = "(SELECT * FROM driving_habits WHERE vehicle_id IS NOT NULL)"
_SUBSYSTEMS = [
    "engine_powertrain_score",
    "transmission_drivetrain_score",
    "brake_suspension_score",
    "adas_safety_score",
    "electrical_battery_score",
    "other_score",
]

SCORE_CHANGE_SQL = f"""
SELECT vehicle_id, analysis_date, final_score,
       lag(analysis_date) OVER w AS prev_date,
       lag(final_score) OVER w AS prev_final_score,
       final_score - lag(final_score) OVER w AS change
FROM {_SCORES}
WINDOW w AS (PARTITION BY vehicle_id ORDER BY analysis_date)
"""

MONTHLY_SCORE_SUMMARY_SQL = f"""
SELECT vehicle_id, CAST(date_trunc('month', analysis_date) AS DATE) AS analysis_month,
       count(*) AS days_scored, avg(final_score) AS avg_final_score,
       min(final_score) AS min_final_score, max(final_score) AS max_final_score
FROM {_SCORES} GROUP BY ALL
"""

FLEET_DAILY_SUMMARY_SQL = f"""
SELECT analysis_date, count(*) AS vehicles, avg(final_score) AS avg_final_score,
       {', '.join(f'avg({c}) AS avg_{c}' for c in _SUBSYSTEMS)}
FROM {_SCORES} GROUP BY ALL
"""

FLEET_MONTHLY_HABITS_SQL = f"""
SELECT analysis_month, count(*) AS vehicles,
       CAST(sum(acceleration_events) AS BIGINT) AS total_acceleration_events,
       CAST(sum(lane_departure_events) AS BIGINT) AS total_lane_departure_events,
       avg(night_drive_ratio) AS avg_night_drive_ratio,
       avg(avg_drive_duration_minutes) AS avg_drive_duration_minutes,
       avg(avg_speed) AS avg_speed, avg(avg_distance) AS avg_distance
FROM {_HABITS} GROUP BY ALL
"""

TOP_NIGHT_DRIVERS_SQL = f"""
SELECT analysis_month, CAST(rank AS INTEGER) AS rank, vehicle_id, night_drive_ratio FROM (
    SELECT *, row_number() OVER (
        PARTITION BY analysis_month ORDER BY night_drive_ratio DESC, vehicle_id ASC) AS rank
    FROM {_HABITS}
) WHERE rank <= 10
"""

WORST_VEHICLES_DAILY_SQL = f"""
SELECT analysis_date, CAST(rank AS INTEGER) AS rank, vehicle_id, final_score FROM (
    SELECT *, row_number() OVER (
        PARTITION BY analysis_date ORDER BY final_score ASC, vehicle_id ASC) AS rank
    FROM {_SCORES}
) WHERE rank <= 5
"""

VEHICLE_MONTHLY_REPORT_SQL = f"""
WITH summary AS ({MONTHLY_SCORE_SUMMARY_SQL})
SELECT COALESCE(h.vehicle_id, s.vehicle_id) AS vehicle_id,
       COALESCE(h.analysis_month, s.analysis_month) AS analysis_month,
       h.acceleration_events, h.lane_departure_events, h.night_drive_ratio,
       h.avg_drive_duration_minutes, h.avg_speed, h.avg_distance,
       s.days_scored, s.avg_final_score
FROM {_HABITS} h FULL OUTER JOIN summary s
  ON h.vehicle_id = s.vehicle_id AND h.analysis_month = s.analysis_month
"""

COLLISION_MONTHLY_SQL = """
WITH ev AS (
    SELECT vehicle_id, timestamp, max(damage) AS damage FROM collision
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
)
SELECT vehicle_id, CAST(date_trunc('month', timestamp + INTERVAL 9 HOUR) AS DATE) AS local_month,
       count(*) AS collision_count, max(damage) AS max_damage
FROM ev GROUP BY ALL
"""

COLLISION_CONTEXT_SQL = f"""
WITH ev AS (
    SELECT DISTINCT vehicle_id, timestamp AS t FROM collision
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
), sc AS {_SCORES}
SELECT ev.vehicle_id, ev.t AS collision_time,
    (SELECT count(*) FROM sudden_acceleration s
      WHERE s.vehicle_id = ev.vehicle_id
        AND s.timestamp BETWEEN ev.t - INTERVAL 600 SECOND AND ev.t) AS sudden_before,
    (SELECT max(r.vehicle_speed) FROM realtime_data r
      WHERE r.vehicle_id = ev.vehicle_id
        AND r.timestamp = (SELECT max(r2.timestamp) FROM realtime_data r2
                            WHERE r2.vehicle_id = ev.vehicle_id
                              AND r2.timestamp BETWEEN ev.t - INTERVAL 60 SECOND AND ev.t)) AS last_speed,
    (SELECT sc.final_score FROM sc
      WHERE sc.vehicle_id = ev.vehicle_id
        AND sc.analysis_date = CAST(ev.t + INTERVAL 9 HOUR AS DATE)) AS final_score
FROM ev
"""

DRIVE_SESSIONS_SQL = """
WITH per_ts AS (
    SELECT vehicle_id, timestamp, count(*) AS n, max(vehicle_speed) AS mx FROM realtime_data
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL AND engine_status_ignition = 'ON'
    GROUP BY ALL
), flagged AS (
    SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                     OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 600000000
                   THEN 1 ELSE 0 END AS st
    FROM per_ts WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp)
), numbered AS (
    SELECT *, sum(st) OVER (PARTITION BY vehicle_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid
    FROM flagged
)
SELECT vehicle_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       CAST(sum(n) AS BIGINT) AS samples, max(mx) AS max_speed
FROM numbered GROUP BY vehicle_id, sid
"""

SCORE_TREND_SQL = """
WITH pts AS (
    SELECT vehicle_id, final_score AS y,
           CAST(analysis_date - min(analysis_date) OVER (PARTITION BY vehicle_id) AS DOUBLE) AS x
    FROM all_daily_scores WHERE vehicle_id IS NOT NULL
)
SELECT vehicle_id, count(*) AS days_scored, regr_slope(y, x) AS score_slope_per_day,
       avg(y) AS avg_final_score, min(y) AS min_final_score, max(y) AS max_final_score
FROM pts GROUP BY vehicle_id HAVING count(*) >= 5
"""
