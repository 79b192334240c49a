"""Output columns and types of every report, run on the smallest sample tables."""

from __future__ import annotations

import pytest

from fleetpulse import entrypoints as E

OUTPUT_SCHEMAS = {
    "aligned_telemetry": "vehicle_id string, timestamp timestamp_ntz, vehicle_speed double, engine_rpm bigint, brake_pressure double, gear_position_mode string, engine_status_ignition string, periodic_at timestamp_ntz, engine_coolant_temp double, transmission_oil_temp double, battery_voltage double, alternator_output double, temperature_ambient double, engine_at timestamp_ntz, dct_count bigint, transmission_gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, total_distance bigint, line_departure_warning_cont bigint",
    "score_shifts": "vehicle_id string, level_from date, level_to date, days bigint, mean_score double, change double",
    "warning_sequences": "first_light string, second_light string, third_light string, vehicles bigint, collision_vehicles bigint, collision_share double",
    "similar_vehicles": "vehicle_id string, rank int, neighbour_id string, distance double",
    "warning_survival": "light_type string, days int, at_risk bigint, returned bigint, survival double",
    "rolling_active_vehicles": "local_date date, active_7_days bigint, active_28_days bigint",
    "register_audit": "vehicle_id string, finding string, finding_date date",
    "model_normalised_report": "vehicle_id string, analysis_month date, model string, peers bigint, acceleration_events_vs_model double, lane_departure_events_vs_model double, night_drive_ratio_vs_model double, avg_drive_duration_minutes_vs_model double, avg_speed_vs_model double, avg_distance_vs_model double, avg_final_score_vs_model double",
    "score_trend": "vehicle_id string, days_scored bigint, score_slope_per_day double, avg_final_score double, min_final_score double, max_final_score double",
    "counter_growth": "vehicle_id string, local_date date, counter_name string, max_minus_min bigint, forward_growth bigint, resets bigint",
    "driving_means": "vehicle_id string, engine_rpm_avg bigint, brake_pressure double",
    "sensor_means": "vehicle_id string, engine_coolant_temp_avg double, transmission_oil_temp_avg double, battery_voltage_avg double, alternator_output_avg double, temperature_ambient_avg double",
    "counter_deltas": "vehicle_id string, dtc_count bigint, gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint",
    "engine_starts": "vehicle_id string, engine_start_count bigint",
    "sudden_counts": "vehicle_id string, suddenacc_count bigint",
    "daily_features": "vehicle_id string, analysis_date date, engine_rpm_avg bigint, engine_coolant_temp_avg double, transmission_oil_temp_avg double, battery_voltage_avg double, alternator_output_avg double, temperature_ambient_avg double, dtc_count bigint, gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, engine_start_count bigint, suddenacc_count bigint, brake_pressure double",
    "daily_features_range": "vehicle_id string, analysis_date date, engine_rpm_avg bigint, engine_coolant_temp_avg double, transmission_oil_temp_avg double, battery_voltage_avg double, alternator_output_avg double, temperature_ambient_avg double, dtc_count bigint, gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, engine_start_count bigint, suddenacc_count bigint, brake_pressure double",
    "score_engine": "vehicle_id string, analysis_date date, engine_powertrain_score double",
    "score_transmission": "vehicle_id string, analysis_date date, transmission_drivetrain_score double",
    "score_brake": "vehicle_id string, analysis_date date, brake_suspension_score double",
    "score_adas": "vehicle_id string, analysis_date date, adas_safety_score double",
    "score_electrical": "vehicle_id string, analysis_date date, electrical_battery_score double",
    "score_other": "vehicle_id string, analysis_date date, other_score double",
    "daily_scores": "vehicle_id string, analysis_date date, engine_rpm_avg bigint, engine_coolant_temp_avg double, transmission_oil_temp_avg double, battery_voltage_avg double, alternator_output_avg double, temperature_ambient_avg double, dtc_count bigint, gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, engine_start_count bigint, suddenacc_count bigint, final_score double, engine_powertrain_score double, transmission_drivetrain_score double, brake_suspension_score double, adas_safety_score double, electrical_battery_score double, other_score double",
    "daily_scores_range": "vehicle_id string, analysis_date date, engine_rpm_avg bigint, engine_coolant_temp_avg double, transmission_oil_temp_avg double, battery_voltage_avg double, alternator_output_avg double, temperature_ambient_avg double, dtc_count bigint, gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, engine_start_count bigint, suddenacc_count bigint, final_score double, engine_powertrain_score double, transmission_drivetrain_score double, brake_suspension_score double, adas_safety_score double, electrical_battery_score double, other_score double",
    "acceleration_events": "vehicle_id string, acceleration_events bigint",
    "lane_departures": "vehicle_id string, lane_departure_events bigint",
    "night_ratio": "vehicle_id string, night_drive_ratio double",
    "trips": "vehicle_id string, trip_id bigint, trip_date date, start_time timestamp_ntz, end_time timestamp_ntz",
    "trip_duration": "vehicle_id string, avg_drive_duration_minutes double",
    "mean_speed": "vehicle_id string, avg_speed double",
    "trip_distance": "vehicle_id string, n_trips bigint, avg_distance double",
    "monthly_habits": "vehicle_id string, analysis_month date, acceleration_events bigint, lane_departure_events bigint, night_drive_ratio double, avg_drive_duration_minutes double, avg_speed double, avg_distance double",
    "monthly_habits_range": "vehicle_id string, analysis_month date, acceleration_events bigint, lane_departure_events bigint, night_drive_ratio double, avg_drive_duration_minutes double, avg_speed double, avg_distance double",
    "local_periods": "vehicle_id string, timestamp timestamp_ntz, local_time timestamp_ntz, local_date date, local_month date, local_hour int, is_night boolean",
    "scan_day": "vehicle_id string, vehicle_speed double, gear_position_mode string, inclination_sensor double, side_brake_status string, engine_status_ignition string, timestamp timestamp_ntz, dct_count bigint, transmission_gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, total_distance bigint, line_departure_warning_cont bigint, landed_at timestamp_ntz",
    "scan_month": "vehicle_id string, vehicle_speed double, throttle_position double, gear_position_mode string, timestamp timestamp_ntz, landed_at timestamp_ntz",
    "reload_day": "vehicle_id string, vehicle_speed double, gear_position_mode string, inclination_sensor double, side_brake_status string, engine_status_ignition string, timestamp timestamp_ntz, dct_count bigint, transmission_gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, total_distance bigint, line_departure_warning_cont bigint, local_date date",
    "reload_month": "vehicle_id string, vehicle_speed double, throttle_position double, gear_position_mode string, timestamp timestamp_ntz, local_date date",
    "replace_features_table": "vehicle_id string, analysis_date date, engine_rpm_avg bigint, engine_coolant_temp_avg double, transmission_oil_temp_avg double, battery_voltage_avg double, alternator_output_avg double, temperature_ambient_avg double, dtc_count bigint, gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, engine_start_count bigint, suddenacc_count bigint, brake_pressure double",
    "replace_habit_month": "vehicle_id string, analysis_month date, acceleration_events bigint, lane_departure_events bigint, night_drive_ratio double, avg_drive_duration_minutes double, avg_speed double, avg_distance double",
    "upsert_scores": "vehicle_id string, analysis_date date, engine_rpm_avg bigint, engine_coolant_temp_avg double, transmission_oil_temp_avg double, battery_voltage_avg double, alternator_output_avg double, temperature_ambient_avg double, dtc_count bigint, gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, engine_start_count bigint, suddenacc_count bigint, final_score double, engine_powertrain_score double, transmission_drivetrain_score double, brake_suspension_score double, adas_safety_score double, electrical_battery_score double, other_score double",
    "upsert_habits": "vehicle_id string, analysis_month date, acceleration_events bigint, lane_departure_events bigint, night_drive_ratio double, avg_drive_duration_minutes double, avg_speed double, avg_distance double",
    "daily_score_job": "vehicle_id string, analysis_date date, engine_rpm_avg bigint, engine_coolant_temp_avg double, transmission_oil_temp_avg double, battery_voltage_avg double, alternator_output_avg double, temperature_ambient_avg double, dtc_count bigint, gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, engine_start_count bigint, suddenacc_count bigint, final_score double, engine_powertrain_score double, transmission_drivetrain_score double, brake_suspension_score double, adas_safety_score double, electrical_battery_score double, other_score double",
    "monthly_habit_job": "vehicle_id string, analysis_month date, acceleration_events bigint, lane_departure_events bigint, night_drive_ratio double, avg_drive_duration_minutes double, avg_speed double, avg_distance double",
    "daily_score_backfill": "vehicle_id string, analysis_date date, engine_rpm_avg bigint, engine_coolant_temp_avg double, transmission_oil_temp_avg double, battery_voltage_avg double, alternator_output_avg double, temperature_ambient_avg double, dtc_count bigint, gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, engine_start_count bigint, suddenacc_count bigint, final_score double, engine_powertrain_score double, transmission_drivetrain_score double, brake_suspension_score double, adas_safety_score double, electrical_battery_score double, other_score double",
    "monthly_habit_backfill": "vehicle_id string, analysis_month date, acceleration_events bigint, lane_departure_events bigint, night_drive_ratio double, avg_drive_duration_minutes double, avg_speed double, avg_distance double",
    "repeated_rows": "table_name string, total_rows bigint, distinct_rows bigint, distinct_readings bigint",
    "dedupe_engine_status": "vehicle_id string, vehicle_speed double, gear_position_mode string, inclination_sensor double, side_brake_status string, engine_status_ignition string, timestamp timestamp_ntz, dct_count bigint, transmission_gear_change_count bigint, abs_activation_count bigint, suspension_shock_count bigint, adas_sensor_fault_count bigint, aeb_activation_count bigint, total_distance bigint, line_departure_warning_cont bigint, landed_at timestamp_ntz",
    "late_rows_by_day": "table_name string, local_date date, row_count bigint, missed_count bigint",
    "counter_resets": "vehicle_id string, counter_name string, reset_count bigint",
    "id_variants": "canonical_id string, raw_id string, row_count bigint",
    "table_coverage": "vehicle_id string, local_date date, has_engine boolean, has_realtime boolean, has_periodic boolean, has_sudden boolean, scored boolean",
    "ignition_cycles": "vehicle_id string, local_date date, on_rows bigint, start_count bigint",
    "quarantine_oversize_rows": "table_name string, vehicle_id string, timestamp timestamp_ntz, landed_at timestamp_ntz, column_name string, byte_length int",
    "score_change": "vehicle_id string, analysis_date date, final_score double, prev_date date, prev_final_score double, change double",
    "monthly_score_summary": "vehicle_id string, analysis_month date, days_scored bigint, avg_final_score double, min_final_score double, max_final_score double",
    "fleet_daily_summary": "analysis_date date, vehicles bigint, avg_final_score double, avg_engine_powertrain_score double, avg_transmission_drivetrain_score double, avg_brake_suspension_score double, avg_adas_safety_score double, avg_electrical_battery_score double, avg_other_score double",
    "fleet_monthly_habits": "analysis_month date, vehicles bigint, total_acceleration_events bigint, total_lane_departure_events bigint, avg_night_drive_ratio double, avg_drive_duration_minutes double, avg_speed double, avg_distance double",
    "top_night_drivers": "analysis_month date, rank int, vehicle_id string, night_drive_ratio double",
    "worst_vehicles_daily": "analysis_date date, rank int, vehicle_id string, final_score double",
    "vehicle_monthly_report": "vehicle_id string, analysis_month date, acceleration_events bigint, lane_departure_events bigint, night_drive_ratio double, avg_drive_duration_minutes double, avg_speed double, avg_distance double, days_scored bigint, avg_final_score double",
    "collision_monthly": "vehicle_id string, local_month date, collision_count bigint, max_damage double",
    "warning_light_daily": "vehicle_id string, local_date date, light_type string, event_count bigint",
    "collision_context": "vehicle_id string, collision_time timestamp_ntz, sudden_before bigint, last_speed double, final_score double",
    "drive_sessions": "vehicle_id string, session_start timestamp_ntz, session_end timestamp_ntz, samples bigint, max_speed double",
    "approx_distinct_vehicles": "table_name string, local_date date, distinct_vehicles bigint",
    "approx_score_percentiles": "analysis_date date, p10_score double, p50_score double, p90_score double",
    "approx_speed_quantiles": "vehicle_id string, local_month date, p50_speed double, p95_speed double",
    "collision_risk_model": "vehicle_id string, collision_risk double",
}


def _ddl(df) -> str:
    names = {"integer": "int", "long": "bigint"}
    return ", ".join(f"{f.name} {names.get(f.dataType.simpleString(), f.dataType.simpleString())}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(OUTPUT_SCHEMAS))
def test_output_schema(spark, sf0001, name):
    assert _ddl(getattr(E, name)(spark, sf0001)) == OUTPUT_SCHEMAS[name]
