"""Physical plans: filters reach the Parquet scan, only used columns are read, the daily and
monthly plans shuffle once and twice with no join, and no Python evaluation sits in them."""

from __future__ import annotations

import datetime as dt
import os

from fleetpulse import entrypoints as E


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_daily_features_plan(spark, sf001, capsys):
    text = plan_text(E.daily_features(spark, sf001), capsys)
    assert text.count("Exchange hashpartitioning") + text.count("Arguments: hashpartitioning") == 1
    assert "Join" not in text
    assert "GreaterThanOrEqual(timestamp,2024-01-14T15:00)" in text
    assert "LessThan(timestamp,2024-01-15T15:00)" in text
    assert "EqualTo(gear_position_mode,D)" in text
    assert "ReadSchema: struct<vehicle_id:string,timestamp:timestamp_ntz>" in text  # harsh accelerations
    assert "throttle_position" not in text and "wheel_speed" not in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_scoring_adds_no_shuffle(spark, sf001, capsys):
    features = plan_text(E.daily_features(spark, sf001), capsys)
    scores = plan_text(E.daily_scores(spark, sf001), capsys)
    assert scores.count("hashpartitioning") == features.count("hashpartitioning")
    assert "EvalPython" not in scores


def test_monthly_habits_plan(spark, sf001, capsys):
    text = plan_text(E.monthly_habits(spark, sf001), capsys)
    assert text.count("Arguments: hashpartitioning") == 2
    assert "Join" not in text
    assert "EqualTo(engine_status_ignition,ON)" in text


READ_ONLY_REPORTS = [
    "driving_means", "sensor_means", "counter_deltas", "engine_starts", "sudden_counts",
    "daily_features", "daily_features_range", "daily_scores", "daily_scores_range",
    "acceleration_events", "lane_departures", "night_ratio", "trips", "trip_duration",
    "mean_speed", "trip_distance", "monthly_habits", "monthly_habits_range", "local_periods",
    "scan_day", "scan_month", "repeated_rows", "dedupe_engine_status", "late_rows_by_day",
    "counter_resets", "id_variants", "table_coverage", "ignition_cycles",
    "quarantine_oversize_rows", "score_change", "monthly_score_summary", "fleet_daily_summary",
    "fleet_monthly_habits", "top_night_drivers", "worst_vehicles_daily", "vehicle_monthly_report",
    "collision_monthly", "warning_light_daily", "collision_context", "drive_sessions",
    "approx_distinct_vehicles", "approx_score_percentiles", "approx_speed_quantiles",
    "score_trend", "counter_growth", "sensor_anomalies",
]


def test_no_report_pairs_rows_without_keys(spark, sf0001, capsys):
    for name in READ_ONLY_REPORTS:
        text = plan_text(getattr(E, name)(spark, sf0001), capsys)
        assert "CartesianProduct" not in text, name
        assert "BroadcastNestedLoopJoin" not in text, name
