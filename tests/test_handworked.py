"""Hand-worked cases on rows built here: scores, rounding ties, period edges, monthly habits,
and the reload and upsert rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetpulse.functions.numeric import round_exact_half_even, round_half_up, round_scaled_half_even
from fleetpulse.operators import daily, habits, scoring
from fleetpulse.schemas import DAILY_SCORES, FEATURES, RAW_TABLES, lake_schema

DAY = dt.date(2024, 1, 15)


def _rows(spark, table, dicts, with_landed=True):
    schema = lake_schema(table) if with_landed else RAW_TABLES[table]
    out = []
    for d in dicts:
        r = {f.name: None for f in schema.fields}
        r.update(d)
        if with_landed and r["landed_at"] is None:
            r["landed_at"] = r["timestamp"] or dt.datetime(2024, 1, 1)
        out.append(tuple(r[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


SCORE_CASES = {
    # name: (features..., expected scores in subsystem order, final)
    "ideal": (dict(engine_rpm_avg=3000, engine_coolant_temp_avg=85.0, transmission_oil_temp_avg=85.0, battery_voltage_avg=13.5,
                   temperature_ambient_avg=20.0, dtc_count=0, gear_change_count=150, abs_activation_count=5, suspension_shock_count=50,
                   adas_sensor_fault_count=1, aeb_activation_count=1, engine_start_count=5, suddenacc_count=3, brake_pressure=30.0),
              [100, 100, 100, 100, 100, 100], 100),
    "engine rows only": (dict(engine_rpm_avg=0, engine_coolant_temp_avg=0.0, transmission_oil_temp_avg=0.0, battery_voltage_avg=13.5,
                              temperature_ambient_avg=20.0, dtc_count=0, gear_change_count=0, abs_activation_count=0, suspension_shock_count=0,
                              adas_sensor_fault_count=0, aeb_activation_count=0, engine_start_count=1, suddenacc_count=0, brake_pressure=30.0),
                         [50, 40, 100, 100, 100, 100], 78.5),
    "mixed": (dict(engine_rpm_avg=3400, engine_coolant_temp_avg=95.0, transmission_oil_temp_avg=90.0, battery_voltage_avg=12.5,
                   temperature_ambient_avg=30.0, dtc_count=1, gear_change_count=200, abs_activation_count=7, suspension_shock_count=75,
                   adas_sensor_fault_count=3, aeb_activation_count=2, engine_start_count=7, suddenacc_count=5, brake_pressure=40.0),
              [79, 90, 86.67, 85, 88, 90], 85.8),
    "worst": (dict(engine_rpm_avg=5000, engine_coolant_temp_avg=140.0, transmission_oil_temp_avg=140.0, battery_voltage_avg=3.0,
                   temperature_ambient_avg=120.0, dtc_count=5, gear_change_count=700, abs_activation_count=30, suspension_shock_count=400,
                   adas_sensor_fault_count=12, aeb_activation_count=12, engine_start_count=20, suddenacc_count=30, brake_pressure=90.0),
              [0, 0, 0, 0, 0, 0], 0),
}


@pytest.mark.parametrize("case", list(SCORE_CASES))
def test_score_cases(spark, case):
    feats, subs, final = SCORE_CASES[case]
    row = dict(vehicle_id="V", analysis_date=DAY, alternator_output_avg=0.0, **feats)
    df = spark.createDataFrame([tuple(row[f.name] for f in FEATURES.fields)], FEATURES)
    got = scoring.score_vehicles(df).collect()[0]
    names = ["engine_powertrain_score", "transmission_drivetrain_score", "brake_suspension_score",
             "adas_safety_score", "electrical_battery_score", "other_score"]
    assert [got[n] for n in names] == pytest.approx(subs, abs=1e-9)
    assert got.final_score == pytest.approx(final, abs=1e-9)
    assert got.__fields__ == DAILY_SCORES.fieldNames()


def test_nan_features_take_scoring_defaults(spark):
    row = dict(vehicle_id="V", analysis_date=DAY, engine_rpm_avg=0, engine_coolant_temp_avg=float("nan"),
               transmission_oil_temp_avg=float("nan"), battery_voltage_avg=float("nan"), alternator_output_avg=0.0,
               temperature_ambient_avg=float("nan"), dtc_count=0, gear_change_count=0, abs_activation_count=0,
               suspension_shock_count=0, adas_sensor_fault_count=0, aeb_activation_count=0, engine_start_count=0,
               suddenacc_count=0, brake_pressure=float("nan"))
    df = spark.createDataFrame([tuple(row[f.name] for f in FEATURES.fields)], FEATURES)
    got = scoring.score_vehicles(df).collect()[0]
    assert got.engine_coolant_temp_avg == 85.0 and got.transmission_oil_temp_avg == 85.0
    assert got.engine_powertrain_score == 100.0
    assert got.battery_voltage_avg == 13.5 and got.temperature_ambient_avg == 20.0


def test_three_rounding_rules(spark):
    df = spark.createDataFrame([(1.115,), (2.675,), (0.125,), (0.6665,), (1234.565,)], "x double")
    got = df.select(
        round_exact_half_even("x", 2).alias("a"),
        round_scaled_half_even("x", 2).alias("b"),
        round_half_up("x", 3).alias("c"),
    ).collect()
    assert [r.a for r in got] == [round(v, 2) for v in (1.115, 2.675, 0.125, 0.6665, 1234.565)]
    assert [r.a for r in got][:3] == [1.11, 2.67, 0.12]
    assert [r.b for r in got][:3] == [1.12, 2.68, 0.12]
    assert got[3].c == 0.667


def test_daily_feature_edges(spark):
    es = _rows(spark, "engine_status", [
        dict(vehicle_id="A", timestamp=dt.datetime(2024, 1, 14, 14, 59, 59), dct_count=500, engine_status_ignition="ON"),
        dict(vehicle_id="A", timestamp=dt.datetime(2024, 1, 14, 15, 0, 0), dct_count=100, engine_status_ignition="ON"),
        dict(vehicle_id="A", timestamp=dt.datetime(2024, 1, 15, 1, 0, 0), dct_count=102, engine_status_ignition="ON"),
        dict(vehicle_id="A", timestamp=dt.datetime(2024, 1, 15, 2, 0, 0), dct_count=0, engine_status_ignition="on"),
        dict(vehicle_id="A", timestamp=dt.datetime(2024, 1, 15, 14, 59, 59), dct_count=1, engine_status_ignition="ON"),
        dict(vehicle_id="A", timestamp=dt.datetime(2024, 1, 15, 15, 0, 0), dct_count=900, engine_status_ignition="ON"),
        dict(vehicle_id="B", timestamp=dt.datetime(2024, 1, 15, 3, 0, 0), engine_status_ignition="ON"),
    ])
    rt = _rows(spark, "realtime_data", [
        dict(vehicle_id="A", timestamp=dt.datetime(2024, 1, 15, 1, 0), gear_position_mode="D", vehicle_speed=50.0, engine_status_ignition="ON", engine_rpm=3400),
        dict(vehicle_id="A", timestamp=dt.datetime(2024, 1, 15, 1, 1), gear_position_mode="D", vehicle_speed=50.0, engine_status_ignition="ON", engine_rpm=3401),
        dict(vehicle_id="A", timestamp=dt.datetime(2024, 1, 15, 1, 2), gear_position_mode="D", vehicle_speed=1.0, engine_status_ignition="ON", engine_rpm=9000),
        dict(vehicle_id="A", timestamp=dt.datetime(2024, 1, 15, 1, 3), gear_position_mode="P", vehicle_speed=50.0, engine_status_ignition="ON", engine_rpm=9000),
        dict(vehicle_id="A", timestamp=dt.datetime(2024, 1, 15, 1, 4), gear_position_mode="D", vehicle_speed=50.0, engine_status_ignition="OFF", engine_rpm=9000),
        dict(vehicle_id="C", timestamp=dt.datetime(2024, 1, 15, 1, 0), gear_position_mode="D", vehicle_speed=50.0, engine_status_ignition="ON", engine_rpm=3000),
    ])
    pdd = _rows(spark, "periodic_data", [dict(vehicle_id="Z", timestamp=dt.datetime(2024, 1, 15, 1, 0), battery_voltage=12.0)])
    sa = _rows(spark, "sudden_acceleration", [dict(vehicle_id="Z", timestamp=dt.datetime(2024, 1, 15, 1, 0))])
    got = {r.vehicle_id: r for r in daily.daily_features(rt, pdd, es, sa, DAY, DAY).collect()}
    assert set(got) == {"A", "B"}
    a = got["A"]
    assert a.engine_rpm_avg == 3400 and a.dtc_count == 102 and a.engine_start_count == 3
    b = got["B"]
    assert (b.engine_rpm_avg, b.battery_voltage_avg, b.temperature_ambient_avg, b.brake_pressure) == (0, 13.5, 20.0, 30.0)


def test_monthly_habits_example(spark):
    ts = dt.datetime
    es = _rows(spark, "engine_status", [
        dict(vehicle_id="V", timestamp=ts(2023, 12, 31, 14, 59, 59), engine_status_ignition="ON", total_distance=900, line_departure_warning_cont=0),
        dict(vehicle_id="V", timestamp=ts(2024, 1, 9, 20, 59, 59, 900000), engine_status_ignition="ON", total_distance=1000, line_departure_warning_cont=10),
        dict(vehicle_id="V", timestamp=ts(2024, 1, 9, 21, 30, 5, 100000), engine_status_ignition="ON", total_distance=1040, line_departure_warning_cont=12),
        dict(vehicle_id="V", timestamp=ts(2024, 1, 11, 11, 0, 0), engine_status_ignition="ON", total_distance=1101, line_departure_warning_cont=15),
        dict(vehicle_id="V", timestamp=ts(2024, 1, 11, 12, 0, 0), engine_status_ignition="OFF", total_distance=1200, line_departure_warning_cont=40),
        dict(vehicle_id="V", timestamp=ts(2024, 1, 31, 15, 0, 0), engine_status_ignition="ON", total_distance=1300, line_departure_warning_cont=50),
    ])
    sa = _rows(spark, "sudden_acceleration", [
        dict(vehicle_id="V", timestamp=ts(2024, 1, 5, 1, 0)), dict(vehicle_id="V", timestamp=ts(2024, 1, 6, 1, 0)),
    ])
    rt = _rows(spark, "realtime_data", [
        dict(vehicle_id="V", timestamp=ts(2024, 1, 5, 1, i), vehicle_speed=v, gear_position_mode=g, engine_status_ignition=ig)
        for i, (v, g, ig) in enumerate([(40.0, "D", "ON"), (61.0, "R", "ON"), (1.0, "D", "ON"), (90.0, "D", "OFF")])
    ])
    jan = dt.date(2024, 1, 1)
    (r,) = habits.monthly_habits(es, sa, rt, jan, jan).collect()
    assert (r.acceleration_events, r.lane_departure_events, r.night_drive_ratio) == (2, 5, 0.667)
    assert (r.avg_drive_duration_minutes, r.avg_speed, r.avg_distance) == (15.1, 50.5, 50.0)


def test_collision_context_window_edges(spark):
    from fleetpulse.operators.events import collision_context

    t = dt.datetime(2024, 1, 15, 3, 0, 0)
    s = dt.timedelta(seconds=1)
    # Made-up collisions and readings around the window edges.
    coll = _rows(spark, "collision", [dict(vehicle_id="V", timestamp=t), dict(vehicle_id="V", timestamp=t),
                                       dict(vehicle_id="W", timestamp=t)])
    sudden = _rows(spark, "sudden_acceleration", [
        dict(vehicle_id="V", timestamp=t - 600 * s),                               # on the lower edge: counted
        dict(vehicle_id="V", timestamp=t - 600 * s - dt.timedelta(microseconds=1)),  # just outside
        dict(vehicle_id="V", timestamp=t), dict(vehicle_id="V", timestamp=t),       # at t, repeated: both count
        dict(vehicle_id="V", timestamp=t + s),                                     # after t
        dict(vehicle_id="W", timestamp=t - 601 * s),
    ])
    realtime = _rows(spark, "realtime_data", [
        dict(vehicle_id="V", timestamp=t - 60 * s, vehicle_speed=30.0),
        dict(vehicle_id="V", timestamp=t - 10 * s, vehicle_speed=None),
        dict(vehicle_id="V", timestamp=t - 10 * s, vehicle_speed=50.0),
        dict(vehicle_id="V", timestamp=t + s, vehicle_speed=99.0),
        dict(vehicle_id="W", timestamp=t - 61 * s, vehicle_speed=20.0),
    ])
    scores = spark.createDataFrame([("V", dt.date(2024, 1, 15), 80.0)], "vehicle_id string, analysis_date date, final_score double")
    got = {r.vehicle_id: (r.sudden_before, r.last_speed, r.final_score)
           for r in collision_context(coll, sudden, realtime, scores).collect()}
    assert got == {"V": (3, 50.0, 80.0), "W": (0, None, None)}
