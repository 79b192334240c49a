"""Learned reports: k-means fixed point by brute force, held-out accuracy, injected anomalies."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from compare import duck
from fleetpulse import entrypoints as E
from fleetpulse.models.anomalies import sensor_anomalies
from fleetpulse.schemas import lake_schema


def auc(scores, labels) -> float:
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_collision_risk_held_out_auc(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    risk = E.collision_risk_model(spark, sf01).collect()
    assert all(0.0 <= r.collision_risk <= 1.0 for r in risk)
    _, active = duck(
        sf01,
        "SELECT DISTINCT vehicle_id FROM engine_status WHERE vehicle_id IS NOT NULL "
        "AND engine_status_ignition = 'ON' AND CAST(date_trunc('month', timestamp + INTERVAL 9 HOUR) AS DATE) = DATE '2024-02-01'",
    )
    assert sorted(r.vehicle_id for r in risk) == sorted(v for (v,) in active)
    _, hit = duck(
        sf01,
        "SELECT DISTINCT vehicle_id FROM collision "
        "WHERE CAST(date_trunc('month', timestamp + INTERVAL 9 HOUR) AS DATE) = DATE '2024-02-01'",
    )
    hit = {v for (v,) in hit}
    assert auc([r.collision_risk for r in risk], [r.vehicle_id in hit for r in risk]) >= 0.65


def test_warning_forecast_beats_chance(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = E.warning_light_forecast(spark, sf01).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert min(r.analysis_date for r in rows) >= dt.date(2024, 2, 1)
    assert auc([r.probability for r in rows], [r.lit_within_horizon for r in rows]) >= 0.6


def test_anomalies_flag_injected_readings(spark):
    # Made-up periodic readings: one overheating reading and one leaking tyre among normal ones.
    schema = lake_schema("periodic_data")
    t0 = dt.datetime(2024, 1, 10, 1, 0, 0)
    rows = []
    rng = np.random.default_rng(3)
    for i in range(400):
        r = {f.name: None for f in schema.fields}
        r.update(
            vehicle_id=f"V{i % 20}",
            timestamp=t0 + dt.timedelta(minutes=i),
            landed_at=t0 + dt.timedelta(minutes=i, seconds=5),
            alternator_output=14.0,
            battery_voltage=float(rng.normal(13.8, 0.1)),
            engine_coolant_temp=float(rng.normal(88, 2)),
            transmission_oil_temp=float(rng.normal(80, 2)),
            tpms_front_left=35.0,
            tpms_front_right=35.0,
            tpms_rear_left=35.0,
            tpms_rear_right=35.0,
        )
        rows.append(r)
    rows[7]["engine_coolant_temp"] = 140.0
    rows[9]["tpms_rear_left"] = 24.0
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    flags = {(r.timestamp, r.sensor, r.reason) for r in sensor_anomalies(df).collect()}
    assert (rows[7]["timestamp"], "engine_coolant_temp", "high") in flags
    assert (rows[9]["timestamp"], "tpms_rear_left", "below other tyres") in flags
    assert len(flags) <= 4
