"""Samples next to the latest readings of other tables."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from fleetpulse import entrypoints as E
from fleetpulse.operators import alignment
from test_handworked import _rows


def at(minute, day=1):
    return dt.datetime(2024, 1, day, 8, minute)


def test_latest_readings(spark):
    samples = [dict(vehicle_id=v, timestamp=t, vehicle_speed=s) for v, t, s in [
        ("A", at(5), 1.0), ("A", at(5), 1.0), ("A", at(4), 2.0), ("A", at(9, 20), 3.0), ("B", at(5), 4.0), (None, at(5), 5.0), ("A", None, 6.0),
    ]]
    sensors = [dict(vehicle_id=v, timestamp=t, battery_voltage=b, engine_coolant_temp=c) for v, t, b, c in [
        ("A", at(5), 12.0, None), ("A", at(5), 13.0, None), ("A", at(3), 11.0, 80.0), ("A", at(6), None, None), ("a", at(5), 9.0, 9.0), (None, at(5), 8.0, 8.0),
    ]]
    counters = [dict(vehicle_id="A", timestamp=at(5), dct_count=7), dict(vehicle_id="B", timestamp=at(6), dct_count=8)]
    found = alignment.aligned_telemetry(
        _rows(spark, "realtime_data", samples), _rows(spark, "periodic_data", sensors), _rows(spark, "engine_status", counters)
    )
    rows = [(r.vehicle_speed, r.periodic_at, r.battery_voltage, r.engine_coolant_temp, r.engine_at, r.dct_count) for r in found.collect()]
    assert sorted(rows, key=lambda r: r[0]) == [
        (1.0, at(5), 13.0, None, at(5), 7),
        (1.0, at(5), 13.0, None, at(5), 7),
        (2.0, at(3), 11.0, 80.0, None, None),
        (3.0, at(6), None, None, at(5), 7),
        (4.0, None, None, None, None, None),
    ]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_against_reference_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(E.aligned_telemetry(spark, data_dir), data_dir, alignment.ALIGNED_TELEMETRY_SQL) > 0
