"""Reloads and upserts that touch part of a table or stop half-way, and readings that are no numbers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from fleetpulse.functions.numeric import exact_mean
from fleetpulse.operators import daily, habits, scoring
from fleetpulse.sinks.versions import ConcurrentChange, publish_version, write_version
from test_handworked import _rows

DAY = dt.date(2024, 1, 15)


KEYED = T.StructType([T.StructField("k", T.StringType()), T.StructField("d", T.DateType()), T.StructField("v", T.IntegerType())])


def test_the_second_of_two_writers_is_told(spark, scratch_dir):
    rows = spark.createDataFrame([("a", DAY, 1)], KEYED)
    versions = [write_version(rows, scratch_dir + "/t", "d") for _ in range(2)]
    publish_version(spark, scratch_dir + "/t", versions[0], [DAY], 0)
    with pytest.raises(ConcurrentChange):
        publish_version(spark, scratch_dir + "/t", versions[1], [DAY], 0)


def test_means_of_readings_that_are_no_decimals(spark):
    groups = {"nan": [math.nan, 90.0], "huge": [1e30, 1e30], "inf": [math.inf, 1.0], "none": [None], "ordinary": [0.1, 0.2, None]}
    rows = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g string, x double")
    found = {r.g: r.m for r in rows.groupBy("g").agg(exact_mean("x").alias("m")).collect()}
    assert math.isnan(found["nan"])
    assert (found["huge"], found["inf"], found["none"], found["ordinary"]) == (1e30, math.inf, None, 0.3 / 2)


def test_a_nan_reading_is_scored_as_the_default(spark):
    at = dt.datetime(2024, 1, 15, 3)
    periodic = [dict(vehicle_id="V", timestamp=at, engine_coolant_temp=x, transmission_oil_temp=85.0) for x in (math.nan, 90.0)]
    periodic.append(dict(vehicle_id="W", timestamp=at, engine_coolant_temp=1e30, transmission_oil_temp=85.0))
    engine = [dict(vehicle_id=v, timestamp=at, engine_status_ignition="ON") for v in "VW"]
    speeds = [dict(vehicle_id="V", timestamp=at, vehicle_speed=math.nan, engine_status_ignition="ON", gear_position_mode="D")]
    tables = [_rows(spark, t, r) for t, r in [("realtime_data", speeds), ("periodic_data", periodic), ("engine_status", engine), ("sudden_acceleration", [])]]
    features = daily.daily_features(*tables, DAY, DAY)
    scores = {r.vehicle_id: r.engine_powertrain_score for r in scoring.score_vehicles(features).collect()}
    assert scores == {"V": 100.0, "W": 50.0}
    month = habits.monthly_habits(tables[2], tables[3], tables[0], DAY.replace(day=1), DAY.replace(day=1))
    assert math.isnan({r.vehicle_id: r.avg_speed for r in month.collect()}["V"])
