"""Replaced control units, score drift, and reloads that check what the lake delivered."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_equal
from fleetpulse import entrypoints as E
from fleetpulse.operators import quality, reports
from fleetpulse.operators.sequences import with_previous
from fleetpulse.schemas import DAILY_SCORES, ENGINE_COUNTERS, SUBSYSTEM_SCORES
from fleetpulse.sources.lake import Lake, MissingFolder, write_landed_folders
from fleetpulse.sources.raw import SchemaMismatch
from test_handworked import _rows


def at(hour, day=1):
    return dt.datetime(2024, 1, day, hour)


def test_unit_replacements(spark):
    def reading(vehicle, time, value, **other):
        return dict(vehicle_id=vehicle, timestamp=time, **({c: value for c in ENGINE_COUNTERS} | other))

    rows = [
        reading("A", at(1), 50),
        reading("A", at(2), 60, dct_count=0),  # a counter at 0 cannot drop
        reading("A", at(2), 55, dct_count=None),
        reading("A", at(3), 2, dct_count=1),
        reading("A", dt.datetime(1970, 1, 1, 5), 0),
        reading("B", at(1), 50),
        reading("B", at(2), 1, total_distance=51),  # one counter goes on
        reading("C", at(1), 0),
        reading("C", at(2), 0),
        reading(None, at(1), 9),
        reading(None, at(2), 1),
    ]
    (found,) = quality.unit_replacements(_rows(spark, "engine_status", rows)).collect()
    assert (found.vehicle_id, found.previous_at, found.replaced_at) == ("A", at(2), at(3))
    assert (found.dct_count_before, found.dct_count_after, found.total_distance_before, found.total_distance_after) == (0, 1, 60, 2)


def test_fleet_score_drift(spark):
    days = {0: [80.0, 60.0], 1: [90.0], 28: [10.0], 29: [20.0, 40.0], 80: [5.0]}
    rows = []
    for day, scores in days.items():
        for k, x in enumerate(scores):
            row = dict.fromkeys(DAILY_SCORES.fieldNames()) | dict.fromkeys(SUBSYSTEM_SCORES, x)
            rows.append(tuple((row | {"vehicle_id": str(k), "analysis_date": dt.date(2024, 1, 1) + dt.timedelta(days=day)}).values()))
    rows.append((None, dt.date(2024, 1, 1), *[None] * (len(DAILY_SCORES) - 2)))
    found = reports.fleet_score_drift(spark.createDataFrame(rows, DAILY_SCORES)).orderBy("analysis_date").collect()
    name = SUBSYSTEM_SCORES[0]
    assert [(r[f"avg_{name}"], r.trailing_days, r[f"trailing_{name}"]) for r in found] == [
        (70, 0, None), (90, 1, 70), (10, 2, 80), (30, 2, 50), (5, 0, None)
    ]


@pytest.mark.parametrize("width", [1, 3600, 10**6])
def test_previous_value_that_is_not_null(spark, width):
    values = [None, 1, None, None, 2, 3, None]
    rows = spark.createDataFrame([("k", at(h), v) for h, v in enumerate(values)], "k string, t timestamp_ntz, v int")
    found = with_previous(rows, ["k"], "t", ["v"], bucket_seconds=width, skip_nulls=True).orderBy("t").collect()
    assert [r.prev_v for r in found] == [None, None, 1, 1, 1, 2, 3]
    assert [r.is_first for r in found] == [True] + [False] * 6


def test_folder_layout_checks_files_and_days(spark, scratch_dir):
    lake = Lake(spark, scratch_dir, layout="folders")
    for table in ("realtime_data", "periodic_data", "engine_status", "sudden_acceleration"):
        days = (1, 2) if table == "sudden_acceleration" else (1, 2, 3)
        rows = [dict(vehicle_id="V", timestamp=at(3, d), landed_at=at(3, d)) for d in days]
        write_landed_folders(_rows(spark, table, rows), lake.dataset_path(table))
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    lake.require_folders("engine_status", first, last)
    lake.require_folders("sudden_acceleration", first, last)
    with pytest.raises(MissingFolder):
        lake.require_folders("engine_status", dt.date(2023, 12, 31), last)
    assert lake.scan_days("sudden_acceleration", first, last).count() == 2
    assert lake.scan_day("sudden_acceleration", last).count() == 0

    day = _rows(spark, "realtime_data", [dict(vehicle_id="V", timestamp=at(3, 4), landed_at=at(3, 4))])
    day.drop("throttle_position").write.parquet(lake.folder_path("realtime_data", dt.date(2024, 1, 4)))
    day.withColumn("engine_rpm", day.engine_rpm.cast("string")).write.parquet(lake.folder_path("realtime_data", dt.date(2024, 1, 5)))
    for bad, message in ((4, "missing column throttle_position"), (5, "column engine_rpm is string")):
        with pytest.raises(SchemaMismatch, match=message):
            lake.scan_day("realtime_data", dt.date(2024, 1, bad))


def test_score_validation(spark):
    first = dt.date(2024, 1, 1)
    rows = []
    for vehicle, day, score in [("A", 0, 80.0), ("A", 1, 89.99), ("B", 0, 100.0), ("A", 20, 80.0), (None, 0, 80.0)]:
        row = dict.fromkeys(DAILY_SCORES.fieldNames()) | {"vehicle_id": vehicle, "analysis_date": first + dt.timedelta(days=day), "final_score": score}
        rows.append(tuple(row.values()))
    # Local dates are nine hours ahead: 16:00 belongs to the next day.
    warning = [dict(vehicle_id="A", timestamp=at(16)), dict(vehicle_id="A", timestamp=at(16)), dict(vehicle_id="B", timestamp=at(1, 9))]
    collision = [dict(vehicle_id="B", timestamp=at(1, 8))]
    found = reports.score_validation(
        spark.createDataFrame(rows, DAILY_SCORES), _rows(spark, "warning_light", warning), _rows(spark, "collision", collision), dt.date(2024, 1, 20)
    )
    assert sorted(tuple(r) for r in found.collect()) == [(80, 2, 1, 0, 0.5, 0.0), (100, 1, 0, 1, 0.0, 1.0)]


def test_late_days_are_corrected(spark, odd, monkeypatch):
    tables = []
    monkeypatch.setattr(E, "_warehouse", lambda s, label, make=E._warehouse: tables.append(make(s, label)) or tables[-1])
    rows = E.rescore_late_days(spark, odd).collect()
    assert rows and all(r.late_rows > 0 and r.corrected_final_score is not None for r in rows)
    assert any(r.published_final_score != r.corrected_final_score for r in rows)
    assert_equal(tables[0].read("vehicle_score_daily"), E.daily_scores_range(spark, odd).where("vehicle_id is not null"))


def test_rebuilt_warehouse(spark, odd):
    held = {(r.table_name, r.period): tuple(r)[2:] for r in E.rebuild_warehouse(spark, odd).collect()}
    for name in E.RAW_NAMES:
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        counts = [sum(v[k] for (table, _), v in held.items() if table == name) for k in (0, 2)]
        assert counts[0] == spark.table(name).count() == quality.within_declared_sizes(rows, name).count()
        assert sum(counts) == rows.count()
    scored = E.daily_scores(spark, odd).where("vehicle_id is not null").count()
    assert abs(held["vehicle_score_daily", dt.date(2024, 1, 15)][0] - scored) <= 1
    assert spark.table("driving_habit_monthly_stg").count() > 0
