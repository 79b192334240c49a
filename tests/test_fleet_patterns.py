"""Patterns of lights before collisions and similar vehicles, against plain loops over all combinations."""

import datetime as dt
from itertools import product

import numpy as np
import pytest

from fleetpulse import entrypoints as E
from fleetpulse.models import similar
from fleetpulse.operators import events, precursors
from fleetpulse.schemas import HABITS

WEEK = dt.timedelta(hours=168)


def expected_patterns(lights, collisions):
    """Every combination of up to three lights of a vehicle."""
    own = {}
    for vehicle, at, light in lights:
        own.setdefault(vehicle, []).append((at, light))
    seen, crashed = {}, {}
    for vehicle, shown in own.items():
        for many in (1, 2, 3):
            for chosen in product(shown, repeat=many):
                times = [at for at, _ in chosen]
                if all(a < b for a, b in zip(times, times[1:])) and times[-1] - times[0] <= WEEK:
                    pattern = tuple(light for _, light in chosen) + (None,) * (3 - many)
                    seen.setdefault(pattern, set()).add(vehicle)
                    if any(v == vehicle and dt.timedelta(0) < t - times[-1] <= WEEK for v, t in collisions):
                        crashed.setdefault(pattern, set()).add(vehicle)
    return {p: (len(v), len(crashed.get(p, ())), len(crashed.get(p, ())) / len(v)) for p, v in seen.items()}


def found_patterns(frame):
    rows = frame.collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows)
    return {tuple(r)[:3]: tuple(r)[3:] for r in rows}


def test_patterns_of_made_up_lights(spark):
    rng = np.random.default_rng(5)
    start = dt.datetime(2024, 1, 1)
    hours = lambda n: [start + dt.timedelta(hours=int(h)) for h in rng.integers(0, 30, n) * 24]
    lights = [(f"V{k % 4}", at, "ABC"[k % 3]) for k, at in enumerate(hours(60))]
    # Exactly a week apart, then a microsecond more; lights at the same moment are in no order.
    lights += [("W", start, "A"), ("W", start + WEEK, "D"), ("X", start, "A"), ("X", start + WEEK + dt.timedelta(microseconds=1), "E")]
    lights += [("Y", start, "F"), ("Y", start, "G")]
    collisions = [(f"V{k % 3}", at) for k, at in enumerate(hours(6))] + [("W", start + 2 * WEEK), ("Y", start)]
    left_out = [(precursors.PLACEHOLDER_ID, start, "H"), (None, start, "H"), ("Z", dt.datetime(1970, 1, 1, 5), "H"), ("Z", None, "H"), ("Z", start, None)]
    warning = spark.createDataFrame(
        [(v, light, at, start) for v, at, light in lights * 2 + left_out], "vehicle_id string, type string, timestamp timestamp_ntz, landed_at timestamp_ntz"
    )
    collision = spark.createDataFrame([(v, None, at) for v, at in collisions * 2], "vehicle_id string, damage double, timestamp timestamp_ntz")
    assert found_patterns(precursors.warning_sequences(warning, collision)) == expected_patterns(set(lights), set(collisions))
    assert precursors.warning_sequences(warning.limit(0), collision).count() == 0


def test_patterns_of_stored_lights(spark, odd):
    usable = lambda r: r.vehicle_id != precursors.PLACEHOLDER_ID and r.timestamp.date() != dt.date(1970, 1, 1)
    warning, collision = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("warning_light", "collision"))
    lights = {(r.vehicle_id, r.timestamp, r.light_type) for r in events.warning_events(warning).collect() if usable(r)}
    collisions = {(r.vehicle_id, r.timestamp) for r in events.collision_events(collision).collect() if usable(r)}
    assert found_patterns(E.warning_sequences(spark, odd)) == expected_patterns(lights, collisions)


def neighbours(frame):
    found = {}
    for r in frame.orderBy("vehicle_id", "rank").collect():
        found.setdefault(r.vehicle_id, []).append((r["rank"], r.neighbour_id, r.distance))
    return found


def check_neighbours(names, habits, found, many=5):
    """Return the share of rows as near as the vehicle's true last neighbour."""
    spread = habits.std(axis=0)
    points = np.where(spread > 0, (habits - habits.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    place = {name: k for k, name in enumerate(names)}
    assert found.keys() == (place.keys() if len(names) > 1 else set())
    good = total = 0
    for name, rows in found.items():
        distances = np.sqrt(((points - points[place[name]]) ** 2).sum(axis=1))
        count = min(many, len(names) - 1)
        last = np.sort(np.delete(distances, place[name]))[count - 1]
        others = [other for _, other, _ in rows]
        assert [rank for rank, _, _ in rows] == list(range(1, count + 1)) and len(set(others)) == count and name not in others
        assert np.allclose([d for *_, d in rows], distances[[place[o] for o in others]], atol=1e-6)
        assert all(a[2] <= b[2] for a, b in zip(rows, rows[1:]))
        good += sum(d <= last + 1e-6 for *_, d in rows)
        total += count
    return good / total if total else 1


@pytest.mark.parametrize("vehicles, parked, cell, least", [(1, 0, 1000, 1), (4, 0, 1000, 1), (300, 200, 1000, 1), (6000, 500, 300, 0.9)])
def test_similar_vehicles(spark, vehicles, parked, cell, least):
    rng = np.random.default_rng(7)
    habits = np.round(rng.gamma(2.0, 10.0, (vehicles, 6)), 3)
    habits[:, :2] = np.floor(habits[:, :2])
    habits[:parked] = 0
    habits[:, 5] = 3
    names = [f"V{k:05}" for k in range(vehicles)]
    rows = [(name, dt.date(2024, 1, 1), int(h[0]), int(h[1]), *map(float, h[2:])) for name, h in zip(names, habits)]
    frame = spark.createDataFrame([*rows, (None, *rows[0][1:])], HABITS)
    assert check_neighbours(names, habits, neighbours(similar.similar_vehicles(frame, cell_points=cell))) >= least


def test_similar_stored_vehicles(spark, sf0001):
    rows = E.monthly_habits(spark, sf0001).where("vehicle_id is not null").collect()
    habits = np.array([[float(r[c]) for c in similar.HABIT_COLUMNS] for r in rows])
    assert check_neighbours([r.vehicle_id for r in rows], habits, neighbours(E.similar_vehicles(spark, sf0001))) == 1
