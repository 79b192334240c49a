"""Survival of warnings, active vehicles, score shifts, and the vehicle register."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from fleetpulse import entrypoints as E
from fleetpulse.models import shifts
from fleetpulse.operators import register, survival
from fleetpulse.schemas import ENGINE_COUNTERS, VEHICLE_REGISTER
from test_handworked import _rows

DAY = dt.date(2024, 1, 1)


def at(day, hour=3):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)


def test_warning_survival_by_hand(spark):
    lights = [("A", 0), ("A", 0), ("A", 2), ("A", 5), ("B", 1), ("B", 3), ("C", 4), (survival.PLACEHOLDER_ID, 1), (survival.PLACEHOLDER_ID, 9)]
    rows = [dict(vehicle_id=v, timestamp=at(d), type="ABS") for v, d in lights]
    rows += [dict(vehicle_id="A", timestamp=at(0, 5), type=" abs"), dict(vehicle_id="C", timestamp=at(6), type="TPMS")]
    rows += [dict(vehicle_id="C", timestamp=dt.datetime(1970, 1, 1, 5), type="ABS"), dict(vehicle_id=None, timestamp=at(9), type="ABS")]
    found = survival.warning_survival(_rows(spark, "warning_light", rows)).orderBy("days").collect()
    # Spells of A: 2, 3, and 1 day so far; of B: 2, and 3 so far; of C: 2 so far. The last light is on day 6.
    assert [tuple(r)[:4] for r in found] == [("ABS", 2, 5, 2), ("ABS", 3, 2, 1)]
    assert [r.survival for r in found] == pytest.approx([3 / 5, 3 / 10])


def test_active_vehicles(spark, sf001):
    active = defaultdict(set)
    for r in E._tables(spark, sf001, "realtime_data")[0].where("vehicle_id is not null and timestamp is not null").select("vehicle_id", "timestamp").distinct().collect():
        active[(r.timestamp + dt.timedelta(hours=9)).date()].add(r.vehicle_id)
    found = E.rolling_active_vehicles(spark, sf001).collect()
    assert sorted(r.local_date for r in found) == [DAY + dt.timedelta(days=k) for k in range(60)]
    for r in found:
        for length in (7, 28):
            exact = len(set().union(*(active[r.local_date - dt.timedelta(days=k)] for k in range(length))))
            assert abs(r[f"active_{length}_days"] - exact) <= max(1, 0.05 * exact)


def best_cuts(scores):
    """All ways to cut a short series, compared one by one."""
    n = len(scores)
    if n < 10:
        return [0]
    price = 4 * np.mean(np.diff(scores) ** 2) / 2 * np.log(n)
    ways = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(5, n - 4), k) for k in range(n // 5)):
        ends = [0, *cuts, n]
        if min(np.diff(ends)) >= 5:
            cost = sum(((scores[i:j] - scores[i:j].mean()) ** 2).sum() for i, j in zip(ends, ends[1:])) + price * len(cuts)
            ways.append((cost, len(cuts), cuts))
    least = min(ways)[0]
    return [0, *min(w[1:] for w in ways if w[0] <= least + 1e-9)[1]]


def test_score_levels():
    draw = np.random.default_rng(2)
    for n in (1, 9, 10, 14, 17, 22):
        for _ in range(12):
            scores = np.round(np.repeat(draw.uniform(40, 90, 5), 6)[:n] + draw.normal(0, 2, n), 2)
            assert shifts.level_starts(scores) == best_cuts(scores) == shifts.level_starts(scores + 7)
    assert shifts.level_starts(np.full(300, 71.3)) == [0]
    assert shifts.level_starts(np.array([50.0] * 6 + [60.0] * 6)) == [0, 6]


def test_score_shifts(spark):
    scores = [80, 81, 80, 81, 80, 81, 60, 61, 60, 61, 60, 61]
    rows = [("A", DAY + dt.timedelta(days=2 * k), float(s)) for k, s in enumerate(scores)] + [("B", DAY, 5.0), (None, DAY, 1.0)]
    random.Random(1).shuffle(rows)
    found = shifts.score_shifts(spark.createDataFrame(rows, "vehicle_id string, analysis_date date, final_score double"))
    day = lambda k: DAY + dt.timedelta(days=k)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", day(0), day(10), 6, 80.5, None), ("A", day(12), day(22), 6, 60.5, -20.0), ("B", DAY, DAY, 1, 5.0, None)
    ]


def test_register_audit(spark):
    readings = lambda v, *values: [dict(vehicle_id=v, timestamp=at(d), **dict.fromkeys(ENGINE_COUNTERS, n)) for d, n in values]
    engine = _rows(spark, "engine_status", [
        *readings("near", (1, 50), (10, 3)), *readings("far", (1, 50), (10, 3)), *readings("undated", (1, 50), (10, 3)),
        *readings("steady", (1, 50), (10, 60)), *readings("old", (1, 5)), *readings("stray", (1, 50), (10, 3)), dict(vehicle_id=None, timestamp=at(1)),
    ])
    listed = {"near": 17, "far": 18, "undated": None, "steady": 5, "old": -9, "silent": 5}
    rows = [(v, "m", None, None if d is None else DAY + dt.timedelta(days=d), None) for v, d in listed.items()]
    found = register.register_audit(spark.createDataFrame(rows, VEHICLE_REGISTER), engine, DAY, DAY + dt.timedelta(days=59))
    day = lambda k: DAY + dt.timedelta(days=k)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("far", "replacement_not_registered", day(10)), ("far", "replacement_not_seen", day(18)), ("silent", "no_telemetry", None),
        ("steady", "replacement_not_seen", day(5)), ("stray", "not_registered", None), ("undated", "replacement_not_registered", day(10)),
    ]


def test_model_normalised_report(spark, odd):
    models = {r.vehicle_id: r.model for r in spark.read.parquet(odd + "/vehicle_register.parquet").collect()}
    report = E.vehicle_monthly_report(spark, odd).collect()
    found = {(r.vehicle_id, r.analysis_month): r for r in E.model_normalised_report(spark, odd).collect()}
    assert len(found) == len(report)
    peers = defaultdict(list)
    for r in report:
        peers[r.analysis_month, models.get(r.vehicle_id)].append(r)
    for r in report:
        got, model = found[r.vehicle_id, r.analysis_month], models.get(r.vehicle_id)
        own = peers[r.analysis_month, model]
        assert (got.model, got.peers) == (model, len(own) if model else None)
        for c in register.COMPARED:
            values = [float(p[c]) for p in own if p[c] is not None]
            if model is None or r[c] is None or max(values) - min(values) < 1e-9:
                assert got[f"{c}_vs_model"] is None
            else:
                assert got[f"{c}_vs_model"] == pytest.approx((r[c] - np.mean(values)) / np.std(values))


@pytest.mark.parametrize("run_date, month", [("2024-03-01", (2024, 2)), ("2024-03-02", (2024, 3)), ("2024-03-31", (2024, 3)), ("2024-01-01", (2023, 12))])
def test_reporting_month(run_date, month):
    assert E.periods.reporting_month(run_date) == dt.date(*month, 1)
