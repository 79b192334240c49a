"""Approximate reports against exact brute force, and warning-light normalisation."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pytest

from compare import duck
from fleetpulse import entrypoints as E
from fleetpulse.operators.events import warning_light_daily
from fleetpulse.functions.text import light_type


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    """``got`` is a value whose ascending rank range is within 0.01 n of ceil(q n)."""
    xs = sorted(values)
    n = len(xs)
    target = math.ceil(q * n)
    lo = next(i for i, v in enumerate(xs, 1) if v == got)
    hi = max(i for i, v in enumerate(xs, 1) if v == got)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_vehicles_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.table_name, r.local_date): r.distinct_vehicles for r in E.approx_distinct_vehicles(spark, data_dir).collect()}
    sql = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS t, CAST(timestamp + INTERVAL 9 HOUR AS DATE) AS d, count(DISTINCT vehicle_id) AS n "
        f"FROM {t} WHERE vehicle_id IS NOT NULL AND CAST(timestamp + INTERVAL 9 HOUR AS DATE) "
        f"BETWEEN DATE '2024-01-01' AND DATE '2024-02-29' GROUP BY ALL"
        for t in ["realtime_data", "periodic_data", "engine_status", "sudden_acceleration"]
    )
    _, exact = duck(data_dir, sql)
    assert len(got) == len(exact)
    for t, d, n in exact:
        assert abs(got[(t, d)] - n) <= max(0.05 * n, 1)


def test_score_percentiles_within_rank_tolerance(spark, sf001):
    got = E.approx_score_percentiles(spark, sf001).collect()
    rows = E.daily_scores_range(spark, sf001).where("vehicle_id is not null").select("analysis_date", "final_score").collect()
    by_day: dict = {}
    for d, s in rows:
        by_day.setdefault(d, []).append(s)
    assert len(got) == len(by_day)
    for r in got:
        vals = by_day[r.analysis_date]
        for q, v in ((0.1, r.p10_score), (0.5, r.p50_score), (0.9, r.p90_score)):
            assert _rank_ok(vals, q, v)


def test_speed_quantiles_within_rank_tolerance(spark, odd):
    got = E.approx_speed_quantiles(spark, odd).collect()
    _, rows = duck(
        odd,
        "SELECT vehicle_id, CAST(date_trunc('month', timestamp + INTERVAL 9 HOUR) AS DATE) AS m, vehicle_speed "
        "FROM realtime_data WHERE vehicle_id IS NOT NULL AND vehicle_speed > 1 AND engine_status_ignition = 'ON' "
        "AND CAST(timestamp + INTERVAL 9 HOUR AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'",
    )
    groups: dict = {}
    for v, m, s in rows:
        groups.setdefault((v, m), []).append(s)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.vehicle_id, r.local_month)]
        assert _rank_ok(vals, 0.5, r.p50_speed)
        assert _rank_ok(vals, 0.95, r.p95_speed)


def _python_light_type(v: str) -> str:
    return "_".join(unicodedata.normalize("NFKC", v).strip().upper().split())


def test_light_type_normalisation(spark):
    samples = [" check engine", "CHECK_ENGINE  ", "ｃｈｅｃｋ ｅｎｇｉｎｅ", "Oil Pressure", "tpms", "LOW_FUEL"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(light_type("t")).collect()]
    assert got == [_python_light_type(s) for s in samples]
    assert got[0] == got[1] == got[2] == "CHECK_ENGINE"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_warning_light_daily_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{data_dir}/warning_light.parquet").collect()
    events = set()
    for r in raw:
        if r.vehicle_id is None or r.type is None or r.timestamp is None:
            continue
        events.add((r.vehicle_id, _python_light_type(r.type), r.timestamp))
    expected: dict = {}
    for v, t, ts in events:
        key = (v, (ts + dt.timedelta(hours=9)).date(), t)
        expected[key] = expected.get(key, 0) + 1
    w = spark.read.parquet(f"{data_dir}/warning_light.parquet")
    got = {(r.vehicle_id, r.local_date, r.light_type): r.event_count for r in warning_light_daily(w).collect()}
    assert got == expected
