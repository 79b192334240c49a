"""Streams over tables that land again, against the batch results and plain counts."""

from __future__ import annotations

import unicodedata

import pytest

from compare import assert_equal, assert_same, duck
from fleetpulse import entrypoints as E
from fleetpulse.streaming import replay

COUNTS_SQL = """
SELECT vehicle_id, CAST(timestamp + INTERVAL 9 HOUR AS DATE) AS local_date, count(*) AS suddenacc_count
FROM sudden_acceleration WHERE timestamp IS NOT NULL GROUP BY ALL
"""
INGEST_SQL = """
SELECT *, CAST(timestamp + INTERVAL 9 HOUR AS DATE) AS local_date FROM engine_status WHERE timestamp IS NOT NULL
"""


@pytest.mark.parametrize("report, sql", [(replay.stream_sudden_counts, COUNTS_SQL), (replay.stream_lake_ingest, INGEST_SQL)])
def test_final_state_matches_sql(spark, odd, report, sql):
    assert_same(report(spark, odd), odd, sql)


@pytest.mark.parametrize(
    "report, batch",
    [
        (replay.stream_daily_features, E.daily_features_range),
        (replay.stream_daily_scores, lambda s, d: E.daily_scores_range(s, d).where("vehicle_id is not null")),
        (replay.stream_monthly_habits, E.monthly_habits_range),
    ],
)
def test_final_state_equals_batch(spark, sf001, report, batch):
    assert_equal(report(spark, sf001), batch(spark, sf001))


def test_closed_days_count_no_row_twice(spark, sf001):
    counted = {(r.table_name, r.vehicle_id, r.local_date): r.row_count for r in replay.stream_late_watermark(spark, sf001).collect()}
    sql = "\nUNION ALL\n".join(
        f"SELECT '{t}', vehicle_id, CAST(timestamp + INTERVAL 9 HOUR AS DATE), count(*) FROM {t} WHERE timestamp IS NOT NULL GROUP BY ALL"
        for t in replay.DAILY_TABLES
    )
    exact = {(t, v, d): n for t, v, d, n in duck(sf001, sql)[1]}
    assert counted and all(1 <= n <= exact[key] for key, n in counted.items())
    assert sum(counted.values()) < sum(exact.values())


def test_warning_events(spark, sf001):
    name = lambda v: "_".join(unicodedata.normalize("NFKC", v).strip().upper().split())
    expected = {}
    for r in spark.read.parquet(f"{sf001}/warning_light.parquet").collect():
        if None not in (r.vehicle_id, r.type, r.timestamp):
            key = (r.vehicle_id, name(r.type), r.timestamp)
            expected[key] = min(expected.get(key, r.landed_at), r.landed_at)
    found = replay.stream_warning_events(spark, sf001).collect()
    assert {(r.vehicle_id, r.light_type, r.event_time): r.first_landed_at for r in found} == expected
