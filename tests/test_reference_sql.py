"""Every report against its reference SQL, run by DuckDB over the same Parquet tables.

The sample tables hold the placeholder id, NULL and padded ids, repeated rows and late landings;
the ``odd`` folder adds more NULLs, repeats and repeated keys.
"""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from fleetpulse import entrypoints as E
from fleetpulse.operators import  reports_sql
from fleetpulse.plans import jobs_sql

ON_RESULTS = [
    (E.score_change, reports_sql.SCORE_CHANGE_SQL),
    (E.monthly_score_summary, reports_sql.MONTHLY_SCORE_SUMMARY_SQL),
    (E.fleet_daily_summary, reports_sql.FLEET_DAILY_SUMMARY_SQL),
    (E.fleet_monthly_habits, reports_sql.FLEET_MONTHLY_HABITS_SQL),
    (E.top_night_drivers, reports_sql.TOP_NIGHT_DRIVERS_SQL),
    (E.worst_vehicles_daily, reports_sql.WORST_VEHICLES_DAILY_SQL),
    (E.vehicle_monthly_report, reports_sql.VEHICLE_MONTHLY_REPORT_SQL),
    (E.collision_context, reports_sql.COLLISION_CONTEXT_SQL),
    (E.score_trend, reports_sql.SCORE_TREND_SQL),
]

WRITING = [
    (E.reload_day, jobs_sql.RELOAD_DAY_SQL),
    (E.reload_month, jobs_sql.RELOAD_MONTH_SQL),
]


@pytest.mark.parametrize("report,sql", WRITING, ids=[f.__name__ for f, _ in WRITING])
def test_writing_report_matches_sql(spark, odd, report, sql):
    assert_same(report(spark, odd), odd, sql)


@pytest.fixture(scope="module")
def results(spark, odd, tmp_path_factory):
    """The scores and habits that the reports build on, as views."""
    folder = tmp_path_factory.mktemp("results")
    every_day = lambda s, d: E.daily_scores_range(s, d, dt.date(1970, 1, 2), dt.date(2024, 12, 31))
    views = {"daily_scores": E.daily_scores_range, "driving_habits": E.monthly_habits_range, "all_daily_scores": every_day}
    for name, report in views.items():
        report(spark, odd).write.parquet(f"{folder}/{name}")
    return {name: f"{folder}/{name}" for name in views}


@pytest.mark.parametrize("report,sql", ON_RESULTS, ids=[f.__name__ for f, _ in ON_RESULTS])
def test_report_on_results_matches_sql(spark, odd, results, report, sql):
    assert_same(report(spark, odd), odd, sql, views=results)


def test_counter_growth_covers_all_stored_days(spark, sf001):
    days = {r.local_date for r in E.counter_growth(spark, sf001).select("local_date").distinct().collect()}
    assert min(days) < dt.date(2024, 1, 1) and max(days) > dt.date(2024, 2, 29)
