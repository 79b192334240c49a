"""Daily features, scores, monthly habits and the jobs that publish them, worked out row by row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from compare import assert_equal
from fleetpulse import entrypoints as E
from fleetpulse.operators import habits

SHIFT = dt.timedelta(hours=9)


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def mean(values):
    values = [Fraction(repr(v)) for v in values if v is not None]
    return float(sum(values)) / len(values) if values else None


def growth(values):
    values = [v for v in values if v is not None]
    return max(values) - min(values) if values else None


def days(rows):
    """Rows by vehicle and local day."""
    found = defaultdict(list)
    for r in rows:
        if r.timestamp is not None:
            found[r.vehicle_id, (r.timestamp + SHIFT).date()].append(r)
    return found


def half_up(x, digits):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def test_single_periods_are_rows_of_the_range(spark, odd):
    scores = E.daily_scores_range(spark, odd)
    day = scores.where("analysis_date = date'2024-01-15'")
    assert_equal(E.daily_scores(spark, odd), day)
    assert_equal(E.score_brake(spark, odd), day.select("vehicle_id", "analysis_date", "brake_suspension_score"))
    assert_equal(E.monthly_habits(spark, odd), E.monthly_habits_range(spark, odd).where("analysis_month = date'2024-01-01'"))


def test_published_tables(spark, odd):
    known = "vehicle_id is not null"
    scores = E.daily_scores_range(spark, odd).where(known)
    assert_equal(E.upsert_scores(spark, odd), scores.where("analysis_date between date'2024-01-14' and date'2024-01-15'"))
    assert_equal(E.upsert_habits(spark, odd), E.monthly_habits_range(spark, odd).where(known))
    assert_equal(E.replace_habit_month(spark, odd), E.monthly_habits_range(spark, odd))
    assert_equal(E.replace_features_table(spark, odd), E.daily_features_range(spark, odd).where("analysis_date = date'2024-01-16'"))
