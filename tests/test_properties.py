"""Property tests: rounding helpers against Python and NumPy, score bounds, and results that do
not depend on partitioning or row order."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse import entrypoints as E
from fleetpulse.functions.numeric import round_exact_half_even, round_scaled_half_even
from fleetpulse.operators import scoring
from fleetpulse.schemas import FEATURES

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Values with many exact and near ties at two decimals, plus arbitrary doubles in 0..1000.
ties = st.integers(0, 99_999).map(lambda n: n / 1000 + 0.0005 * (n % 2))
values = st.lists(st.one_of(ties, st.floats(0, 1000, allow_nan=False)), min_size=50, max_size=200)


@SETTINGS
@given(values)
def test_rounding_helpers_match_python_and_numpy(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = df.select(
        "x", round_exact_half_even("x", 2).alias("a"), round_scaled_half_even("x", 2).alias("b")
    ).collect()
    for r in got:
        assert r.a == round(r.x, 2)
        assert r.b == float(np.round(r.x, 2))


feature_rows = st.lists(
    st.tuples(
        st.integers(0, 70_000),
        *[st.one_of(st.floats(-50, 500, allow_nan=False), st.just(float("nan"))) for _ in range(5)],
        *[st.integers(0, 10_000) for _ in range(8)],
        st.one_of(st.floats(0, 300, allow_nan=False), st.just(float("nan"))),
    ),
    min_size=20,
    max_size=60,
)


@SETTINGS
@given(feature_rows)
def test_scores_stay_within_bounds(spark, rows):
    import datetime as dt

    full = [("V", dt.date(2024, 1, 15), *r) for r in rows]
    df = spark.createDataFrame(full, FEATURES)
    for r in scoring.score_vehicles(df).collect():
        for name in ("final_score", *scoring.SUBSYSTEMS):
            assert 0.0 <= r[name] <= 100.0


def test_results_do_not_depend_on_partitioning(spark, odd):
    def rows():
        return sorted((tuple(r) for r in E.daily_scores_range(spark, odd).collect()), key=repr)

    def habits():
        return sorted((tuple(r) for r in E.monthly_habits_range(spark, odd).collect()), key=repr)

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    first, first_h = rows(), habits()
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024 * 1024))
    second, second_h = rows(), habits()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    assert first_h == second_h


def test_results_do_not_depend_on_session_time_zone(spark, odd):
    def rows():
        return sorted((tuple(r) for r in E.daily_scores_range(spark, odd).collect()), key=repr)

    def trips():
        return sorted((tuple(r) for r in E.trips(spark, odd).collect()), key=repr)

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows(), trips()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = rows(), trips()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
