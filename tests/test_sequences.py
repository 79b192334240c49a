"""Bucketed sequence helpers against plain whole-key windows, with hot keys forced onto narrow
buckets."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.operators.sequences import carry_last, running_count, running_sum, with_previous


def _rows(spark, n=3000, seed=5):
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    seen, rows = set(), []
    while len(rows) < n:
        # Key "hot" holds about half of the rows.
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(20)}"
        ts = t0 + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400))
        if (key, ts) in seen:
            continue
        seen.add((key, ts))
        rows.append((key, ts, rnd.randrange(100), rnd.random() < 0.3))
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, v long, f boolean")


@pytest.mark.parametrize("max_rows", [5, 40, 10_000])
def test_with_previous_matches_plain_window(spark, max_rows):
    df = _rows(spark)
    w = Window.partitionBy("k").orderBy("ts")
    want = {(r.k, r.ts): r.p for r in df.select("k", "ts", F.lag("v").over(w).alias("p")).collect()}
    got = with_previous(df, ["k"], "ts", ["v"], max_bucket_rows=max_rows)
    assert {(r.k, r.ts): r.prev_v for r in got.collect()} == want
    firsts = {r.k for r in got.where("is_first").collect()}
    assert firsts == {r.k for r in df.select("k").distinct().collect()}


@pytest.mark.parametrize("max_rows", [5, 10_000])
def test_running_count_matches_plain_window(spark, max_rows):
    df = _rows(spark, seed=9)
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.ts): r.c for r in df.select("k", "ts", F.sum(F.col("f").cast("long")).over(w).alias("c")).collect()}
    got = running_count(df, ["k"], "ts", "f", "c", max_bucket_rows=max_rows)
    assert {(r.k, r.ts): r.c for r in got.collect()} == want


@pytest.mark.parametrize("max_rows", [5, 10_000])
def test_carry_last_matches_plain_window(spark, max_rows):
    df = _rows(spark, seed=13).withColumn("x", F.when(F.col("f"), F.col("v")))
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.ts): r.c for r in df.select("k", "ts", F.last("x", ignorenulls=True).over(w).alias("c")).collect()}
    got = carry_last(df, ["k"], "ts", "x", "c", max_bucket_rows=max_rows)
    assert {(r.k, r.ts): r.c for r in got.collect()} == want


def test_running_sum_orders_ties_by_second_column(spark):
    t = dt.datetime(2024, 1, 1, 12, 0)
    rows = [("a", t, 0, 1), ("a", t, 1, 5), ("a", t, 2, 0), ("a", t + dt.timedelta(seconds=1), 1, 7)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, o int, v long")
    got = running_sum(df, ["k"], ["ts", "o"], "v", "c", max_bucket_rows=1)
    assert sorted((r.o, r.c) for r in got.collect() if r.ts == t) == [(0, 1), (1, 6), (2, 6)]
