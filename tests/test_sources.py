"""Schema-checked reads, positional binding, lake layouts and missing folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from fleetpulse.schemas import lake_schema
from fleetpulse.sources.lake import Lake, write_landed_folders
from fleetpulse.sources.raw import SchemaMismatch, read_raw, table_path

T0 = dt.datetime(2024, 1, 15, 3, 0)


def _sudden(spark, n=3):
    rows = [("V", 10.0, 20.0, "D", T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=5)) for i in range(n)]
    return spark.createDataFrame(rows, lake_schema("sudden_acceleration"))


def test_missing_or_retyped_column_fails(spark, scratch_dir):
    base = _sudden(spark)
    base.drop("throttle_position").write.parquet(table_path(scratch_dir, "sudden_acceleration"))
    with pytest.raises(SchemaMismatch, match="missing column throttle_position"):
        read_raw(spark, scratch_dir, "sudden_acceleration")
    other = os.path.join(scratch_dir, "b")
    base.withColumn("vehicle_speed", F.col("vehicle_speed").cast("string")).write.parquet(
        table_path(other, "sudden_acceleration")
    )
    with pytest.raises(SchemaMismatch, match="vehicle_speed is string"):
        read_raw(spark, other, "sudden_acceleration")


def test_positional_binding(spark, scratch_dir):
    renamed = _sudden(spark).toDF("a", "b", "c", "d", "e", "f")
    renamed.write.parquet(table_path(scratch_dir, "sudden_acceleration"))
    df = read_raw(spark, scratch_dir, "sudden_acceleration", positional=True)
    assert df.columns == lake_schema("sudden_acceleration").fieldNames()
    assert df.count() == 3


def test_both_lake_layouts_give_the_same_folder(spark, scratch_dir):
    rows = _sudden(spark, 5).union(
        spark.createDataFrame(
            [("W", 1.0, 2.0, "S", T0, T0 + dt.timedelta(days=3))], lake_schema("sudden_acceleration")
        )
    )
    rows.write.parquet(table_path(os.path.join(scratch_dir, "flat"), "sudden_acceleration"))
    folders = Lake(spark, os.path.join(scratch_dir, "lake"), layout="folders")
    write_landed_folders(rows, folders.dataset_path("sudden_acceleration"))
    landed = Lake(spark, os.path.join(scratch_dir, "flat"), layout="landed")
    day = dt.date(2024, 1, 15)
    a = sorted(tuple(r) for r in folders.scan_day("sudden_acceleration", day).collect())
    b = sorted(tuple(r) for r in landed.scan_day("sudden_acceleration", day).collect())
    assert a == b and len(a) == 5
