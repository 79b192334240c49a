"""Approximate reports with mergeable sketches.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use Greenwald-Khanna
summaries (``percentile_approx``). Both aggregate partially on the map side and merge small
sketches after the shuffle, so memory per group is fixed however many rows a vehicle or a day has.

Error bounds: relative standard deviation ``DISTINCT_RSD`` for distinct counts (the error stays
well inside 5% of the exact count); rank error below ``1 / QUANTILE_ACCURACY`` (0.1%) of the group
size for quantiles, each returned value being one of the group's values. The sketch of a group
holds at most about ``QUANTILE_ACCURACY`` entries, so memory per vehicle-month stays small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.periods import in_local_days, in_local_months, local_date, local_month
from fleetpulse.operators.habits import is_moving

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 1_000


def approx_distinct_vehicles(
    tables: dict[str, DataFrame], first: dt.date, last: dt.date
) -> DataFrame:
    """Per table and local day, an estimate of the distinct non-NULL vehicle ids reporting."""
    out = None
    for name, df in tables.items():
        rows = df.where(in_local_days(first, last) & F.col("vehicle_id").isNotNull())
        agg = (
            rows.withColumn("local_date", local_date())
            .groupBy("local_date")
            .agg(F.approx_count_distinct("vehicle_id", DISTINCT_RSD).alias("distinct_vehicles"))
            .select(F.lit(name).alias("table_name"), "local_date", "distinct_vehicles")
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def approx_score_percentiles(scores: DataFrame) -> DataFrame:
    """Per day, approximate 10th, 50th and 90th percentiles of the fleet's final scores."""
    s = scores.where(F.col("vehicle_id").isNotNull())
    q = F.percentile_approx("final_score", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    agg = s.groupBy("analysis_date").agg(q.alias("q"))
    return agg.select(
        "analysis_date",
        F.col("q")[0].alias("p10_score"),
        F.col("q")[1].alias("p50_score"),
        F.col("q")[2].alias("p90_score"),
    )


def approx_speed_quantiles(realtime: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per vehicle and local month, approximate median and 95th percentile of moving speed."""
    rows = realtime.where(
        in_local_months(first, last) & F.col("vehicle_id").isNotNull() & is_moving()
    ).withColumn("local_month", local_month())
    q = F.percentile_approx("vehicle_speed", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = rows.groupBy("vehicle_id", "local_month").agg(q.alias("q"))
    return agg.select(
        "vehicle_id",
        "local_month",
        F.col("q")[0].alias("p50_speed"),
        F.col("q")[1].alias("p95_speed"),
    )
