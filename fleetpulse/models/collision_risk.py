"""Collision risk per vehicle: logistic regression on a month of driving and health features.

Training pairs each vehicle's features from one local month with a label: did the vehicle have a
collision row in that month. Scoring computes the same features from the next month and outputs
the predicted probability. Collision rows are used only as training labels, and only those of the
training month: the scoring month's collisions never enter the inputs.

Features per vehicle and month (vehicles with ignition-on engine rows that month):

* the six habit metrics, with harsh accelerations also per trip;
* health scores of the month: mean and lowest final score, days scored;
* distinct warning-light events in the month;
* counts enter as ``log1p`` so that heavy-tailed counts do not dominate.

Everything is a distributed aggregation keyed by vehicle and month, then Spark ML's
``LogisticRegression`` (L-BFGS, one pass over the data per iteration) on standardised features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.periods import in_local_months, local_month, month_end
from fleetpulse.operators import daily, habits, reports, scoring
from fleetpulse.operators.events import collision_events, warning_events

FEATURES = [
    "log_accel",
    "accel_per_trip",
    "log_lane",
    "night_drive_ratio",
    "avg_drive_duration_minutes",
    "avg_speed",
    "log_distance",
    "avg_final_score",
    "min_final_score",
    "days_scored",
    "log_warnings",
]


def vehicle_month_features(tables: dict[str, DataFrame], month: dt.date) -> DataFrame:
    """One row per non-NULL vehicle with ignition-on engine rows in ``month``."""
    es, sa, rt, pd_ = (
        tables["engine_status"],
        tables["sudden_acceleration"],
        tables["realtime_data"],
        tables["periodic_data"],
    )
    h = habits.monthly_habits(es, sa, rt, month, month).where(F.col("vehicle_id").isNotNull())
    feats = daily.daily_features(rt, pd_, es, sa, month, month_end(month))
    summary = reports.monthly_score_summary(scoring.score_vehicles(feats)).select(
        "vehicle_id", "avg_final_score", "min_final_score", "days_scored"
    )
    w = tables["warning_light"].where(in_local_months(month, month))
    warns = warning_events(w).groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("warnings"))
    trips = habits.trip_distance(es, month, month).select("vehicle_id", "n_trips")
    out = (
        h.join(summary, "vehicle_id", "left")
        .join(warns, "vehicle_id", "left")
        .join(trips, "vehicle_id", "left")
    )
    return out.select(
        "vehicle_id",
        F.log1p("acceleration_events").alias("log_accel"),
        (F.col("acceleration_events") / F.coalesce(F.col("n_trips"), F.lit(1))).alias("accel_per_trip"),
        F.log1p("lane_departure_events").alias("log_lane"),
        "night_drive_ratio",
        "avg_drive_duration_minutes",
        "avg_speed",
        F.log1p(F.greatest(F.col("avg_distance"), F.lit(0.0))).alias("log_distance"),
        F.coalesce("avg_final_score", F.lit(100.0)).alias("avg_final_score"),
        F.coalesce("min_final_score", F.lit(100.0)).alias("min_final_score"),
        F.coalesce("days_scored", F.lit(0)).cast("double").alias("days_scored"),
        F.log1p(F.coalesce("warnings", F.lit(0))).alias("log_warnings"),
    )


def collision_labels(collision: DataFrame, month: dt.date) -> DataFrame:
    """Vehicles with a collision in local month ``month``."""
    ev = collision_events(collision).withColumn("m", local_month())
    return ev.where(F.col("m") == F.lit(month)).select("vehicle_id").distinct().withColumn(
        "label", F.lit(1.0)
    )


def collision_risk(
    tables: dict[str, DataFrame], train_month: dt.date, score_month: dt.date, reg: float = 0.05
) -> DataFrame:
    """Train on ``train_month`` and score vehicles of ``score_month``: vehicle_id, collision_risk."""
    train = vehicle_month_features(tables, train_month).join(
        collision_labels(tables["collision"], train_month), "vehicle_id", "left"
    ).withColumn("label", F.coalesce("label", F.lit(0.0)))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
        standardization=True, maxIter=200,
    )
    model = Pipeline(stages=[assembler, lr]).fit(train.na.fill(0.0, FEATURES))
    target = vehicle_month_features(tables, score_month).na.fill(0.0, FEATURES)
    scored = model.transform(target)
    return scored.select(
        "vehicle_id", vector_to_array("probability")[1].alias("collision_risk")
    )
