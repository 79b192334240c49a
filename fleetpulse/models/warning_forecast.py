"""Forecast of dashboard warning lights from recent sensor readings and counters.

For a light type (battery by default) and each vehicle-day, the model estimates the probability
that the vehicle lights that warning within the next ``horizon`` days. Features summarise the
last ``lookback`` days of the vehicle's periodic readings (battery, temperatures, tyre pressures)
and engine counters (trouble-code growth), plus whether the light was on recently. Training days
are those whose whole horizon lies before ``split``; scored days are from ``split`` on.

Per vehicle-day aggregates are computed once; rolling windows then run over one row per
vehicle-day (bounded by the number of days, never by a vehicle's raw rows), and the classifier is
Spark ML's logistic regression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.periods import local_date
from fleetpulse.operators.events import warning_events

TYRES = ["tpms_front_left", "tpms_front_right", "tpms_rear_left", "tpms_rear_right"]
FEATURES = [
    "battery_min",
    "battery_mean",
    "coolant_max",
    "oil_max",
    "tyre_min",
    "tyre_spread",
    "dtc_growth",
    "recent_lights",
]


def _day_index(c: str = "local_date"):
    return F.datediff(F.col(c), F.lit(dt.date(1970, 1, 1)))


def vehicle_days(periodic: DataFrame, engine: DataFrame, warning: DataFrame, light: str) -> DataFrame:
    """One row per vehicle-day with periodic readings: that day's aggregates and light events."""
    p = periodic.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
    tyre_min = F.least(*[F.col(t) for t in TYRES])
    tyre_max = F.greatest(*[F.col(t) for t in TYRES])
    pdays = p.withColumn("local_date", local_date()).groupBy("vehicle_id", "local_date").agg(
        F.min("battery_voltage").alias("d_battery_min"),
        F.avg("battery_voltage").alias("d_battery_mean"),
        F.max("engine_coolant_temp").alias("d_coolant_max"),
        F.max("transmission_oil_temp").alias("d_oil_max"),
        F.min(tyre_min).alias("d_tyre_min"),
        F.max(tyre_max - tyre_min).alias("d_tyre_spread"),
    )
    e = engine.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
    edays = e.withColumn("local_date", local_date()).groupBy("vehicle_id", "local_date").agg(
        (F.max("dct_count") - F.min("dct_count")).alias("d_dtc")
    )
    lights = (
        warning_events(warning)
        .where(F.col("light_type") == F.lit(light))
        .withColumn("local_date", local_date())
        .groupBy("vehicle_id", "local_date")
        .agg(F.count(F.lit(1)).alias("d_lights"))
    )
    return (
        pdays.join(edays, ["vehicle_id", "local_date"], "left")
        .join(lights, ["vehicle_id", "local_date"], "full_outer")
        .withColumn("d_lights", F.coalesce("d_lights", F.lit(0)))
    )


def forecast_table(days: DataFrame, lookback: int = 7, horizon: int = 3) -> DataFrame:
    """Rolling features over the previous ``lookback`` days and the label over the next
    ``horizon`` days, per vehicle-day."""
    d = days.withColumn("_d", _day_index())
    past = Window.partitionBy("vehicle_id").orderBy("_d").rangeBetween(-(lookback - 1), 0)
    ahead = Window.partitionBy("vehicle_id").orderBy("_d").rangeBetween(1, horizon)
    return d.select(
        "vehicle_id",
        "local_date",
        F.min("d_battery_min").over(past).alias("battery_min"),
        F.avg("d_battery_mean").over(past).alias("battery_mean"),
        F.max("d_coolant_max").over(past).alias("coolant_max"),
        F.max("d_oil_max").over(past).alias("oil_max"),
        F.min("d_tyre_min").over(past).alias("tyre_min"),
        F.max("d_tyre_spread").over(past).alias("tyre_spread"),
        F.sum("d_dtc").over(past).alias("dtc_growth"),
        F.sum("d_lights").over(past).alias("recent_lights"),
        (F.coalesce(F.sum("d_lights").over(ahead), F.lit(0)) > 0).cast("double").alias("label"),
    )


def warning_light_forecast(
    periodic: DataFrame,
    engine: DataFrame,
    warning: DataFrame,
    light: str = "BATTERY",
    *,
    split: dt.date,
    last: dt.date,
    horizon: int = 3,
) -> DataFrame:
    """vehicle_id, analysis_date, light_type, probability of that light within ``horizon`` days,
    and whether it did light (``lit_within_horizon``), for days from ``split`` to ``last``."""
    table = forecast_table(vehicle_days(periodic, engine, warning, light), horizon=horizon)
    known = table.where(F.col("local_date") <= F.date_sub(F.lit(split), horizon + 1))
    # A missing reading is neither low nor high: it takes the training median, and a flag says so.
    medians = known.agg(*[F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None)), 0.5).alias(c) for c in FEATURES]).first()
    values = {c: F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in FEATURES}
    filled = {c: F.coalesce(v, F.lit(medians[c] or 0.0)) for c, v in values.items()}
    table = table.withColumns({f"{c}_missing": v.isNull().cast("double") for c, v in values.items()}).withColumns(filled)
    train = table.where(F.col("local_date") <= F.date_sub(F.lit(split), horizon + 1))
    score = table.where(F.col("local_date").between(F.lit(split), F.lit(last)))
    assembler = VectorAssembler(inputCols=[*FEATURES, *(f"{c}_missing" for c in FEATURES)], outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=200)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    return model.transform(score).select(
        "vehicle_id",
        F.col("local_date").alias("analysis_date"),
        F.lit(light).alias("light_type"),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("label") > 0).alias("lit_within_horizon"),
    )
