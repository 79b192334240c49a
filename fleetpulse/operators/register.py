"""The fleet owner's vehicle register next to the telemetry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.periods import local_date
from fleetpulse.operators.quality import unit_replacements

NEAR_DAYS = 7
"""Days by which the workshop's date of a replacement may differ from the counters'."""
COMPARED = [
    "acceleration_events", "lane_departure_events", "night_drive_ratio", "avg_drive_duration_minutes", "avg_speed", "avg_distance",
    "avg_final_score",
]


def register_audit(register: DataFrame, engine: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Where register and telemetry disagree: ``vehicle_id, finding, finding_date``.

    ``no_telemetry`` and ``not_registered`` name ids that only one side knows. A replaced control unit shows as
    a drop of all counters; ``replacement_not_registered`` is one without a date near it in the register, and
    ``replacement_not_seen`` a registered date from ``first`` to ``last`` without such a drop near it.
    """
    seen = engine.where("vehicle_id is not null").select("vehicle_id").distinct()
    listed = register.select("vehicle_id", "unit_replaced_on")
    dropped = unit_replacements(engine).select("vehicle_id", local_date("replaced_at").alias("seen_on")).distinct()
    near = F.abs(F.datediff("seen_on", "unit_replaced_on")) <= NEAR_DAYS
    no_date = F.lit(None).cast("date")

    def found(rows: DataFrame, name: str, day=no_date) -> DataFrame:
        return rows.select("vehicle_id", F.lit(name).alias("finding"), day.alias("finding_date"))

    unknown = dropped.join(listed, "vehicle_id").where(~F.coalesce(near, F.lit(False)))
    in_time = listed.join(seen, "vehicle_id", "left_semi").where(F.col("unit_replaced_on").between(F.lit(first), F.lit(last)))
    matched = in_time.join(dropped, "vehicle_id").where(near).select("vehicle_id")
    return (
        found(listed.join(seen, "vehicle_id", "left_anti"), "no_telemetry")
        .union(found(seen.join(listed, "vehicle_id", "left_anti"), "not_registered"))
        .union(found(unknown, "replacement_not_registered", F.col("seen_on")))
        .union(found(in_time.join(matched, "vehicle_id", "left_anti"), "replacement_not_seen", F.col("unit_replaced_on")))
    )


def model_normalised_report(report: DataFrame, register: DataFrame) -> DataFrame:
    """Each vehicle-month of ``report`` against all vehicles of the same model in that month.

    ``X_vs_model`` tells by how many standard deviations a vehicle's X is above the model's mean. It is null
    without a value or a model, and where the values hardly differ.
    """
    rows = report.join(register.select("vehicle_id", "model"), "vehicle_id", "left")
    peers = [F.count("*").alias("peers")]
    for c in COMPARED:
        peers += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"sd_{c}"), (F.max(c) - F.min(c)).alias(f"range_{c}")]
    # One row for each month and model.
    models = rows.where("model is not null").groupBy("analysis_month", "model").agg(*peers)
    rows = rows.join(F.broadcast(models), ["analysis_month", "model"], "left")
    against = [
        F.when(F.col(f"range_{c}") >= 1e-9, (F.col(c) - F.col(f"mean_{c}")) / F.col(f"sd_{c}")).alias(f"{c}_vs_model") for c in COMPARED
    ]
    return rows.select("vehicle_id", "analysis_month", "model", "peers", *against)
