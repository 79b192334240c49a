"""Subsystem and final health scores of the daily feature table.

Scores are plain column expressions over one feature row, so scoring is a projection: no shuffle,
and the whole stage stays inside whole-stage code generation.

Two score shapes cover all fourteen sub-scores:

* ``over(x, t, k)``: 100 minus ``k`` points per unit above threshold ``t``, clamped to 0..100;
* ``away(x, t, k)``: 100 minus ``k`` points per unit on either side of target ``t``, clamped.

Arithmetic runs in double precision in the order written below (the brake score divides a sum by
three rather than weighting by a third), because the last bit decides rounding ties. Subsystem
scores round the exact binary value to 2 decimals with exact ties to even; the final score is the
weighted sum of the *rounded* subsystem scores, rounded by scaling to hundredths with ties to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import (
    away,
    nan_to,
    over,
    round_exact_half_even,
    round_scaled_half_even,
)
from fleetpulse.schemas import DAILY_SCORES, FEATURES, SUBSYSTEM_SCORES

# Defaults applied to NaN features before scoring. The two temperatures default to 85 here,
# though a missing input already became 0 in the feature table, so 85 only replaces NaN.
SCORING_DEFAULTS: dict[str, float] = {
    "engine_coolant_temp_avg": 85.0,
    "transmission_oil_temp_avg": 85.0,
    "battery_voltage_avg": 13.5,
    "temperature_ambient_avg": 20.0,
    "brake_pressure": 30.0,
    "alternator_output_avg": 0.0,
}

# Weights of the final score, in summation order.
FINAL_WEIGHTS: list[tuple[str, float]] = [
    ("engine_powertrain_score", 0.25),
    ("transmission_drivetrain_score", 0.15),
    ("brake_suspension_score", 0.15),
    ("adas_safety_score", 0.15),
    ("electrical_battery_score", 0.10),
    ("other_score", 0.20),
]


def fill_features(features: DataFrame) -> DataFrame:
    """Replace NaN features by their scoring defaults (NULL is already filled upstream)."""
    cols = []
    for f in FEATURES.fields:
        if f.name in SCORING_DEFAULTS:
            cols.append(nan_to(f.name, SCORING_DEFAULTS[f.name]).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return features.select(*cols)


def engine_powertrain() -> Column:
    c = F.col
    raw = (
        over(c("engine_rpm_avg"), 3000, 0.05) * 0.3
        + away(c("engine_coolant_temp_avg"), 85, 2) * 0.5
        + over(c("dtc_count"), 0, 25) * 0.2
    )
    return round_exact_half_even(raw, 2)


def transmission_drivetrain() -> Column:
    c = F.col
    raw = away(c("transmission_oil_temp_avg"), 85, 2) * 0.6 + over(c("gear_change_count"), 150, 0.2) * 0.4
    return round_exact_half_even(raw, 2)


def brake_suspension() -> Column:
    c = F.col
    raw = (
        over(c("abs_activation_count"), 5, 5)
        + over(c("suspension_shock_count"), 50, 0.4)
        + away(c("brake_pressure"), 30, 2)
    ) / 3
    return round_exact_half_even(raw, 2)


def adas_safety() -> Column:
    c = F.col
    raw = (over(c("adas_sensor_fault_count"), 1, 10) + over(c("aeb_activation_count"), 1, 10)) / 2
    return round_exact_half_even(raw, 2)


def electrical_battery() -> Column:
    c = F.col
    raw = away(c("battery_voltage_avg"), 13.5, 10) * 0.8 + over(c("engine_start_count"), 5, 10) * 0.2
    return round_exact_half_even(raw, 2)


def other_factors() -> Column:
    c = F.col
    raw = over(c("suddenacc_count"), 3, 5) * 0.7 + away(c("temperature_ambient_avg"), 20, 1) * 0.3
    return round_exact_half_even(raw, 2)


SUBSYSTEMS = {
    "engine_powertrain_score": engine_powertrain,
    "transmission_drivetrain_score": transmission_drivetrain,
    "brake_suspension_score": brake_suspension,
    "adas_safety_score": adas_safety,
    "electrical_battery_score": electrical_battery,
    "other_score": other_factors,
}


def final_score() -> Column:
    total = None
    for name, weight in FINAL_WEIGHTS:
        term = F.col(name) * F.lit(weight)
        total = term if total is None else total + term
    return round_scaled_half_even(total, 2)


def subsystem_score(features: DataFrame, name: str) -> DataFrame:
    """One subsystem score per feature row: vehicle_id, analysis_date and the score."""
    filled = fill_features(features)
    return filled.select("vehicle_id", "analysis_date", SUBSYSTEMS[name]().alias(name))


def score_vehicles(features: DataFrame) -> DataFrame:
    """The 23-column daily score table: features (without brake pressure), final and six scores."""
    filled = fill_features(features)
    scored = filled.select(
        *[F.col(f.name) for f in FEATURES.fields],
        *[SUBSYSTEMS[name]().alias(name) for name in SUBSYSTEM_SCORES],
    )
    return scored.select(
        *[F.col(f.name) for f in DAILY_SCORES.fields if f.name != "final_score" and f.name not in SUBSYSTEM_SCORES],
        final_score().alias("final_score"),
        *[F.col(name) for name in SUBSYSTEM_SCORES],
    )
