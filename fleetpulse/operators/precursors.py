"""Which warning lights, and in which order, tend to come before a collision.

A pattern is an ordered list of up to three lights that one vehicle shows within a week. Joining lights with
themselves would list every combination of events, so a single scan keeps, for each pattern seen so far, only
when its latest occurrence began: if any occurrence can still be continued within the week, that one can.

A vehicle's history is cut into weeks, each scanned together with the week before for patterns that began
there, so that a vehicle with very many lights is spread over tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.periods import epoch_micros
from fleetpulse.operators.events import collision_events, warning_events

PLACEHOLDER_ID = "0" * 17
"""Sent by units that were never given a vehicle's id."""
WINDOW_MICROS = 168 * 3600 * 1_000_000
MOST_LIGHTS = 3
_LIGHTS = ["first_light", "second_light", "third_light"]
_FOUND = "vehicle_id string, first_light string, second_light string, third_light string, collided boolean"


def _patterns(key: tuple[str, int], rows: pd.DataFrame) -> pd.DataFrame:
    """The patterns whose last light is in one week of a vehicle, and whether a collision followed one of them."""
    vehicle, week = key
    crashes = sorted(rows["at"][rows["light"].isna()])
    lights = rows[rows["light"].notna()].sort_values("at")
    begun: dict[tuple[str, ...], int] = {}
    found: dict[tuple[str, ...], bool] = {}
    coming = 0
    for at, types in lights.groupby("at", sort=True)["light"]:
        while coming < len(crashes) and crashes[coming] <= at:
            coming += 1
        followed = coming < len(crashes) and crashes[coming] - at <= WINDOW_MICROS
        begun = {pattern: since for pattern, since in begun.items() if at - since <= WINDOW_MICROS}
        now = {(light,): at for light in types}
        now |= {(*pattern, light): since for pattern, since in begun.items() for light in types}
        if at // WINDOW_MICROS == week:
            for pattern in now:
                found[pattern] = followed or found.get(pattern, False)
        for pattern, since in now.items():
            if len(pattern) < MOST_LIGHTS:
                begun[pattern] = max(since, begun.get(pattern, since))
    out = [(vehicle, *pattern, *[None] * (MOST_LIGHTS - len(pattern)), collided) for pattern, collided in found.items()]
    return pd.DataFrame(out, columns=["vehicle_id", *_LIGHTS, "collided"])


def warning_sequences(warning: DataFrame, collision: DataFrame) -> DataFrame:
    """One row for each pattern of one to three lights that occurs: on how many ``vehicles``, and on how many of
    them a collision came within a week after it (``collision_vehicles`` and their ``collision_share``).

    Lights of one pattern come at strictly rising times, the last within a week of the first; others may lie
    between. Events dated 1970-01-01 by reset clocks and those under the placeholder id, which many vehicles
    share, are left out.
    """

    def events(rows: DataFrame, light, weeks: list[int]) -> DataFrame:
        """The events, each in its own week and in the others that need it."""
        rows = rows.where(F.col("vehicle_id") != PLACEHOLDER_ID).where("to_date(timestamp) != date'1970-01-01'")
        rows = rows.select("vehicle_id", epoch_micros("timestamp").alias("at"), light.alias("light"))
        week = F.floor(F.col("at") / WINDOW_MICROS)
        return rows.withColumn("week", F.explode(F.array(*(week + k for k in weeks))))

    lights = events(warning_events(warning), F.col("light_type"), [0, 1])
    collisions = events(collision_events(collision), F.lit(None).cast("string"), [0, -1])
    found = lights.unionByName(collisions).groupBy("vehicle_id", "week").applyInPandas(_patterns, _FOUND)
    by_vehicle = found.groupBy("vehicle_id", *_LIGHTS).agg(F.max("collided").alias("collided"))
    counts = by_vehicle.groupBy(*_LIGHTS).agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_if("collided").alias("collision_vehicles")
    )
    return counts.withColumn("collision_share", F.col("collision_vehicles") / F.col("vehicles"))
