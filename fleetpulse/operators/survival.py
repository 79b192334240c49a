"""How long vehicles stay free of a dashboard warning after it has come on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.periods import local_date
from fleetpulse.operators.events import warning_events

PLACEHOLDER_ID = "00000000000000000"
"""The id that units without one of their own send; many vehicles share it."""


def light_days(warning: DataFrame) -> DataFrame:
    """Distinct ``vehicle_id, light_type, local_date`` on which a light came on, without readings of reset
    clocks (1970-01-01) and of the placeholder id."""
    known = warning.where("to_date(timestamp) != date'1970-01-01'").where(F.col("vehicle_id") != PLACEHOLDER_ID)
    return warning_events(known).select("vehicle_id", "light_type", local_date().alias("local_date")).distinct()


def warning_survival(warning: DataFrame) -> DataFrame:
    """The Kaplan-Meier curve of each light type: ``light_type, days, at_risk, returned, survival``.

    Every day with a light starts a spell, which ends when the same light comes on again on a later day. A spell
    still open on the latest day of all lights counts as at risk up to then. There is a row for each length at
    which a spell ends: the spells at least as long, those that end there, and the share that lasts longer.
    """
    days = light_days(warning)
    last = days.agg(F.max("local_date")).first()[0]
    own = Window.partitionBy("vehicle_id", "light_type").orderBy("local_date")
    again = F.lead("local_date").over(own)
    spells = days.select("light_type", "local_date", again.alias("again"))
    length = F.datediff(F.coalesce("again", F.lit(last).cast("date")), "local_date").alias("days")
    # From here on there is a row for each light type and length, however many vehicles there are.
    lengths = spells.groupBy("light_type", length).agg(F.count("*").alias("spells"), F.count("again").alias("returned"))
    longer = Window.partitionBy("light_type").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("light_type").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("at_risk", F.sum("spells").over(longer)).where("returned > 0")
    stays = 1 - F.col("returned") / F.col("at_risk")
    return at_risk.select("light_type", "days", "at_risk", "returned", F.product(stays).over(shorter).alias("survival"))
