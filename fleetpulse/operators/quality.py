"""Data-quality reports over the raw telemetry tables.

They size the problems the scoring jobs inherit from the lake: repeated deliveries, rows landing
too late for their reload, cumulative counters that go backwards, vehicle ids spelt several ways,
vehicle-days some inputs miss, ignition rows that are not real switch-ons, and values longer than
the declared column sizes.

All reports are aggregations with map-side partial aggregation, or ordered scans split into time
buckets (:mod:`fleetpulse.operators.sequences`), so a hot id never lands in a single task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.periods import in_local_days, landing_date, local_date
from fleetpulse.functions.text import canonical_vehicle_id, utf8_length
from fleetpulse.operators.daily import ignition_on
from fleetpulse.operators.sequences import bucket_width, with_previous
from fleetpulse.schemas import DECLARED_LENGTHS, ENGINE_COUNTERS, LANDED_AT, RAW_TABLES


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, and distinct readings (all columns but ``landed_at``).

    One aggregation per table groups by the reading columns, counting rows and distinct landing
    times (never NULL); a second, global aggregation adds them up.
    """
    frames = []
    for name, df in tables.items():
        reading = RAW_TABLES[name].fieldNames()
        per_reading = df.groupBy(*reading).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct(LANDED_AT).alias("landings")
        )
        frames.append(
            per_reading.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
                F.coalesce(F.sum("landings"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.count(F.lit(1)).alias("distinct_readings"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union_all(frames)


def dedupe(df: DataFrame, table: str) -> DataFrame:
    """One row per distinct reading (declared columns, NULLs equal), with its first landing."""
    reading = RAW_TABLES[table].fieldNames()
    return df.groupBy(*reading).agg(F.min(LANDED_AT).alias(LANDED_AT))


def late_rows_by_day(tables: dict[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """Per table and local day: rows of the day, and those landing outside folders D-1 and D."""
    frames = []
    for name, df in tables.items():
        rows = df.where(in_local_days(first, last)).withColumn("local_date", local_date())
        folder = landing_date()
        on_time = (folder == F.col("local_date")) | (folder == F.date_sub(F.col("local_date"), 1))
        frames.append(
            rows.groupBy("local_date")
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(~on_time).alias("missed_count"),
            )
            .select(F.lit(name).alias("table_name"), "local_date", "row_count", "missed_count")
        )
    return _union_all(frames)


def _counter_rows(engine: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and distinct timestamp with the lowest (``lo_``) and highest (``hi_``) value of each
    engine counter, and the highest of the latest earlier reading that has one (``prev_hi_``)."""
    rows = engine.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
    ends = [f(c).alias(f"{name}_{c}") for c in ENGINE_COUNTERS for name, f in (("lo", F.min), ("hi", F.max))]
    readings = rows.groupBy(*keys, "timestamp").agg(*ends)
    width = bucket_width(rows, keys, "timestamp")
    return with_previous(readings, keys, "timestamp", [f"hi_{c}" for c in ENGINE_COUNTERS], bucket_seconds=width, skip_nulls=True)


def _went_back(counter: str) -> Column:
    return F.col(f"lo_{counter}") < F.col(f"prev_hi_{counter}")


def counter_resets(engine: DataFrame) -> DataFrame:
    """Per vehicle and counter, how often the counter goes backwards between distinct readings.

    A reset happens at timestamp t when the smallest value at t is below the largest value at the
    previous distinct timestamp that has one.
    """
    rows = _counter_rows(engine, ["vehicle_id"])
    counts = rows.groupBy("vehicle_id").agg(*[F.count_if(_went_back(c)).alias(c) for c in ENGINE_COUNTERS])
    return counts.unpivot("vehicle_id", ENGINE_COUNTERS, "counter_name", "reset_count").where("reset_count > 0")


def unit_replacements(engine: DataFrame) -> DataFrame:
    """Readings at which every engine counter drops at once, as after the control unit was replaced.

    Counters are compared between neighbouring distinct timestamps of a vehicle, the largest value before
    with the smallest after, where both exist and the one before is above 0. Readings of 1970-01-01 come
    from reset clocks and are left out. Returns the values before and after of all counters.
    """
    rows = engine.where("vehicle_id is not null and timestamp is not null and to_date(timestamp) != date'1970-01-01'")
    ends = [f(c).alias(f"{name}_{c}") for c in ENGINE_COUNTERS for name, f in (("lo", F.min), ("hi", F.max))]
    readings = rows.groupBy("vehicle_id", "timestamp").agg(*ends)
    width = bucket_width(rows, ["vehicle_id"], "timestamp")
    readings = with_previous(readings, ["vehicle_id"], "timestamp", ["timestamp", *(f"hi_{c}" for c in ENGINE_COUNTERS)], bucket_seconds=width)
    dropped = [F.when(F.col(f"prev_hi_{c}") > 0, _went_back(c)) for c in ENGINE_COUNTERS]
    some = F.coalesce(*dropped).isNotNull()
    every = reduce(and_, [F.coalesce(d, F.lit(True)) for d in dropped])
    values = [x for c in ENGINE_COUNTERS for x in (F.col(f"prev_hi_{c}").alias(f"{c}_before"), F.col(f"lo_{c}").alias(f"{c}_after"))]
    return readings.where(some & every).select(
        "vehicle_id", F.col("timestamp").alias("replaced_at"), F.col("prev_timestamp").alias("previous_at"), *values
    )


def id_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw vehicle-id spellings that share a canonical form (trimmed, upper-cased) with others."""
    ids = _union_all(
        [df.select(F.col("vehicle_id").alias("raw_id")) for df in tables.values()]
    ).where(F.col("raw_id").isNotNull())
    counts = ids.groupBy("raw_id").agg(F.count(F.lit(1)).alias("row_count"))
    counts = counts.withColumn("canonical_id", canonical_vehicle_id("raw_id"))
    spellings = counts.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("spellings"))
    shared = spellings.where(F.col("spellings") >= 2).select("canonical_id")
    return counts.join(shared, "canonical_id", "left_semi").select("canonical_id", "raw_id", "row_count")


COVERAGE_FLAGS = {
    "engine_status": "has_engine",
    "realtime_data": "has_realtime",
    "periodic_data": "has_periodic",
    "sudden_acceleration": "has_sudden",
}


def table_coverage(tables: dict[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """Per vehicle and local day, which of the four daily inputs have rows; scored = has_engine."""
    frames = []
    for name, flag in COVERAGE_FLAGS.items():
        rows = tables[name].where(in_local_days(first, last) & F.col("vehicle_id").isNotNull())
        frames.append(
            rows.select(
                "vehicle_id",
                local_date().alias("local_date"),
                *[F.lit(f == flag).alias(f) for f in COVERAGE_FLAGS.values()],
            )
        )
    agg = _union_all(frames).groupBy("vehicle_id", "local_date").agg(
        *[F.max(f).alias(f) for f in COVERAGE_FLAGS.values()]
    )
    return agg.select(
        "vehicle_id",
        "local_date",
        "has_engine",
        "has_realtime",
        "has_periodic",
        "has_sudden",
        F.col("has_engine").alias("scored"),
    )


def ignition_cycles(engine: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per vehicle and local day: ignition-'ON' rows, and real switch-ons (off-to-on).

    A switch-on happens at a distinct timestamp with an 'ON' row when it is the day's first
    timestamp or no row at the day's previous distinct timestamp is 'ON'.
    """
    rows = engine.where(
        in_local_days(first, last) & F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
    ).withColumn("local_date", local_date())
    per_ts = rows.groupBy("vehicle_id", "local_date", "timestamp").agg(
        F.count_if(ignition_on()).alias("on_rows"),
    ).withColumn("any_on", F.col("on_rows") > 0)
    width = bucket_width(rows, ["vehicle_id", "local_date"], "timestamp")
    seq = with_previous(per_ts, ["vehicle_id", "local_date"], "timestamp", ["any_on"], bucket_seconds=width)
    switch_on = F.col("any_on") & (F.col("prev_any_on").isNull() | ~F.col("prev_any_on"))
    return seq.groupBy("vehicle_id", "local_date").agg(
        F.sum("on_rows").cast("long").alias("on_rows"),
        F.count_if(switch_on).alias("start_count"),
    )


def oversize_values(df: DataFrame, table: str, extra: list[str] | None = None) -> DataFrame:
    """One row per (row, column) whose value is longer than its declared size in UTF-8 bytes.

    ``first_of_row`` marks one value of each row, to count rows by. ``extra`` columns of ``df`` are carried
    along after the standard ones.
    """
    extra = extra or []
    limits = DECLARED_LENGTHS[table]
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), utf8_length(c).alias("byte_length"), F.lit(n).alias("limit"))
            for c, n in limits.items()
        ]
    )
    cols = ["vehicle_id", "timestamp", LANDED_AT]
    bad = F.filter(checks, lambda v: v["byte_length"] > v["limit"])
    return df.select(*cols, *extra, F.posexplode(bad).alias("place", "v")).select(
        F.lit(table).alias("table_name"),
        *cols,
        F.col("v.column_name").alias("column_name"),
        F.col("v.byte_length").cast("int").alias("byte_length"),
        (F.col("place") == 0).alias("first_of_row"),
        *extra,
    )


def within_declared_sizes(df: DataFrame, table: str) -> DataFrame:
    """Rows whose every string fits its declared size (NULL always fits): the rows to load."""
    ok = F.lit(True)
    for c, n in DECLARED_LENGTHS[table].items():
        ok = ok & (F.col(c).isNull() | (utf8_length(c) <= n))
    return df.where(ok)


def quarantine_oversize_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([oversize_values(df, name) for name, df in tables.items()]).drop("first_of_row")


def counter_growth(engine: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per vehicle, local day and counter: growth as maximum minus minimum (what the daily score
    uses) next to reset-aware growth, the sum of forward steps between the highest values of
    consecutive distinct readings of the day (a step back, a reset, adds nothing and the next
    step starts from its value), and the number of steps back.

    Steps come from the previous distinct reading within the same day, through the bucketed
    sequence helper, so the placeholder id's many devices never meet in one task.
    """
    rows = engine.where(in_local_days(first, last)).withColumn("local_date", local_date())
    seq = _counter_rows(rows, ["vehicle_id", "local_date"])

    def measures(c: str) -> Column:
        step = F.col(f"hi_{c}") - F.col(f"prev_hi_{c}")
        return F.struct(
            F.lit(c).alias("counter_name"),
            (F.max(f"hi_{c}") - F.min(f"lo_{c}")).alias("max_minus_min"),
            F.coalesce(F.sum(F.when(step > 0, step)), F.lit(0)).cast("long").alias("forward_growth"),
            F.count_if(_went_back(c)).alias("resets"),
        )

    growth = seq.groupBy("vehicle_id", "local_date").agg(F.array(*map(measures, ENGINE_COUNTERS)).alias("counters"))
    return growth.select("vehicle_id", "local_date", F.inline("counters")).where("max_minus_min is not null")
