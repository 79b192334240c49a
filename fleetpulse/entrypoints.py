"""Runnable reports over a directory of raw telemetry tables.

Each function takes a ``SparkSession`` and the directory holding one Parquet dataset per raw table
(``<data_dir>/<table>.parquet``, rows carrying ``landed_at``) and returns a lazy ``DataFrame``.
Report periods are keyword arguments; their defaults are the sample periods used throughout the
documentation (day 2024-01-15, month 2024-01, and the range January to February 2024).

Reports that write tables (reloads, replacements, upserts, jobs and streams) work below a fresh
folder inside the session's shared checkpoint directory (``spark.checkpoint.dir``) and return the
written table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import periods
from fleetpulse.functions.periods import as_date, month_end, month_start
from fleetpulse.models import anomalies, segments, shifts, similar, warning_forecast
from fleetpulse.models import collision_risk as risk
from fleetpulse.operators import (
    activity,
    alignment,
    approx,
    daily,
    events,
    habits,
    precursors,
    quality,
    register,
    reports,
    scoring,
    survival,
)
from fleetpulse.plans.jobs import rebuild_warehouse as rebuild
from fleetpulse.plans.jobs import rescore_late_days as correct_late_days
from fleetpulse.plans.jobs import run_daily, run_monthly, serving_habits, serving_scores
from fleetpulse.schemas import DAILY_SCORE_KEYS, DAILY_SCORES, HABIT_KEYS, HABITS, RAW_TABLES, VEHICLE_REGISTER
from fleetpulse.session import shared_scratch
from fleetpulse.sinks.upsert import upsert
from fleetpulse.sinks.warehouse import (
    FEATURES_STAGING,
    HABITS_SERVING,
    HABITS_STAGING,
    SCORES_SERVING,
    Warehouse,
)
from fleetpulse.sources.lake import Lake
from fleetpulse.sources.raw import landed_before, read_raw, table_path

REPORT_DAY = dt.date(2024, 1, 15)
REPORT_MONTH = dt.date(2024, 1, 1)
RANGE_FIRST_DAY = dt.date(2024, 1, 1)
RANGE_LAST_DAY = dt.date(2024, 2, 29)
RANGE_FIRST_MONTH = dt.date(2024, 1, 1)
RANGE_LAST_MONTH = dt.date(2024, 2, 1)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_raw(spark, data_dir, n) for n in names]


DAILY_INPUTS = ("realtime_data", "periodic_data", "engine_status", "sudden_acceleration")
MONTHLY_INPUTS = ("engine_status", "sudden_acceleration", "realtime_data")


# ---------------------------------------------------------------- daily components


def driving_means(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """Per vehicle, integer mean RPM and mean brake pressure over one local day's driving samples
    (gear 'D', speed above 1, ignition 'ON')."""
    (rt,) = _tables(spark, data_dir, "realtime_data")
    return daily.driving_means(rt, as_date(day)).drop("local_date")


def sensor_means(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """Per vehicle, mean coolant, transmission-oil, battery, alternator and ambient readings over
    one local day."""
    (pd_,) = _tables(spark, data_dir, "periodic_data")
    return daily.sensor_means(pd_, as_date(day)).drop("local_date")


def counter_deltas(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """Per vehicle, growth (maximum minus minimum) of six cumulative engine counters within one
    local day."""
    (es,) = _tables(spark, data_dir, "engine_status")
    return daily.counter_deltas(es, as_date(day)).drop("local_date")


def engine_starts(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """Per vehicle, the number of ignition-'ON' engine rows on one local day."""
    (es,) = _tables(spark, data_dir, "engine_status")
    return daily.engine_starts(es, as_date(day)).drop("local_date")


def sudden_counts(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """Per vehicle, harsh accelerations on one local day."""
    (sa,) = _tables(spark, data_dir, "sudden_acceleration")
    return daily.sudden_counts(sa, as_date(day)).drop("local_date")


# ---------------------------------------------------------------- daily features and scores


def daily_features(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """The 15 daily health features of one local day for every vehicle with engine rows, defaults
    filled."""
    d = as_date(day)
    return daily.daily_features(*_tables(spark, data_dir, *DAILY_INPUTS), d, d)


def daily_features_range(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY
) -> DataFrame:
    """The daily health features of every local day in a range, in one job."""
    return daily.daily_features(*_tables(spark, data_dir, *DAILY_INPUTS), as_date(first), as_date(last))


def daily_scores(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """Six subsystem scores and the weighted final health score of one local day, with the exported
    features."""
    return scoring.score_vehicles(daily_features(spark, data_dir, day))


def daily_scores_range(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY
) -> DataFrame:
    """Daily health scores of every local day in a range, in one job."""
    return scoring.score_vehicles(daily_features_range(spark, data_dir, first, last))


def _subsystem(name: str, inputs: str):
    def report(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
        return scoring.subsystem_score(daily_features(spark, data_dir, day), name)

    report.__name__ = name.removesuffix("_score")
    report.__doc__ = f"``{name}`` per vehicle for one local day, from {inputs}."
    return report


score_engine = _subsystem("engine_powertrain_score", "RPM, coolant temperature and trouble codes")
score_transmission = _subsystem("transmission_drivetrain_score", "oil temperature and gear changes")
score_brake = _subsystem("brake_suspension_score", "ABS activations, suspension shocks and brake pressure")
score_adas = _subsystem("adas_safety_score", "sensor faults and emergency braking activations")
score_electrical = _subsystem("electrical_battery_score", "battery voltage and engine starts")
score_other = _subsystem("other_score", "harsh accelerations and ambient temperature")


# ---------------------------------------------------------------- monthly habits


def _month(spark, data_dir, fn, table, month):
    (t,) = _tables(spark, data_dir, table)
    return fn(t, month_start(month)).drop("local_month")


def acceleration_events(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Per vehicle, harsh accelerations in one local month."""
    return _month(spark, data_dir, habits.acceleration_events, "sudden_acceleration", month)


def lane_departures(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Per vehicle, growth of the lane-departure warning counter over ignition-on rows in one local
    month."""
    return _month(spark, data_dir, habits.lane_departures, "engine_status", month)


def night_ratio(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Per vehicle, the share of ignition-on engine rows at local night (20:00-06:00) in one local
    month."""
    return _month(spark, data_dir, habits.night_ratio, "engine_status", month)


def trips(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Per vehicle, one trip per local day with ignition-on rows, numbered by start time, for one
    local month."""
    t = _month(spark, data_dir, habits.trips, "engine_status", month)
    return t.select("vehicle_id", "trip_id", "trip_date", "start_time", "end_time")


def trip_duration(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Per vehicle, the mean trip length in minutes for one local month, from whole-second trips."""
    return _month(spark, data_dir, habits.trip_duration, "engine_status", month)


def mean_speed(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Per vehicle, the mean speed of moving ignition-on samples in one local month."""
    return _month(spark, data_dir, habits.mean_speed, "realtime_data", month)


def trip_distance(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Per vehicle, trips and the mean odometer distance per trip in one local month."""
    return _month(spark, data_dir, habits.trip_distance, "engine_status", month)


def monthly_habits(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """The six monthly driving-habit metrics of one local month for vehicles with ignition-on rows."""
    m = month_start(month)
    return habits.monthly_habits(*_tables(spark, data_dir, *MONTHLY_INPUTS), m, m)


def monthly_habits_range(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_MONTH, last=RANGE_LAST_MONTH
) -> DataFrame:
    """Monthly driving habits of every local month in a range, in one job."""
    return habits.monthly_habits(
        *_tables(spark, data_dir, *MONTHLY_INPUTS), month_start(first), month_start(last)
    )


# ---------------------------------------------------------------- periods


def local_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local time, date, month, hour and night flag of each engine_status reading."""
    (es,) = _tables(spark, data_dir, "engine_status")
    return es.where(F.col("timestamp").isNotNull()).select(
        "vehicle_id",
        "timestamp",
        periods.local_time().alias("local_time"),
        periods.local_date().alias("local_date"),
        periods.local_month().alias("local_month"),
        periods.local_hour().alias("local_hour"),
        periods.is_night().alias("is_night"),
    )


# ---------------------------------------------------------------- lake scans and warehouse loads

REPLACE_FIRST_DAY = dt.date(2024, 1, 15)
REPLACE_SECOND_DAY = dt.date(2024, 1, 16)


def _warehouse(spark: SparkSession, label: str):
    return Warehouse(spark, shared_scratch(spark, label))


def _lake(spark: SparkSession, data_dir: str):
    return Lake(spark, data_dir, layout="landed")


def scan_day(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """Every engine_status row filed in one UTC day folder of the lake."""
    return _lake(spark, data_dir).scan_day("engine_status", as_date(day))


def scan_month(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Every sudden_acceleration row filed in the UTC day folders of one month."""
    return _lake(spark, data_dir).scan_month("sudden_acceleration", month_start(month))


def reload_day(spark: SparkSession, data_dir: str, month=REPORT_MONTH, again=REPORT_DAY) -> DataFrame:
    """Reload every local day of a month into an empty warehouse, then one day again; read back."""
    wh = _warehouse(spark, "reload-day")
    lake = _lake(spark, data_dir)
    m = month_start(month)
    wh.ensure_tables(["engine_status"])
    wh.reload_days(lake, "engine_status", m, month_end(m))
    wh.reload_days(lake, "engine_status", as_date(again))
    return wh.read("engine_status").select(*RAW_TABLES["engine_status"].fieldNames(), "local_date")


def reload_month(spark: SparkSession, data_dir: str, first=RANGE_FIRST_MONTH, second=RANGE_LAST_MONTH) -> DataFrame:
    """Reload two local months into an empty warehouse, then the first again; read back."""
    wh = _warehouse(spark, "reload-month")
    lake = _lake(spark, data_dir)
    wh.ensure_tables(["sudden_acceleration"])
    for m in (first, second, first):
        wh.reload_months(lake, "sudden_acceleration", month_start(m))
    cols = RAW_TABLES["sudden_acceleration"].fieldNames()
    return wh.read("sudden_acceleration").select(*cols, "local_date")


def replace_features_table(
    spark: SparkSession, data_dir: str, first=REPLACE_FIRST_DAY, second=REPLACE_SECOND_DAY
) -> DataFrame:
    """Write one day's features to the staging table, replace them with another day's, read back."""
    wh = _warehouse(spark, "replace-features")
    wh.ensure_tables([FEATURES_STAGING])
    for day in (first, second):
        wh.replace_table(daily_features(spark, data_dir, day), FEATURES_STAGING)
    return wh.read(FEATURES_STAGING)


def replace_habit_month(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_MONTH, second=RANGE_LAST_MONTH
) -> DataFrame:
    """Write two months of habits to staging, then replace the first month again; read back."""
    wh = _warehouse(spark, "replace-habits")
    wh.ensure_tables([HABITS_STAGING])
    for m in (first, second, first):
        m = month_start(m)
        wh.replace_period(monthly_habits(spark, data_dir, m), HABITS_STAGING, m)
    return wh.read(HABITS_STAGING)


# ---------------------------------------------------------------- upserts and jobs

EARLY_DAILY_CUTOFF = dt.datetime(2024, 1, 15, 9, 0, 0)
EARLY_MONTHLY_CUTOFF = dt.datetime(2024, 1, 25, 0, 0, 0)


def _landed_before(tables: list[DataFrame], cutoff: dt.datetime) -> list[DataFrame]:
    return [landed_before(t, cutoff) for t in tables]


def upsert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into an empty serving table: scores of 2024-01-14, an early partial run of
    2024-01-15 (rows landed before 09:00 that day), the full 2024-01-15, then an empty batch."""

    wh = _warehouse(spark, "upsert-scores")
    wh.ensure_tables([SCORES_SERVING])
    target = wh.path(SCORES_SERVING)
    tables = _tables(spark, data_dir, *DAILY_INPUTS)
    day = REPORT_DAY
    early = daily.daily_features(*_landed_before(tables, EARLY_DAILY_CUTOFF), day, day)
    batches = [
        daily_scores(spark, data_dir, day - dt.timedelta(days=1)),
        scoring.score_vehicles(early),
        daily_scores(spark, data_dir, day),
        daily_scores(spark, data_dir, day).limit(0),
    ]
    for batch in batches:
        upsert(spark, batch, target, DAILY_SCORE_KEYS, "analysis_date", DAILY_SCORES)
    return wh.read(SCORES_SERVING)


def upsert_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into an empty serving table: an early partial run of 2024-01 (rows landed before
    2024-01-25), 2024-02, the full 2024-01, then an empty batch."""

    wh = _warehouse(spark, "upsert-habits")
    wh.ensure_tables([HABITS_SERVING])
    target = wh.path(HABITS_SERVING)
    tables = _tables(spark, data_dir, *MONTHLY_INPUTS)
    jan, feb = RANGE_FIRST_MONTH, RANGE_LAST_MONTH
    batches = [
        habits.monthly_habits(*_landed_before(tables, EARLY_MONTHLY_CUTOFF), jan, jan),
        monthly_habits(spark, data_dir, feb),
        monthly_habits(spark, data_dir, jan),
        monthly_habits(spark, data_dir, jan).limit(0),
    ]
    for batch in batches:
        upsert(spark, batch, target, HABIT_KEYS, "analysis_month", HABITS)
    return wh.read(HABITS_SERVING)


def daily_score_job(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """The daily job for one local day into a fresh warehouse; the serving table read back."""
    wh = _warehouse(spark, "daily-job")
    d = as_date(day)
    run_daily(spark, _lake(spark, data_dir), wh, d, d)
    return serving_scores(wh)


def monthly_habit_job(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """The monthly job for one local month into a fresh warehouse; the serving table read back."""
    wh = _warehouse(spark, "monthly-job")
    m = month_start(month)
    run_monthly(spark, _lake(spark, data_dir), wh, m, m)
    return serving_habits(wh)


def daily_score_backfill(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY
) -> DataFrame:
    """The daily job over a run of days into one fresh serving table, as one set of Spark jobs."""
    wh = _warehouse(spark, "daily-backfill")
    run_daily(spark, _lake(spark, data_dir), wh, as_date(first), as_date(last))
    return serving_scores(wh)


def monthly_habit_backfill(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_MONTH, last=RANGE_LAST_MONTH
) -> DataFrame:
    """The monthly job over a run of months into one fresh staging and serving table."""
    wh = _warehouse(spark, "monthly-backfill")
    run_monthly(spark, _lake(spark, data_dir), wh, month_start(first), month_start(last))
    return serving_habits(wh)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole warehouse, as tables that SQL reads by name, and return what each holds per period."""
    return rebuild(_named(spark, data_dir, RAW_NAMES), _warehouse(spark, "rebuild"))


def rescore_late_days(spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY) -> DataFrame:
    """Run the daily job over a run of days, then correct the vehicle-days that late rows belong to; one row each
    with its final score before and after."""
    wh, first, last = _warehouse(spark, "rescore"), as_date(first), as_date(last)
    run_daily(spark, _lake(spark, data_dir), wh, first, last)
    return correct_late_days(_named(spark, data_dir, DAILY_INPUTS), wh, first, last)


# ---------------------------------------------------------------- data quality

RAW_NAMES = (
    "realtime_data",
    "periodic_data",
    "engine_status",
    "sudden_acceleration",
    "collision",
    "warning_light",
)


def _named(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_raw(spark, data_dir, n) for n in names}


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows and distinct readings ignoring the landing time."""
    return quality.repeated_rows(_named(spark, data_dir, RAW_NAMES))


def dedupe_engine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """engine_status with repeated deliveries removed, each reading kept once with its first
    landing time."""
    (es,) = _tables(spark, data_dir, "engine_status")
    return quality.dedupe(es, "engine_status")


def late_rows_by_day(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY
) -> DataFrame:
    """Per table and local day, rows that land too late for the day's reload to read them."""
    return quality.late_rows_by_day(_named(spark, data_dir, DAILY_INPUTS), as_date(first), as_date(last))


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and engine counter, how often the cumulative counter goes backwards."""
    (es,) = _tables(spark, data_dir, "engine_status")
    return quality.counter_resets(es)


def id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle ids stored in several spellings that differ only by case or surrounding white space."""
    return quality.id_variants(_named(spark, data_dir, RAW_NAMES))


def table_coverage(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY
) -> DataFrame:
    """Per vehicle and local day, which of the four daily inputs hold rows, and whether it is
    scored."""
    return quality.table_coverage(_named(spark, data_dir, DAILY_INPUTS), as_date(first), as_date(last))


def ignition_cycles(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY
) -> DataFrame:
    """Per vehicle and local day, ignition-'ON' rows next to real off-to-on switch-ons."""
    (es,) = _tables(spark, data_dir, "engine_status")
    return quality.ignition_cycles(es, as_date(first), as_date(last))


def quarantine_oversize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables into a fresh warehouse without the rows that hold a string beyond its declared
    size in UTF-8 bytes, and return the quarantine: one row per such value."""
    wh = _warehouse(spark, "quarantine")
    for name, rows in _named(spark, data_dir, RAW_NAMES).items():
        wh.load_all(name, rows)
    return wh.read_quarantine().select("table_name", "vehicle_id", "timestamp", "landed_at", "column_name", "byte_length")


def unit_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, the readings at which every engine counter drops at once, with the values before and after."""
    (es,) = _tables(spark, data_dir, "engine_status")
    return quality.unit_replacements(es)


# ---------------------------------------------------------------- score and habit reports


def score_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day, the final score and its change from the previous scored day."""
    return reports.score_change(daily_scores_range(spark, data_dir))


def monthly_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and month, scored days and the mean, lowest and highest final score."""
    return reports.monthly_score_summary(daily_scores_range(spark, data_dir))


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, scored vehicles and the fleet means of the final and six subsystem scores."""
    return reports.fleet_daily_summary(daily_scores_range(spark, data_dir))


def fleet_monthly_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, fleet totals and means of the driving-habit metrics."""
    return reports.fleet_monthly_habits(monthly_habits_range(spark, data_dir))


def top_night_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten vehicles with the highest night-driving share."""
    return reports.top_night_drivers(monthly_habits_range(spark, data_dir))


def worst_vehicles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the five vehicles with the lowest final health score."""
    return reports.worst_vehicles_daily(daily_scores_range(spark, data_dir))


def vehicle_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and month, driving habits next to the month's health-score summary."""
    return reports.vehicle_monthly_report(
        monthly_habits_range(spark, data_dir), daily_scores_range(spark, data_dir)
    )


# ---------------------------------------------------------------- events


def collision_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and local month, distinct collisions and the worst damage."""
    (c,) = _tables(spark, data_dir, "collision")
    return events.collision_monthly(c)


def warning_light_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, local day and normalised light type, distinct warning-light events."""
    (w,) = _tables(spark, data_dir, "warning_light")
    return events.warning_light_daily(w)


def collision_context(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY
) -> DataFrame:
    """Context of each collision; scores are computed only for the collision vehicle-days."""
    c, s, r, p, e = _tables(
        spark, data_dir, "collision", "sudden_acceleration", "realtime_data", "periodic_data", "engine_status"
    )
    days = events.collision_days(c)
    small = events.fits(days, events.MAX_BROADCAST_EVENTS)
    inputs = [events.restrict_to_days(t, days, small) for t in (r, p, e, s)]
    scores = scoring.score_vehicles(daily.daily_features(*inputs, as_date(first), as_date(last)))
    return events.collision_context(c, s, r, scores)


def aligned_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every driving sample next to the vehicle's latest sensor readings and counters."""
    return alignment.aligned_telemetry(*_tables(spark, data_dir, "realtime_data", "periodic_data", "engine_status"))


def drive_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ignition-on realtime samples split into driving sessions at gaps over ten minutes."""
    (r,) = _tables(spark, data_dir, "realtime_data")
    return events.drive_sessions(r)


# ---------------------------------------------------------------- approximate reports


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY
) -> DataFrame:
    """Per table and local day, an estimate of the distinct vehicles reporting (HyperLogLog++)."""
    return approx.approx_distinct_vehicles(
        _named(spark, data_dir, DAILY_INPUTS), as_date(first), as_date(last)
    )


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, approximate 10th, 50th and 90th percentiles of the fleet's final scores."""
    return approx.approx_score_percentiles(daily_scores_range(spark, data_dir))


def approx_speed_quantiles(
    spark: SparkSession, data_dir: str, first=RANGE_FIRST_MONTH, last=RANGE_LAST_MONTH
) -> DataFrame:
    """Per vehicle and month, approximate median and 95th-percentile moving speed."""
    (r,) = _tables(spark, data_dir, "realtime_data")
    return approx.approx_speed_quantiles(r, month_start(first), month_start(last))


# ---------------------------------------------------------------- learned reports


def habit_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Driving-style segment of each vehicle-month (k-means on habits)."""
    (es,) = _tables(spark, data_dir, "engine_status")
    first, last = _stored_days(es)
    rows, _ = segments.habit_segments(monthly_habits_range(spark, data_dir, first, last), k=k)
    return rows.drop("scaled")


def collision_risk_model(
    spark: SparkSession, data_dir: str, train_month=RANGE_FIRST_MONTH, score_month=RANGE_LAST_MONTH
) -> DataFrame:
    """Collision risk of each vehicle active in ``score_month``, learnt from ``train_month``."""
    return risk.collision_risk(
        _named(spark, data_dir, RAW_NAMES), month_start(train_month), month_start(score_month)
    )


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodic readings far outside the fleet's normal range for their sensor and mode."""
    (p,) = _tables(spark, data_dir, "periodic_data")
    return anomalies.sensor_anomalies(p)


def warning_light_forecast(spark: SparkSession, data_dir: str, light: str = "BATTERY", days: int = 30) -> DataFrame:
    """Daily probability that each vehicle lights ``light`` within the next three days, over the last ``days``
    stored days, learnt from those before."""
    p, e, w = _tables(spark, data_dir, "periodic_data", "engine_status", "warning_light")
    _, last = _stored_days(e)
    return warning_forecast.warning_light_forecast(p, e, w, light, split=last - dt.timedelta(days=days), last=last)


# ---------------------------------------------------------------- trends and reset-aware growth


def _stored_days(engine: DataFrame, reset_clocks: bool = False) -> tuple[dt.date, dt.date]:
    """First and last local day with engine rows. Readings of units with a reset clock, dated 1970-01-01,
    count only if asked for."""
    rows = engine if reset_clocks else engine.where("timestamp >= timestamp_ntz'1970-01-02'")
    first, last = rows.agg(F.min(periods.local_date()), F.max(periods.local_date())).first()
    return (first, last) if first else (RANGE_FIRST_DAY, RANGE_FIRST_DAY)


def fleet_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day with scored vehicles, the fleet's mean subsystem scores and their trailing 28-day means."""
    (es,) = _tables(spark, data_dir, "engine_status")
    return reports.fleet_score_drift(daily_scores_range(spark, data_dir, *_stored_days(es, reset_clocks=True)))


def score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score band, how often a warning light or a collision follows a scored day within a week."""
    es, warning, collision = _tables(spark, data_dir, "engine_status", "warning_light", "collision")
    first, last = _stored_days(es, reset_clocks=True)
    return reports.score_validation(daily_scores_range(spark, data_dir, first, last), warning, collision, last)


def score_trend(spark: SparkSession, data_dir: str, min_days: int = 5) -> DataFrame:
    """Per vehicle, the least-squares slope of the final score over all its scored
    days (points per day), to flag vehicles whose health is drifting down."""
    (es,) = _tables(spark, data_dir, "engine_status")
    return reports.score_trend(daily_scores_range(spark, data_dir, *_stored_days(es)), min_days)


def counter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, local day and engine counter: maximum minus minimum next to growth summed
    over forward steps only, so unit replacements that reset a counter stop inflating it."""
    (es,) = _tables(spark, data_dir, "engine_status")
    return quality.counter_growth(es, *_stored_days(es, reset_clocks=True))


def score_shifts(spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY) -> DataFrame:
    """Periods of steady health score per vehicle."""
    return shifts.score_shifts(daily_scores_range(spark, data_dir, first, last))


def warning_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warning-light type, how long vehicles stay free of a light after it has come on."""
    (warning,) = _tables(spark, data_dir, "warning_light")
    return survival.warning_survival(warning)


def warning_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered patterns of warning lights, and how often a collision follows them."""
    return precursors.warning_sequences(*_tables(spark, data_dir, "warning_light", "collision"))


def similar_vehicles(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """For every vehicle, the five with the most similar driving habits in a month."""
    return similar.similar_vehicles(monthly_habits(spark, data_dir, month))


def rolling_active_vehicles(spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY) -> DataFrame:
    """Per day, about how many vehicles drove in the last 7 and 28 days, from stored daily summaries."""
    (realtime,) = _tables(spark, data_dir, "realtime_data")
    folder = shared_scratch(spark, "daily-vehicles")
    activity.store_daily_vehicles(realtime, folder)
    return activity.rolling_active_vehicles(spark, folder, as_date(first), as_date(last), [7, 28])


# ---------------------------------------------------------------- the vehicle register


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(VEHICLE_REGISTER).parquet(table_path(data_dir, "vehicle_register"))


def register_audit(spark: SparkSession, data_dir: str, first=RANGE_FIRST_DAY, last=RANGE_LAST_DAY) -> DataFrame:
    """Where the vehicle register and the telemetry disagree."""
    (es,) = _tables(spark, data_dir, "engine_status")
    return register.register_audit(_register(spark, data_dir), es, as_date(first), as_date(last))


def model_normalised_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly report of each vehicle against vehicles of the same model."""
    return register.model_normalised_report(vehicle_monthly_report(spark, data_dir), _register(spark, data_dir))
