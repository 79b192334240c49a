"""Local-time periods of telemetry readings.

Readings are stored with a UTC ``timestamp`` (no zone). Reports use local time, a fixed offset
ahead of UTC with no daylight saving, so every helper works on ``timestamp_ntz`` arithmetic and
gives the same answer whatever the session time zone is.

Period filters are written as half-open ranges on the stored timestamp, so Parquet scans receive
them as pushed filters; ``local_date`` is only derived after the range has cut the rows down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours that local time runs ahead of the stored UTC timestamp.
LOCAL_OFFSET_HOURS = 9
# Night is local 20:00 up to but excluding 06:00.
NIGHT_START_HOUR = 20
NIGHT_END_HOUR = 6

_EPOCH = dt.datetime(1970, 1, 1)
_MICROS = 1_000_000


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def month_start(value: dt.date | str) -> dt.date:
    """First day of the month holding ``value`` (``YYYY-MM`` is accepted too)."""
    if isinstance(value, str) and len(value) == 7:
        value = value + "-01"
    d = as_date(value)
    return d.replace(day=1)


def next_month(month: dt.date) -> dt.date:
    return (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def month_end(month: dt.date) -> dt.date:
    """Last day of the month starting at ``month``."""
    return next_month(month) - dt.timedelta(days=1)


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    out, m = [], month_start(first)
    while m <= last:
        out.append(m)
        m = next_month(m)
    return out


def previous_day(run_date: dt.date | str) -> dt.date:
    """The day a daily run dated ``run_date`` reports on: the day before."""
    return as_date(run_date) - dt.timedelta(days=1)


def reporting_month(run_date: dt.date | str) -> dt.date:
    """The month a monthly run dated ``run_date`` reports on: that of the day before."""
    return month_start(previous_day(run_date))


def utc_range_of_local_days(
    first: dt.date, last: dt.date, offset_hours: int = LOCAL_OFFSET_HOURS
) -> tuple[dt.datetime, dt.datetime]:
    """Stored-timestamp bounds ``[lo, hi)`` of local days ``first`` through ``last``."""
    lo = dt.datetime.combine(first, dt.time()) - dt.timedelta(hours=offset_hours)
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time()) - dt.timedelta(
        hours=offset_hours
    )
    return lo, hi


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, built from its ISO text so that no time zone applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_local_days(
    first: dt.date, last: dt.date, ts: str = "timestamp", offset_hours: int = LOCAL_OFFSET_HOURS
) -> Column:
    """Rows whose local date lies in ``[first, last]``, as a pushable range on ``ts``."""
    lo, hi = utc_range_of_local_days(first, last, offset_hours)
    c = F.col(ts)
    return (c >= ts_literal(lo)) & (c < ts_literal(hi))


def in_local_months(
    first: dt.date, last: dt.date, ts: str = "timestamp", offset_hours: int = LOCAL_OFFSET_HOURS
) -> Column:
    """Rows whose local month lies in ``[first, last]`` (month starts)."""
    return in_local_days(month_start(first), month_end(month_start(last)), ts, offset_hours)


def local_time(ts: str | Column = "timestamp", offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.make_dt_interval(hours=F.lit(offset_hours))


def local_date(ts: str | Column = "timestamp", offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.to_date(local_time(ts, offset_hours))


def local_month(ts: str | Column = "timestamp", offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.trunc(local_date(ts, offset_hours), "month")


def local_hour(ts: str | Column = "timestamp", offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.hour(local_time(ts, offset_hours))


def is_night(ts: str | Column = "timestamp", offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local hour in 20..23 or 0..5."""
    h = local_hour(ts, offset_hours)
    return (h >= NIGHT_START_HOUR) | (h < NIGHT_END_HOUR)


def landing_date(landed_at: str = "landed_at") -> Column:
    """UTC date of the landing time: the lake folder a row was written to."""
    return F.to_date(F.col(landed_at))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", ts_literal(_EPOCH), c)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01, cutting the fraction (floor, also before 1970)."""
    us = epoch_micros(ts)
    return F.call_function("div", us - F.pmod(us, F.lit(_MICROS)), F.lit(_MICROS))


def seconds_crossed(start: str | Column, end: str | Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``: 00:00:00.9 to 00:00:01.1 is 1."""
    return epoch_seconds(end) - epoch_seconds(start)


def folder_parts(day: dt.date) -> tuple[str, str, str]:
    """Zero-padded ``year``, ``month`` and ``day`` names of a lake folder."""
    return f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}"


def folder_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """Date named by a lake folder's partition columns."""
    return F.make_date(F.col(year), F.col(month), F.col(day))
