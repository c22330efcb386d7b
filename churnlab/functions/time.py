"""Time expressions that do not depend on the session time zone.

Stored timestamps are UTC instants.  Calendar days and hours are cut from the
epoch value itself, so a job gives the same answer whatever
``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """A UTC instant, for use as a timestamp literal."""
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def ts_literal(value: datetime) -> Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_day_start(day: Column | str) -> Column:
    """The instant 00:00 UTC of a date."""
    d = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(d).cast("bigint") * MICROS_PER_DAY)


def utc_hour_start(ts: Column | str) -> Column:
    """The instant that starts the UTC hour holding ``ts``."""
    return F.timestamp_micros(F.floor(micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def plus_days(ts: Column | str, days: int) -> Column:
    return F.timestamp_micros(micros(ts) + F.lit(days * MICROS_PER_DAY))


def whole_days_between(later: Column | str, earlier: Column | str) -> Column:
    """floor((later - earlier) / 1 day), negative when ``later`` is earlier."""
    return F.floor((micros(later) - micros(earlier)) / MICROS_PER_DAY).cast("bigint")
