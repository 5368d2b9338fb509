"""UTC calendar expressions.

All derived calendar values are computed from the instant's microseconds since
the epoch, so they are the UTC day, hour and weekday whatever the session time
zone is.  The arithmetic stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def utc_instant(value) -> Column:
    """A time parameter as an instant, wherever the calling Python runs.

    A datetime without a zone is UTC; text is read in the session's zone, which is UTC too.
    """
    if isinstance(value, dt.datetime):
        aware = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit((aware - EPOCH) // dt.timedelta(microseconds=1)))
    return F.lit(value).cast("timestamp")


def collect_instant(df: DataFrame, instant: Column) -> dt.datetime | None:
    """One aggregated instant as a datetime in UTC."""
    micros = df.agg(F.unix_micros(instant)).first()[0]
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def _div(value: Column, divisor: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``), as a long."""
    return F.call_function("div", value, F.lit(divisor))


def _floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, as a long."""
    return _div(value - F.pmod(value, F.lit(divisor)), divisor)


def utc_unix_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    return _floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_unix_day(ts))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0 to 23, as a long."""
    return _div(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR)


def utc_day_of_week(ts: Column) -> Column:
    """UTC weekday, 1 for Sunday to 7 for Saturday, as a long.

    1970-01-01 was a Thursday (5), hence the offset of 4.
    """
    return (F.pmod(utc_unix_day(ts) + F.lit(4), F.lit(7)) + F.lit(1)).cast("long")


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(day, "month")


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours elapsed from ``start`` to ``end``, truncated toward zero.

    Negative when ``end`` is earlier; NULL when either is NULL.
    """
    return _div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_HOUR)
