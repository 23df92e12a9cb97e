"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The first instant of the UTC hour holding the timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def iso_weekday(d: Column | str) -> Column:
    """ISO day of week of a date: 1 Monday to 7 Sunday."""
    return (F.weekday(_col(d)) + 1).cast("int")


def week_start(d: Column | str) -> Column:
    """The Monday starting the ISO week of a date."""
    return F.date_sub(_col(d), F.weekday(_col(d)))
