"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def ts_lit(value: _dt.datetime) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the instant's UTC month."""
    return F.trunc(utc_date(ts), "month")


def next_sweep_tick(ts: Column, offline_minutes: float = 5, sweep_seconds: int = 60) -> Column:
    """The first sweep instant (a whole multiple of ``sweep_seconds`` since the epoch)
    strictly after ``ts + offline_minutes``."""
    step = sweep_seconds * 1_000_000
    m = F.unix_micros(ts) + F.lit(round(offline_minutes * 60_000_000))
    return F.timestamp_micros(m - F.pmod(m, F.lit(step)) + F.lit(step))


def minutes_since(as_of: Column, ts: Column) -> Column:
    """Fractional minutes from ``ts`` to ``as_of`` (negative for future ``ts``)."""
    return (F.unix_micros(as_of) - F.unix_micros(ts)) / F.lit(60_000_000.0)


def seconds_since(as_of: Column, ts: Column) -> Column:
    return (F.unix_micros(as_of) - F.unix_micros(ts)) / F.lit(1_000_000.0)
